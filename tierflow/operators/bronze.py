"""Bronze: every landed row, unchanged, plus load lineage and date partitions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import as_column, source_dir
from tierflow.functions.dates import parse_day_first

#: The export's fields in landing order, as named once normalised.
EXPORT_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "postal_code",
    "product_id",
    "product_name",
    "sales",
]
LINEAGE_COLUMNS = ["file_path", "execution_datetime"]
PARTITION_COLUMNS = ["year", "month", "day"]


def on_dates(stored: DataFrame, dates: Sequence[dt.date | None], others: bool = False) -> DataFrame:
    """The rows of a date-partitioned table on the given dates, None for those without a date.

    With ``others`` the rows on all other dates. The calendar bounds the list. It filters on
    partition columns, so that Spark lists and reads no other partition."""
    known = [d for d in dates if d is not None]
    undated = F.col("year").isNull()
    wanted = F.coalesce(F.make_date(*PARTITION_COLUMNS).isin(known), F.lit(False)) if known else F.lit(False)
    wanted = wanted | undated if len(known) < len(dates) else wanted
    return stored.where(~wanted if others else wanted)


def run_timestamp(run_ts: dt.datetime | None = None) -> Column:
    """One load time shared by every row of a run.

    A literal (rather than ``current_timestamp()``) keeps the value identical
    across the several actions and task retries of one run."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def add_parts_of(df: DataFrame, date: Column) -> DataFrame:
    """``year``, ``month`` and ``day`` of ``date``, which is worked out once for all three."""
    parts = {"year": F.year("_parsed"), "month": F.month("_parsed"), "day": F.dayofmonth("_parsed")}
    return df.withColumn("_parsed", date).withColumns(parts).drop("_parsed")


def add_date_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """``year``, ``month`` and ``day`` of a day-first date; NULL in all three
    when it does not parse.  The text column itself is left alone."""
    return add_parts_of(df, parse_day_first(date_col))


def add_lineage(df: DataFrame, path: Column | str, run_ts: dt.datetime | None = None) -> DataFrame:
    """``file_path`` (directory of the source file, trailing ``/`` kept) and
    ``execution_datetime`` (the run's load time)."""
    return df.withColumns(
        {"file_path": source_dir(as_column(path)), "execution_datetime": run_timestamp(run_ts)}
    )


def to_bronze(
    landed: DataFrame,
    path: Column | str = "source_file",
    run_ts: dt.datetime | None = None,
    date_col: str = "Order Date",
    drop: tuple[str, ...] = ("source_file", "landed_at"),
) -> DataFrame:
    """Bronze rows from landed rows: one output row per input row, repeats kept.

    ``path`` gives each row's source file (for files read by Spark, pass
    ``F.col("_metadata.file_path")``).  ``date_col`` is matched case- and
    space-insensitively, so both export headers and normalised names work."""
    wanted = date_col.lower().replace(" ", "_")
    actual = next((c for c in landed.columns if c.lower().replace(" ", "_") == wanted), date_col)
    out = add_lineage(landed, path, run_ts)
    out = add_date_parts(out, actual)
    keep = [c for c in out.columns if c not in drop]
    return out.select(*[as_column(c) for c in keep])
