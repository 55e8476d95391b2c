"""Silver: normalised names and dates, one row per (order, product, order date).

Deduplication keeps the whole row with the highest ``row_id``.  The window's
shuffle is planned by Spark on the three key columns with a partial group
limit before it, so repeated copies of one key (a re-delivered file, say) are
reduced to one row per map task before anything moves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.columns import as_column, name_collisions, normalize_name, source_dir
from tierflow.functions.dates import day_first_to_iso, parse_iso
from tierflow.operators.bronze import EXPORT_COLUMNS, add_parts_of, run_timestamp

DEDUP_KEYS = ["order_id", "product_id", "order_date"]
DATE_COLUMNS = ["order_date", "ship_date"]


class NameCollisionError(ValueError):
    """Two column names normalise to the same text."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn each space into ``_``.

    Raises :class:`NameCollisionError` when two names normalise alike."""
    clashes = name_collisions(df.columns)
    if clashes:
        raise NameCollisionError(f"column names normalise alike: {clashes}")
    return df.toDF(*[normalize_name(c) for c in df.columns])


def standardize_dates(df: DataFrame, cols: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Rewrite day-first date text as ``yyyy-MM-dd`` text, in place; NULL when it
    does not parse."""
    return df.withColumns({c: day_first_to_iso(c) for c in cols if c in df.columns})


def default_tie_break(df: DataFrame, keys: Sequence[str], order: str) -> list[Column]:
    """How rows tied on ``row_id`` are ranked, so reruns keep the same row.

    Landed rows that agree on ``row_id`` and ``source_file`` are copies, so the
    later landing (then the greater file name) decides, reading two short
    columns.  Bronze rows lack the file name: the later bronze load decides,
    then the remaining export fields."""
    if "source_file" in df.columns:
        marks = [c for c in ("landed_at", "source_file") if c in df.columns]
        return [F.col(c).desc_nulls_last() for c in marks]
    out = [F.col("execution_datetime").desc_nulls_last()] if "execution_datetime" in df.columns else []
    rest = [c for c in EXPORT_COLUMNS if c in df.columns and c not in (*keys, order)]
    return out + [as_column(c).asc_nulls_first() for c in rest]


def dedup_keep_latest(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order: str = "row_id",
    cluster_by: str | None = None,
    tie_break: Sequence[Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Keep the row with the highest ``order`` per key; NULL key parts compare equal.

    Rows tied on ``order`` are ranked by ``tie_break`` (see
    :func:`default_tie_break`).  By default Spark plans the shuffle on all key
    columns and keeps only each key's best row per map task before it
    (a partial window group limit), so even a key whose copies hold a large
    share of all rows reaches its reducer as one row per task.  ``cluster_by``
    instead forces a shuffle on one key column, which later groupings on that
    column can reuse, at the cost of that map-side reduction; ``tasks`` is then the
    number of tasks that share the rows."""
    if tie_break is None:
        tie_break = default_tie_break(df, keys, order)
    ranked = df.repartition(*([tasks] if tasks else []), cluster_by) if cluster_by else df
    ordering = [F.col(order).desc_nulls_last(), *tie_break]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return ranked.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def add_date_partitions(df: DataFrame, iso_col: str = "order_date") -> DataFrame:
    """``year``, ``month``, ``day`` of an ISO date column (NULL when it is NULL)."""
    return add_parts_of(df, parse_iso(iso_col))


def to_silver(
    bronze: DataFrame,
    file_path: Column | None = None,
    run_ts: dt.datetime | None = None,
    drop: Sequence[str] = ("source_file", "landed_at"),
    date_tasks: int | None = None,
) -> DataFrame:
    """Silver rows from bronze (or from landed rows with the same fields).

    ``file_path`` is the directory of the bronze file holding each row; pass
    ``source_dir(F.col("_metadata.file_path"))`` captured at the scan.  Without it
    an existing ``file_path`` column is kept, else one is taken from ``source_file``.
    Lineage is restamped after deduplication, so ties are broken on the bronze
    values.  With ``date_tasks`` the rows are moved once, by order date, to that many
    tasks: each then holds whole dates, ready to be stored."""
    df = normalize_columns(bronze)
    if file_path is not None:
        df = df.withColumn("file_path", file_path)
    elif "file_path" not in df.columns and "source_file" in df.columns:
        df = df.withColumn("file_path", source_dir("source_file"))
    df = dedup_keep_latest(standardize_dates(df), cluster_by="order_date" if date_tasks else None, tasks=date_tasks)
    df = df.drop(*[c for c in drop if c in df.columns])
    df = df.withColumn("execution_datetime", run_timestamp(run_ts))
    df = add_date_partitions(df.drop("year", "month", "day"))
    data_cols = [c for c in df.columns if c not in ("file_path", "execution_datetime", "year", "month", "day")]
    return df.select(*[as_column(c) for c in data_cols], "file_path", "execution_datetime", "year", "month", "day")


def silver_from_landed(order_lines: DataFrame) -> DataFrame:
    """Silver rows straight from landed order lines, for reports that do not need
    the stored layers; the columns a report does not use are pruned by Catalyst."""
    return to_silver(order_lines)


def silver_dates(silver: DataFrame) -> DataFrame:
    """Silver with ``order_date`` and ``ship_date`` as dates, for reporting."""
    return silver.withColumns({c: parse_iso(c) for c in DATE_COLUMNS if c in silver.columns})
