"""Gold: distinct shipments and per-customer order counts over trailing windows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import split_name
from tierflow.functions.dates import parse_day_first, parse_iso

SALES_COLUMNS = ["order_id", "order_date", "ship_date", "ship_mode", "city"]
CUSTOMER_KEYS = ["customer_id", "customer_first_name", "customer_last_name", "segment", "country"]
#: Look-back windows of the customer table, in days, with their column names.
CUSTOMER_WINDOWS = {
    30: "order_quantity_last_30_days",
    180: "order_quantity_last_6_months",
    365: "order_quantity_last_12_months",
}
CUSTOMER_TOTAL = "total_quantity_of_orders"


def sales_shipments(silver: DataFrame) -> DataFrame:
    """Distinct (order, order date, ship date, ship mode, city) of silver.

    ``order_date`` becomes a date; the rest stay as silver holds them."""
    return silver.select(
        "order_id", parse_iso("order_date").alias("order_date"), "ship_date", "ship_mode", "city"
    ).distinct()


def latest_order_date(df: DataFrame, date_col: str = "order_date", day_first: bool = False) -> DataFrame:
    """One row, ``latest_date``: the newest parseable order date (NULL if none).

    Deduplication never removes an order date, so passing the landed rows
    (``day_first=True``) gives the same answer as silver from one cheap scan."""
    parsed = parse_day_first(date_col) if day_first else parse_iso(date_col)
    return df.agg(F.max(parsed).alias("latest_date"))


def latest_partition_date(stored: DataFrame) -> DataFrame:
    """One row, ``latest_date``, from the ``year/month/day`` partition columns alone."""
    return stored.agg(F.max(F.make_date("year", "month", "day")).alias("latest_date"))


def anchor_of(latest: DataFrame) -> Column:
    """The one-row result of :func:`latest_order_date` as a scalar expression,
    planned by Spark as a subquery that runs once."""
    return latest.select("latest_date").scalar()


def as_anchor(anchor: Column | dt.date | str) -> Column:
    """A fixed anchor date (or an expression) as a date column."""
    if isinstance(anchor, Column):
        return anchor
    return F.lit(dt.date.fromisoformat(anchor) if isinstance(anchor, str) else anchor)


def customer_names(silver: DataFrame) -> DataFrame:
    """Adds first and last name: pieces 1 and 2 of ``customer_name`` split at
    every single space."""
    return silver.withColumns(
        {
            "customer_first_name": split_name("customer_name", 1),
            "customer_last_name": split_name("customer_name", 2),
        }
    )


def distinct_in_windows(
    rows: DataFrame,
    keys: Sequence[str],
    item: str,
    date_col: str,
    anchor: Column,
    windows: dict[int, str],
    total: str | None,
) -> DataFrame:
    """Per group: distinct non-NULL ``item`` dated in each trailing window ending at
    ``anchor`` (both ends included), and distinct ``item`` over all dates.

    Two aggregates and no ``Expand``: first one row per (group, item) holding
    the item's newest date not after the anchor, then conditional counts.  Both
    aggregate partially before their shuffle, so a group holding a third of all
    rows still reaches the reducer as one row per map task."""
    latest = F.max(F.when(F.col(date_col) <= anchor, F.col(date_col))).alias("_last")
    per_item = rows.groupBy(*keys, item).agg(latest)
    counts = [
        F.count_if(F.col(item).isNotNull() & (F.col("_last") >= F.date_sub(anchor, days))).alias(name)
        for days, name in windows.items()
    ]
    if total:
        counts.append(F.count(item).alias(total))
    return per_item.groupBy(*keys).agg(*counts)


def customer_order_counts(
    silver: DataFrame,
    anchor: Column | dt.date | str | None = None,
    windows: dict[int, str] = CUSTOMER_WINDOWS,
) -> DataFrame:
    """The gold customer table: per (customer, first name, last name, segment,
    country), distinct orders in the trailing windows up to ``anchor`` and in total.

    ``anchor`` defaults to silver's newest order date.  Orders dated after the
    anchor count only in the total, as do orders without a date."""
    a = anchor_of(latest_order_date(silver)) if anchor is None else as_anchor(anchor)
    rows = customer_names(silver).select(
        *CUSTOMER_KEYS, "order_id", parse_iso("order_date").alias("_date")
    )
    return distinct_in_windows(rows, CUSTOMER_KEYS, "order_id", "_date", a, windows, CUSTOMER_TOTAL)
