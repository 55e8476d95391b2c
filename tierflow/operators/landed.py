"""Reports over landed order lines, before deduplication: every row counts,
repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.dates import (
    day_first_is_calendar_error,
    day_first_to_iso,
    parse_day_first,
    utc_date,
)

LATE_AFTER_DAYS = 30


def partition_inventory(landed: DataFrame) -> DataFrame:
    """Per bronze partition (the null partition included): rows, distinct source
    files and the first and last arrival time."""
    d = parse_day_first("order_date")
    return landed.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("source_files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def with_lag(landed: DataFrame) -> DataFrame:
    """Rows whose order date parses, with ``lag_days``: the UTC calendar date of
    ``landed_at`` minus the order date."""
    d = parse_day_first("order_date")
    return landed.withColumn("_order_date", d).where(F.col("_order_date").isNotNull()).withColumn(
        "lag_days", F.datediff(utc_date("landed_at"), F.col("_order_date")).cast("int")
    )


def late_arrivals(landed: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order month: lines, lines landing over ``late_after`` days late, the
    greatest lag and the distinct files carrying late lines."""
    d = with_lag(landed)
    late = F.col("lag_days") > late_after
    return d.groupBy(F.year("_order_date").alias("year"), F.month("_order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_distinct(F.when(late, F.col("source_file"))).alias("late_files"),
    )


def late_rows(landed: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows landing more than ``late_after`` days after their order date; depends
    only on each row's own values."""
    return (
        with_lag(landed)
        .where(F.col("lag_days") > late_after)
        .select("row_id", "order_id", F.col("_order_date").alias("order_date"), "landed_at", "source_file", "lag_days")
    )


def bad_order_dates(landed: DataFrame) -> DataFrame:
    """Rows whose order date does not parse, with the reason: ``null``, ``blank``
    (empty or only white space), ``calendar`` (digit shape but no real day) or
    ``format`` (anything else)."""
    c = F.col("order_date")
    reason = (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(r"^\s*$"), F.lit("blank"))
        .when(day_first_is_calendar_error(c), F.lit("calendar"))
        .otherwise(F.lit("format"))
    )
    return landed.where(parse_day_first(c).isNull()).select(
        "row_id", "order_id", c.alias("order_date_text"), "source_file", reason.alias("reason")
    )


def duplicate_keys(landed: DataFrame) -> DataFrame:
    """Silver keys (order, product, ISO order date) held by two or more landed rows,
    with what deduplication chooses among."""
    keyed = landed.withColumn("order_date", day_first_to_iso("order_date"))
    out = keyed.groupBy("order_id", "product_id", "order_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("row_id").alias("n_row_ids"),
        F.max("row_id").alias("max_row_id"),
        F.count_distinct("sales").alias("n_sales"),
        F.count_distinct("source_file").alias("n_files"),
    )
    return out.where(F.col("n_rows") >= 2)
