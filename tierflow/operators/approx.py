"""Approximate reports for very large histories.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are
mergeable: a sketch per (group, day) can be stored once and unioned over any
window later, so a look-back window never rescans raw rows.  Quantiles use
Spark's ``percentile_approx`` (a Greenwald-Khanna summary merged across tasks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.dates import parse_iso
from tierflow.operators.gold import CUSTOMER_KEYS, CUSTOMER_TOTAL, CUSTOMER_WINDOWS, customer_names

#: Sketch size: 2^14 buckets, about 0.8% standard error once a sketch leaves its
#: exact small-cardinality mode.
LG_CONFIG_K = 14


def approx_distinct_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date: estimated distinct customers and orders."""
    d = silver.withColumn("order_date", parse_iso("order_date")).where(F.col("order_date").isNotNull())
    return d.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
    )


def daily_order_sketches(silver: DataFrame, keys: Sequence[str] = CUSTOMER_KEYS) -> DataFrame:
    """One HyperLogLog sketch of order ids per (group, order date): the stored,
    mergeable summary that window estimates are built from."""
    rows = customer_names(silver).select(*keys, "order_id", parse_iso("order_date").alias("order_date"))
    return rows.groupBy(*keys, "order_date").agg(F.hll_sketch_agg("order_id", LG_CONFIG_K).alias("sketch"))


def approx_window_counts(
    silver: DataFrame,
    anchor: Column,
    keys: Sequence[str] = CUSTOMER_KEYS,
    windows: dict[int, str] = CUSTOMER_WINDOWS,
) -> DataFrame:
    """Estimated distinct orders per group in each trailing window ending at
    ``anchor`` and in total."""
    return window_estimates(daily_order_sketches(silver, keys), anchor, keys, windows)


def window_estimates(
    sketches: DataFrame,
    anchor: Column,
    keys: Sequence[str] = CUSTOMER_KEYS,
    windows: dict[int, str] = CUSTOMER_WINDOWS,
) -> DataFrame:
    """:func:`approx_window_counts` from the per-day sketches alone, by uniting those of each window."""

    def window_estimate(cond: Column | None, name: str) -> Column:
        s = F.col("sketch") if cond is None else F.when(cond, F.col("sketch"))
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(s, True)), F.lit(0)).cast("long").alias(name)

    in_window = [
        window_estimate(F.col("order_date").between(F.date_sub(anchor, days), anchor), name)
        for days, name in windows.items()
    ]
    return sketches.groupBy(*keys).agg(*in_window, window_estimate(None, CUSTOMER_TOTAL))


def approx_sales_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ship mode: rows with sales, and approximate 50th, 90th and 99th
    percentiles (each an actual value of the group, rank error about 1/accuracy)."""
    d = silver.where(F.col("sales").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    out = d.groupBy("ship_mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "ship_mode", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitters(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all rows, with their line counts.

    Counting per customer is one partially-aggregated shuffle (a hot customer
    arrives as one row per map task); the total adds up these counts, so the rows are
    read and deduplicated once."""
    per = silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = per.agg(F.sum("approx_lines")).scalar()
    return per.where(F.col("approx_lines") >= F.lit(share) * total).select(
        "customer_id", "approx_lines", (F.col("approx_lines") / total).alias("share")
    )


def sample_whole_orders(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of a reproducible random choice of orders: an order is chosen
    when a seeded 64-bit hash of its id falls below ``fraction`` of the hash
    range, so the choice is independent per order and needs no shuffle."""
    h = F.xxhash64(F.lit(seed), F.col("order_id"))
    u = (F.pmod(h, F.lit(1 << 62)) / F.lit(float(1 << 62)))
    return silver.where(F.col("order_id").isNotNull() & (u < fraction))
