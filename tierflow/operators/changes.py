"""Differences between an earlier build and a later one of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.gold import (
    CUSTOMER_KEYS,
    CUSTOMER_TOTAL,
    CUSTOMER_WINDOWS,
    anchor_of,
    customer_order_counts,
    latest_order_date,
    sales_shipments,
)
from tierflow.operators.silver import silver_from_landed

_COUNTS = [*CUSTOMER_WINDOWS.values(), CUSTOMER_TOTAL]


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition with NULL equal to NULL on every key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _gold_customer(landed: DataFrame) -> DataFrame:
    anchor = anchor_of(latest_order_date(landed, day_first=True))
    return customer_order_counts(silver_from_landed(landed), anchor)


def customer_changes(old_landed: DataFrame, new_landed: DataFrame) -> DataFrame:
    """Gold customer groups added, removed or with different counts between the
    build over ``old_landed`` and the build over ``new_landed``, each with its
    own anchor."""
    old = _gold_customer(old_landed).alias("o")
    new = _gold_customer(new_landed).alias("n")
    joined = old.join(new, null_safe_on(old, new, CUSTOMER_KEYS), "full_outer")
    o_present = F.col(f"o.{CUSTOMER_TOTAL}").isNotNull()
    n_present = F.col(f"n.{CUSTOMER_TOTAL}").isNotNull()
    differs = None
    for c in _COUNTS:
        d = ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(~o_present, F.lit("added")).when(~n_present, F.lit("removed")).when(differs, F.lit("changed"))
    )
    keys = [F.when(n_present, F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in CUSTOMER_KEYS]
    return (
        joined.select(
            *keys,
            change.alias("change"),
            F.col(f"o.{CUSTOMER_TOTAL}").alias("old_total"),
            F.col(f"n.{CUSTOMER_TOTAL}").alias("new_total"),
            F.col("o.order_quantity_last_30_days").alias("old_30d"),
            F.col("n.order_quantity_last_30_days").alias("new_30d"),
        )
        .where(F.col("change").isNotNull())
    )


def sales_partition_changes(old_landed: DataFrame, new_landed: DataFrame) -> DataFrame:
    """Per gold-sales order date: rows of the new build missing from the old one
    (``added``) and rows of the old build missing from the new one (``removed``);
    dates where both are 0 are left out."""
    old = sales_shipments(silver_from_landed(old_landed))
    new = sales_shipments(silver_from_landed(new_landed))
    added = new.subtract(old).select("order_date", F.lit(1).alias("a"), F.lit(0).alias("r"))
    removed = old.subtract(new).select("order_date", F.lit(0).alias("a"), F.lit(1).alias("r"))
    out = added.unionByName(removed).groupBy("order_date").agg(
        F.sum("a").cast("long").alias("added"), F.sum("r").cast("long").alias("removed")
    )
    return out.where((F.col("added") > 0) | (F.col("removed") > 0))
