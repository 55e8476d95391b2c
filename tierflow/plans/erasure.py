"""Erasing customers from every stored layer.

Only order dates on which an erased customer has rows are rewritten; all other partitions
keep their files. What stays of those dates is first copied beside bronze and the copy noted
in bronze's journal, so an erasure that stops, even while files are being swapped, goes on
from the copy and loses nothing. Silver and gold sales are then built anew for these dates
from bronze: a line that an erased customer's line had replaced comes back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.bronze import PARTITION_COLUMNS, on_dates
from tierflow.operators.gold import sales_shipments
from tierflow.operators.quality import NULL_PARTITION
from tierflow.operators.silver import to_silver
from tierflow.plans import layers as LY
from tierflow.sources.catalog import register_table
from tierflow.sources.journal import Journal, new_run
from tierflow.sources.storage import overwrite_partitions, read_parquet, set_aside

TABLES = ("bronze.sales", "silver.sales", "gold.sales", "gold.customer")


def dormant_customers(bronze: DataFrame, since: dt.date) -> DataFrame:
    """``customer_id`` of customers whose rows all have an order date before ``since``.

    A customer with a row whose date is missing or not a date is not dormant."""
    date = F.make_date(*PARTITION_COLUMNS)
    dates = bronze.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max(date).alias("last"), F.count_if(date.isNull()).alias("undated")
    )
    return dates.where((F.col("undated") == 0) & (F.col("last") < F.lit(since))).select("customer_id")


def _folder(keys: Sequence[str], date: dt.date | None) -> str:
    values = [date] if len(keys) == 1 else [date and date.year, date and date.month, date and date.day]
    return "/".join(f"{key}={NULL_PARTITION if value is None else value}" for key, value in zip(keys, values, strict=True))


def _replace_dates(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], dates: Sequence[dt.date | None]) -> None:
    """Make ``rows`` all that the table holds on the given dates.

    Spark replaces only partitions that it has rows for, so those left without any are
    overwritten with an empty table each."""
    date = F.col(keys[0]) if len(keys) == 1 else F.make_date(*keys)
    rows = set_aside(rows)
    left = {r.d for r in rows.select(date.alias("d")).distinct().collect()}
    overwrite_partitions(spark, rows, path, keys)
    empty = spark.createDataFrame([], rows.drop(*keys).schema)
    with ThreadPool(8) as pool:
        pool.map(lambda d: empty.write.mode("overwrite").parquet(f"{path}/{_folder(keys, d)}"), [d for d in dates if d not in left])


def _rows(spark: SparkSession, paths: LY.LayerPaths) -> list[int]:
    tables = (LY.stored_bronze, LY.stored_silver, LY.stored_gold_sales, LY.stored_gold_customer)
    return [stored(spark, paths).count() for stored in tables]


def erase_customers(spark: SparkSession, paths: LY.LayerPaths, customers: DataFrame) -> DataFrame:
    """Remove every row of ``customers (customer_id)`` from the four tables under ``paths``.

    Returns ``table_name, rows_before, rows_after``. Called again after a stop it completes
    the erasure; erasing customers that are gone changes nothing."""
    before, journal = _rows(spark, paths), Journal(spark, paths.bronze)
    finished = {e.run for e in journal.entries("erased")}
    started = [e for e in journal.entries("erasing") if e.run not in finished]
    for erasure in started:
        _finish(spark, paths, erasure.run, erasure.dates)
    bronze = read_parquet(spark, paths.bronze)
    held = bronze.join(customers, "customer_id", "left_semi")
    dates = [r.d for r in held.select(F.make_date(*PARTITION_COLUMNS).alias("d")).distinct().collect()]
    if dates:
        at = dt.datetime.now(dt.timezone.utc)
        run = new_run(at)
        on_dates(bronze, dates).join(customers, "customer_id", "left_anti").select(bronze.columns).write.parquet(f"{paths.bronze}/_kept/{run}")
        journal.write("erasing", run, at, dates=dates)
        _finish(spark, paths, run, dates)
    after = _rows(spark, paths)
    return spark.createDataFrame(list(zip(TABLES, before, after, strict=True)), "table_name string, rows_before long, rows_after long")


def _finish(spark: SparkSession, paths: LY.LayerPaths, run: str, dates: Sequence[dt.date | None]) -> None:
    """Bring all tables in line with the copy of what stays; every step can be repeated."""
    at = dt.datetime.now(dt.timezone.utc)
    _replace_dates(spark, spark.read.parquet(f"{paths.bronze}/_kept/{run}"), paths.bronze, PARTITION_COLUMNS, dates)
    silver = to_silver(on_dates(LY.read_bronze(spark, paths), dates), run_ts=at)
    _replace_dates(spark, silver, paths.silver, PARTITION_COLUMNS, dates)
    sales = sales_shipments(on_dates(read_parquet(spark, paths.silver), dates))
    _replace_dates(spark, sales, paths.gold_sales, ["order_date"], dates)
    customer = Journal(spark, paths.gold_customer)
    outdated = customer.entries("published")
    LY.build_gold_customer(spark, read_parquet(spark, paths.silver), paths)
    for version in outdated:
        # Nobody reads earlier versions, but they hold the customers still.
        empty = LY.stored_gold_customer(spark, paths).where("false")
        empty.write.mode("overwrite").parquet(f"{paths.gold_customer}/{version.run}")
    for name, path, keys in (
        ("bronze.sales", paths.bronze, PARTITION_COLUMNS),
        ("silver.sales", paths.silver, PARTITION_COLUMNS),
        ("gold.sales", paths.gold_sales, ["order_date"]),
    ):
        register_table(spark, *name.split("."), path, keys)
    Journal(spark, paths.bronze).write("erased", run, at)
