"""The layer jobs: landing -> bronze -> silver -> gold, each reading what the
previous one stored and registering its tables in the catalog.

* Bronze is append-only: a rerun on the same landing adds a second copy.
* Silver and gold sales are rebuilt from their whole input and written with
  dynamic partition overwrite, so a rerun (or a retry after a failure) replaces
  the partitions it rebuilt instead of appending copies.
* Gold customer is a snapshot: each build is a new version, published when it is complete.

A failing step raises, which stops the steps after it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.columns import source_dir
from tierflow.operators.bronze import EXPORT_COLUMNS, LINEAGE_COLUMNS, PARTITION_COLUMNS, on_dates, to_bronze
from tierflow.operators.gold import (
    CUSTOMER_KEYS,
    CUSTOMER_TOTAL,
    CUSTOMER_WINDOWS,
    SALES_COLUMNS,
    anchor_of,
    customer_order_counts,
    latest_partition_date,
    sales_shipments,
)
from tierflow.operators.silver import to_silver
from tierflow.sources.catalog import register_table
from tierflow.sources.storage import (
    append_partitioned,
    overwrite_partitions,
    overwrite_table,
    read_parquet,
    read_snapshot,
    spread_rows,
)

BRONZE_COLUMNS = [*EXPORT_COLUMNS, *LINEAGE_COLUMNS, *PARTITION_COLUMNS]
GOLD_CUSTOMER_COLUMNS = [*CUSTOMER_KEYS, *CUSTOMER_WINDOWS.values(), CUSTOMER_TOTAL]
#: Bronze rows that one task turns into silver, on average.
TASK_ROWS = 250_000
#: An order date with more rows than this is shared by several tasks.
LARGE_DATE_ROWS = 1_000_000


@dataclass(frozen=True)
class LayerPaths:
    """Where each stored table lives under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/sales"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/sales"

    @property
    def gold_sales(self) -> str:
        return f"{self.root}/gold/sales"

    @property
    def gold_customer(self) -> str:
        return f"{self.root}/gold/customer"


def load_bronze(
    spark: SparkSession,
    landed: DataFrame,
    paths: LayerPaths,
    path: Column | str = "source_file",
    run_ts: dt.datetime | None = None,
    register: bool = True,
) -> None:
    """Append every landed row to bronze with lineage and date partitions."""
    bronze = to_bronze(landed, path=path, run_ts=run_ts, date_col="order_date")
    append_partitioned(spark, bronze, paths.bronze, PARTITION_COLUMNS)
    if register:
        register_table(spark, "bronze", "sales", paths.bronze, PARTITION_COLUMNS)


def read_bronze(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Stored bronze with ``file_path`` re-pointed at the bronze file's directory,
    captured at the scan (before any shuffle)."""
    stored = read_parquet(spark, paths.bronze)
    return stored.withColumn("file_path", source_dir(F.col("_metadata.file_path")))


def store_silver(spark: SparkSession, bronze: DataFrame, silver: str, run_ts: dt.datetime) -> None:
    """Make silver rows of whole order dates of stored bronze and replace these dates in silver.

    A key's rows share their order date, so one shuffle by date serves both the deduplication
    and the date partitions. A date too large for one task, as many copies of one key make it,
    is reduced by key before it moves, and then spread over several files."""
    date = F.make_date(*PARTITION_COLUMNS)
    rows = {r.d: r["count"] for r in bronze.groupBy(date.alias("d")).count().collect()}
    large = [d for d, n in rows.items() if n > LARGE_DATE_ROWS]
    tasks = max(3 * spark.sparkContext.defaultParallelism, -(-sum(rows.values()) // TASK_ROWS))
    out = to_silver(on_dates(bronze, large, others=True) if large else bronze, run_ts=run_ts, date_tasks=tasks)
    if large:
        out = out.union(spread_rows(to_silver(on_dates(bronze, large), run_ts=run_ts), PARTITION_COLUMNS))
    overwrite_partitions(spark, out, silver, PARTITION_COLUMNS, spread=False)


def build_silver(
    spark: SparkSession, paths: LayerPaths, run_ts: dt.datetime | None = None, register: bool = True
) -> None:
    """Rebuild silver from all of bronze and replace the partitions it holds."""
    store_silver(spark, read_bronze(spark, paths), paths.silver, run_ts or dt.datetime.now(dt.timezone.utc))
    if register:
        register_table(spark, "silver", "sales", paths.silver, PARTITION_COLUMNS)


def read_silver(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """One snapshot of stored silver: the file list is fixed when this is called,
    so every table built from the returned frame sees the same content."""
    return read_parquet(spark, paths.silver)


def build_gold_sales(spark: SparkSession, silver: DataFrame, paths: LayerPaths, register: bool = True) -> None:
    """Distinct shipments, partitioned by order date; reruns replace partitions."""
    overwrite_partitions(spark, sales_shipments(silver), paths.gold_sales, ["order_date"])
    if register:
        register_table(spark, "gold", "sales", paths.gold_sales, ["order_date"])


def build_gold_customer(
    spark: SparkSession,
    silver: DataFrame,
    paths: LayerPaths,
    anchor: Column | None = None,
    register: bool = True,
) -> None:
    """Per-customer order counts, overwritten whole.  The anchor defaults to the
    newest date among silver's partition values (no data columns are read)."""
    a = anchor if anchor is not None else anchor_of(latest_partition_date(silver))
    version = overwrite_table(customer_order_counts(silver, a), paths.gold_customer)
    if register:
        register_table(spark, "gold", "customer", version)


def build_gold(spark: SparkSession, paths: LayerPaths, register: bool = True) -> None:
    """Gold sales, then the anchor date, then gold customer, from one silver snapshot."""
    silver = read_silver(spark, paths)
    build_gold_sales(spark, silver, paths, register)
    build_gold_customer(spark, silver, paths, register=register)


def run_layers(
    spark: SparkSession,
    landed: DataFrame,
    paths: LayerPaths,
    path: Column | str = "source_file",
    run_ts: dt.datetime | None = None,
) -> None:
    """Landing to bronze to silver to gold; a failed layer stops the layers after it."""
    load_bronze(spark, landed, paths, path=path, run_ts=run_ts)
    build_silver(spark, paths)
    build_gold(spark, paths)


def stored_bronze(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return read_parquet(spark, paths.bronze).select(*BRONZE_COLUMNS)


def stored_silver(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return read_parquet(spark, paths.silver).select(*BRONZE_COLUMNS)


def stored_gold_sales(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return read_parquet(spark, paths.gold_sales).select(*SALES_COLUMNS)


def stored_gold_customer(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return read_snapshot(spark, paths.gold_customer).select(*GOLD_CUSTOMER_COLUMNS)
