"""Daily loads: new CSV files into bronze, then only what they touch into silver and gold.

Each layer is a job of its own, from a source path to a target path, and can be started
again at any point:

* Bronze notes the files of a load before it writes them, under a partition of the load's
  own. A load that stopped is written again over whatever it left behind, so each file's
  lines are stored exactly once.
* Silver rebuilds the order dates that loads have touched since its last run, from all
  bronze rows of those dates. Other dates are neither read nor rewritten.
* Gold sales follows for the same dates; gold customer keeps its own state
  (:mod:`tierflow.plans.customer_state`).

A layer notes what it took in after its table is written. After a stop in between it
rebuilds the same partitions, with the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.columns import source_dir
from tierflow.operators.approx import daily_order_sketches
from tierflow.operators.bronze import PARTITION_COLUMNS, on_dates, to_bronze
from tierflow.operators.gold import sales_shipments
from tierflow.plans.customer_state import CustomerTable
from tierflow.plans.layers import LayerPaths, store_silver
from tierflow.sources.catalog import register_table
from tierflow.sources.journal import Journal, new_run
from tierflow.sources.landing import rejected_lines, typed_records
from tierflow.sources.landing_files import landing_files, read_lines
from tierflow.sources.storage import overwrite_partitions, read_parquet

LOAD = "load_id"
BRONZE_PARTITIONS = [LOAD, *PARTITION_COLUMNS]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def land_rows(spark: SparkSession, landed: DataFrame, bronze: str, load: str, at: dt.datetime) -> None:
    """Store one load's rows in bronze, in place of what an earlier attempt at it left."""
    rows = to_bronze(landed, run_ts=at, date_col="order_date").withColumn(LOAD, F.lit(load))
    overwrite_partitions(spark, rows, bronze, BRONZE_PARTITIONS)
    Journal(spark, bronze).write("loaded", load, at)


def land_files(spark: SparkSession, source: str, bronze: str, layout: Sequence[tuple[str, str]]) -> list[str]:
    """Load the CSV files under ``source`` that ``bronze`` has not loaded yet; returns the loads made.

    ``layout`` lists (header name, type). Lines that are no records of that layout go to
    the table ``<bronze>_rejected`` with their file, line number and reason.
    """
    journal = Journal(spark, bronze)
    planned = journal.read().where("event = 'planned'")
    known = planned.select(F.explode("items").alias("file_name"))
    fresh = sorted(r.file_name for r in landing_files(spark, source).join(known, "file_name", "left_anti").collect())
    if fresh:
        at = _now()
        journal.write("planned", new_run(at), at, fresh)
    done = {e.run for e in journal.entries("loaded")}
    todo = [e for e in journal.entries("planned") if e.run not in done]
    for load in todo:
        files = journal.read().where((F.col("event") == "planned") & (F.col("run") == load.run)).first().items
        lines = read_lines(spark, source, files)
        rejected = rejected_lines(lines, layout).withColumn(LOAD, F.lit(load.run))
        overwrite_partitions(spark, rejected, f"{bronze}_rejected", [LOAD])
        land_rows(spark, typed_records(lines, layout).drop("_dir"), bronze, load.run, _utc(load.at))
    return [load.run for load in todo]


def _utc(at: dt.datetime) -> dt.datetime:
    """A collected timestamp, which Spark gives in the machine's zone without naming it."""
    return at.astimezone(dt.timezone.utc)


def bronze_rows(spark: SparkSession, bronze: str) -> DataFrame:
    """Stored bronze with its load ids, ``file_path`` naming each row's folder in bronze."""
    return read_parquet(spark, bronze).withColumn("file_path", source_dir(F.col("_metadata.file_path")))


def refresh_silver(spark: SparkSession, bronze: str, silver: str, at: dt.datetime | None = None) -> list[dt.date | None]:
    """Rebuild the order dates that loads touched since silver's last run; returns these dates."""
    journal = Journal(spark, silver)
    taken = {r[0] for r in journal.read().where("event = 'built'").select(F.explode("items")).collect()}
    loads = [e.run for e in Journal(spark, bronze).entries("loaded") if e.run not in taken]
    if not loads:
        return []
    stored = bronze_rows(spark, bronze)
    touched = stored.where(F.col(LOAD).isin(loads)).select(F.make_date(*PARTITION_COLUMNS).alias("d")).distinct()
    dates = [r.d for r in touched.collect()]
    at = at or _now()
    store_silver(spark, on_dates(stored, dates).drop(LOAD), silver, at)
    journal.write("built", new_run(at), at, loads, dates)
    return dates


def follow_silver(
    spark: SparkSession, silver: str, target: str, build: Callable[[DataFrame], DataFrame]
) -> list[dt.date | None]:
    """Rebuild a table partitioned by ``order_date`` for the dates that silver rebuilt since
    the last run; returns these dates.  ``build`` makes the table's rows from silver's."""
    journal = Journal(spark, target)
    taken = {r[0] for r in journal.read().where("event = 'built'").select(F.explode("items")).collect()}
    builds = [e for e in Journal(spark, silver).entries("built") if e.run not in taken]
    if not builds:
        return []
    dates = list({d for e in builds for d in e.dates})
    overwrite_partitions(spark, build(on_dates(read_parquet(spark, silver), dates)), target, ["order_date"])
    at = _now()
    journal.write("built", new_run(at), at, [e.run for e in builds], dates)
    return dates


def refresh_gold_sales(spark: SparkSession, silver: str, sales: str) -> list[dt.date | None]:
    """Bring the distinct shipments up to date with silver."""
    return follow_silver(spark, silver, sales, sales_shipments)


def refresh_sketches(spark: SparkSession, silver: str, store: str) -> list[dt.date | None]:
    """Bring the stored summaries of each customer group's orders per day up to date with silver.

    :func:`tierflow.operators.approx.window_estimates` answers from them for any anchor date."""
    return follow_silver(spark, silver, store, daily_order_sketches)


def run_day(
    spark: SparkSession, source: str, paths: LayerPaths, layout: Sequence[tuple[str, str]], register: bool = True
) -> list[str]:
    """Bring all layers up to date with the files under ``source``; returns the loads made.

    A layer that fails stops the layers after it, and the next run takes up where this one
    stopped. Without new files no table changes."""
    loads = land_files(spark, source, paths.bronze, layout)
    bring_up_to_date(spark, paths, register)
    return loads


def bring_up_to_date(spark: SparkSession, paths: LayerPaths, register: bool = True) -> None:
    """Silver and both gold tables, from what bronze has loaded; then all are readable by name."""
    refresh_silver(spark, paths.bronze, paths.silver)
    refresh_gold_sales(spark, paths.silver, paths.gold_sales)
    customers = CustomerTable(spark, paths.gold_customer)
    customers.refresh(paths.silver)
    if register and customers.runs():
        register_table(spark, "bronze", "sales", paths.bronze, BRONZE_PARTITIONS)
        register_table(spark, "silver", "sales", paths.silver, PARTITION_COLUMNS)
        register_table(spark, "gold", "sales", paths.gold_sales, ["order_date"])
        customers.register("gold", "customer")
