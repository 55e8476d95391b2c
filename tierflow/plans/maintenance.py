"""Maintenance of stored layers: backfills, compaction, partition-selective
rewrites and merges into silver."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.dates import parse_iso, utc_date
from tierflow.operators.bronze import PARTITION_COLUMNS
from tierflow.operators.changes import null_safe_on
from tierflow.operators.gold import sales_shipments
from tierflow.operators.silver import DEDUP_KEYS, to_silver
from tierflow.plans import layers as LY
from tierflow.plans.daily import LOAD, bronze_rows, land_rows
from tierflow.session import shared_dir
from tierflow.sources.catalog import register_table
from tierflow.sources.journal import Journal, new_run
from tierflow.sources.storage import dense_files, overwrite_partitions, parallel_writes, read_parquet, set_aside


class CompactionError(RuntimeError):
    """Compacted data differs from the data it replaces."""


def landed_in(landed: DataFrame, year: int) -> DataFrame:
    """The rows that landed in a year (UTC).

    A range of ``landed_at`` lets Spark skip the parts of files that hold other years only."""
    start, end = (
        F.make_timestamp_ltz(F.lit(y), *[F.lit(n) for n in (1, 1, 0, 0, 0)], F.lit("UTC")) for y in (year, year + 1)
    )
    return landed.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))


def load_in_batches(spark: SparkSession, landed: DataFrame, paths: LY.LayerPaths) -> list[int]:
    """Backfill bronze one landing year at a time, oldest first, as the daily
    loads would have: each year is its own append (its own run and files)."""
    years = sorted(
        r.y
        for r in landed.select(F.year(utc_date("landed_at")).alias("y")).distinct().collect()
        if r.y is not None
    )
    for year in years:
        LY.load_bronze(spark, landed_in(landed, year), paths, register=False)
    register_table(spark, "bronze", "sales", paths.bronze, PARTITION_COLUMNS)
    return years


def partition_checksums(bronze: DataFrame) -> DataFrame:
    """Per (year, month, day): rows and the sum of ``row_id``."""
    return bronze.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col("row_id").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)")
        .alias("checksum"),
    )


def compact_bronze(spark: SparkSession, paths: LY.LayerPaths) -> str:
    """Rewrite bronze into few large files per partition and switch the
    registered table to the new copy.

    The copy is written beside the current data and verified partition by
    partition (rows and row-id checksum) before the catalog switch, which is
    one metadata change: readers by name see the old files or the new ones,
    never a partition half rewritten.  The old files stay where they are."""
    before = read_parquet(spark, paths.bronze)
    target = f"{paths.root}/bronze/sales-compacted-{uuid.uuid4().hex[:8]}"
    with parallel_writes(spark), dense_files(spark):
        (
            before.hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("errorifexists")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(target)
        )
    old = partition_checksums(before).alias("b")
    new = partition_checksums(read_parquet(spark, target)).alias("a")
    mismatch = old.join(new, null_safe_on(old, new, PARTITION_COLUMNS), "full_outer").where(
        ~F.col("b.rows").eqNullSafe(F.col("a.rows")) | ~F.col("b.checksum").eqNullSafe(F.col("a.checksum"))
    )
    if not mismatch.isEmpty():
        raise CompactionError("compacted bronze differs from the original; catalog left unchanged")
    register_table(spark, "bronze", "sales", target, PARTITION_COLUMNS)
    return target


def rewrite_changed_sales(
    spark: SparkSession, silver: DataFrame, changes: DataFrame, paths: LY.LayerPaths
) -> None:
    """Rewrite only the gold-sales order-date partitions listed in ``changes``;
    the other partitions keep their files.  ``changes`` holds one row per
    calendar date at most, so it is broadcast to the semi-join."""
    dates = changes.select("order_date").distinct()
    fresh = sales_shipments(silver)
    rebuilt = fresh.join(F.broadcast(dates), fresh["order_date"].eqNullSafe(dates["order_date"]), "left_semi")
    overwrite_partitions(spark, rebuilt, paths.gold_sales, ["order_date"])


def merge_silver_rows(spark: SparkSession, incoming: DataFrame, silver_path: str) -> DataFrame:
    """Merge deduplicated silver rows into the stored silver at ``silver_path``:
    per key (NULL equal to NULL) the higher ``row_id`` wins, and an incoming row
    that is not higher never replaces the stored one.  Only partitions holding
    changed keys are rewritten; a missing table is created.

    Returns (stored) one row per inserted or updated key.  Applying the
    same rows again changes nothing, which makes a replayed batch harmless."""
    from tierflow.sources.storage import stored_schema

    incoming = set_aside(incoming)
    if stored_schema(spark, silver_path) is None:
        overwrite_partitions(spark, incoming, silver_path, PARTITION_COLUMNS)
        return incoming.select(
            *DEDUP_KEYS,
            F.lit("insert").alias("action"),
            F.lit(None).cast("long").alias("old_row_id"),
            F.col("row_id").alias("new_row_id"),
            F.lit(None).cast("double").alias("old_sales"),
            F.col("sales").alias("new_sales"),
        )
    current = _partitions_of(read_parquet(spark, silver_path), incoming)
    n = incoming.alias("n")
    o = current.alias("o")
    paired = n.join(o, null_safe_on(o, n, DEDUP_KEYS), "left")
    wins = F.col("o.row_id").isNull() | (F.col("n.row_id") > F.col("o.row_id"))
    changed = set_aside(paired.where(wins).select(
        *[F.col(f"n.{k}").alias(k) for k in DEDUP_KEYS],
        F.when(F.col("o.row_id").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        F.col("o.row_id").alias("old_row_id"),
        F.col("n.row_id").alias("new_row_id"),
        F.col("o.sales").alias("old_sales"),
        F.col("n.sales").alias("new_sales"),
    ))
    keys = changed.select(*DEDUP_KEYS)
    winners = incoming.join(keys, null_safe_on(incoming, keys, DEDUP_KEYS), "left_semi")
    in_touched = _partitions_of(read_parquet(spark, silver_path), winners)
    kept = in_touched.join(keys, null_safe_on(in_touched, keys, DEDUP_KEYS), "left_anti")
    columns = current.columns
    rebuilt = set_aside(kept.select(*columns).unionByName(winners.select(*columns)))
    overwrite_partitions(spark, rebuilt, silver_path, PARTITION_COLUMNS)
    return changed


def _partitions_of(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """``stored`` restricted to the date partitions that ``rows`` fall in.

    A key's order date fixes its partition, so only those partitions can hold
    the keys.  The list of dates is bounded by the calendar; it becomes a filter
    on the partition columns, which Spark applies to the directory listing."""
    dates = [r.d for r in rows.select(F.make_date(*PARTITION_COLUMNS).alias("d")).distinct().collect()]
    known = [d for d in dates if d is not None]
    cond = F.make_date(*PARTITION_COLUMNS).isin(known) if known else F.lit(False)
    if len(known) < len(dates):
        cond = cond | F.col(PARTITION_COLUMNS[0]).isNull()
    return stored.where(cond)


def merge_into_silver(
    spark: SparkSession, batch: DataFrame, paths: LY.LayerPaths, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Land ``batch`` in bronze as a load of its own, then merge that load's silver rows into
    stored silver (see :func:`merge_silver_rows`); returns the inserted and updated keys.

    Silver's journal notes the load and the dates it changed, so that gold follows them."""
    ts = run_ts or dt.datetime.now(dt.timezone.utc)
    load = new_run(ts)
    land_rows(spark, batch, paths.bronze, load, ts)
    landed_now = bronze_rows(spark, paths.bronze).where(F.col(LOAD) == load).drop(LOAD)
    changed = merge_silver_rows(spark, to_silver(landed_now, run_ts=ts), paths.silver)
    dates = [r.d for r in changed.select(parse_iso("order_date").alias("d")).distinct().collect()]
    Journal(spark, paths.silver).write("built", load, ts, [load], dates)
    return changed


def load_pending_files(
    spark: SparkSession,
    lines: DataFrame,
    runs: DataFrame,
    layout: list[tuple[str, str]],
    paths: LY.LayerPaths,
    run_log: str,
) -> DataFrame:
    """After a stop, load into bronze exactly the landing files that have no
    successful bronze run, once each, and append one ``succeeded`` run per file
    to the run log at ``run_log``.

    All pending files are appended in one write job: Spark commits its files
    only when the job succeeds, so the output of a stopped attempt never becomes
    visible, and a failure records no run (the next plan lists the files again).
    Returns the runs recorded."""
    from tierflow.operators.runs import restart_plan
    from tierflow.sources.landing import typed_records

    shared_dir(spark)
    pending = restart_plan(lines, runs).select("file_name").checkpoint()
    todo = lines.join(pending, "file_name", "left_semi")
    started = dt.datetime.now(dt.timezone.utc)
    LY.load_bronze(spark, typed_records(todo, layout).drop("_dir"), paths, register=False)
    finished = dt.datetime.now(dt.timezone.utc)
    first_id = runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    attempts = runs.where(F.col("layer") == "bronze").groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    recorded = pending.join(attempts, "file_name", "left").select(
        (F.lit(first_id) + F.row_number().over(Window.orderBy("file_name"))).cast("long").alias("run_id"),
        F.lit("bronze").alias("layer"),
        "file_name",
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(finished).cast("timestamp").alias("finished_at"),
        F.lit("succeeded").alias("status"),
        (F.coalesce(F.col("n"), F.lit(0)) + 1).cast("int").alias("attempt"),
        F.lit(None).cast("string").alias("error"),
    )
    recorded.write.mode("append").parquet(run_log)
    return recorded
