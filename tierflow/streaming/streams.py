"""Structured Streaming versions of the layer jobs.

The source is a folder of landed order-line files read with the streaming
file source (each file arrives whole).  Progress lives in a checkpoint folder,
so a stopped query restarts where it left off:

* bronze and the late-row table use Spark's file sink, which commits each
  micro-batch's files in its own log: a batch replayed after a failure is
  never stored twice, and readers see only committed files;
* silver, the per-date counts and the customer table use ``foreachBatch`` with
  writes that are idempotent per batch (a merge where an equal ``row_id`` never
  replaces a stored row, and partition overwrites of recomputed content), so a
  replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierflow.functions.columns import source_dir
from tierflow.functions.dates import parse_day_first, parse_iso
from tierflow.operators.bronze import PARTITION_COLUMNS, add_date_parts
from tierflow.operators.gold import anchor_of, customer_order_counts, latest_partition_date
from tierflow.operators.landed import late_rows
from tierflow.operators.silver import to_silver
from tierflow.plans.maintenance import merge_silver_rows
from tierflow.sources.catalog import register_table
from tierflow.sources.storage import overwrite_partitions, overwrite_table, read_parquet, small_reads


def landed_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Landed order lines as a stream; files are taken oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(source)
    )


def run_to_end(spark: SparkSession, start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has taken in all files that have arrived.

    Its tasks sort what they read, so meanwhile each reads a bounded part of a micro-batch."""
    with small_reads(spark):
        start().awaitTermination()


def bronze_rows(stream: DataFrame) -> DataFrame:
    """Bronze columns for streamed rows; ``execution_datetime`` is the time of
    the micro-batch that carries the row."""
    out = stream.withColumns(
        {"file_path": source_dir("source_file"), "execution_datetime": F.current_timestamp()}
    )
    out = add_date_parts(out, "order_date")
    return out.drop("source_file", "landed_at")


def start_bronze(stream: DataFrame, bronze_path: str, checkpoint: str) -> StreamingQuery:
    """Append streamed rows to bronze, partitioned by year/month/day, exactly once."""
    return (
        bronze_rows(stream)
        .writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def start_late_rows(stream: DataFrame, late_path: str, checkpoint: str, late_after: int = 30) -> StreamingQuery:
    """Divert rows landing more than ``late_after`` days after their order date to
    their own table.  Lateness depends only on each row's own values, so the
    result never depends on arrival order or batch boundaries."""
    return (
        late_rows(stream, late_after)
        .writeStream.format("parquet")
        .option("path", late_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _silver_batch(batch: DataFrame) -> DataFrame:
    return to_silver(batch)


def start_silver_upsert(stream: DataFrame, silver_path: str, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch into stored silver; the highest ``row_id`` wins per key."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, _batch_id: int) -> None:
        merge_silver_rows(spark, _silver_batch(batch), silver_path)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_counts(silver: DataFrame) -> DataFrame:
    """Per non-NULL order date: distinct orders and lines, with month partitions."""
    d = silver.withColumn("order_date", parse_iso("order_date")).where(F.col("order_date").isNotNull())
    return d.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines")
    ).withColumns({"year": F.year("order_date"), "month": F.month("order_date")})


def start_daily_counts(
    stream: DataFrame, silver_path: str, counts_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep per-order-date counts current: merge the batch into silver, then
    recompute the batch's months from silver and replace only those month
    partitions of the counts table.

    The months are the batch's own, whatever the merge changed: a batch replayed after a
    stop between merge and counts finds silver merged already, but its counts missing."""
    spark = stream.sparkSession

    def update(batch: DataFrame, _batch_id: int) -> None:
        merge_silver_rows(spark, _silver_batch(batch), silver_path)
        day = parse_day_first("order_date")
        # Bounded by the calendar, and a filter on partition columns alone.
        months = [r.m for r in batch.select((F.year(day) * 100 + F.month(day)).alias("m")).distinct().collect()]
        silver = read_parquet(spark, silver_path).where((F.col("year") * 100 + F.col("month")).isin(months))
        fresh = daily_counts(silver).checkpoint()
        overwrite_partitions(spark, fresh, counts_path, ["year", "month"])

    return (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_customer_counts(
    stream: DataFrame, silver_path: str, customer_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep gold customer current: merge the batch into silver, then rebuild the
    customer table from silver with the anchor taken from silver's partitions.
    A moving anchor changes every group's windows, so the table is replaced
    whole, and it is complete and consistent after each micro-batch."""
    spark = stream.sparkSession

    def update(batch: DataFrame, _batch_id: int) -> None:
        merge_silver_rows(spark, _silver_batch(batch), silver_path)
        silver = read_parquet(spark, silver_path)
        counts = customer_order_counts(silver, anchor_of(latest_partition_date(silver)))
        overwrite_table(counts, customer_path)

    return (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def refresh_bronze_catalog(spark: SparkSession, bronze_path: str) -> None:
    """Make the partitions the stream added visible by table name."""
    register_table(spark, "bronze", "sales", bronze_path, PARTITION_COLUMNS)
