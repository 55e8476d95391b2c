"""Streaming tasks read bounded parts of a micro-batch, however large it is."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierflow.streaming.streams import landed_stream, run_to_end, start_late_rows


def test_more_files_in_a_batch_make_more_tasks(spark, tmp_dir):
    rows = spark.range(0, 800, numPartitions=80).select(
        F.col("id").alias("row_id"),
        F.lit("o").alias("order_id"),
        F.lit("01/02/2020").alias("order_date"),
        F.to_timestamp(F.lit("2020-12-01")).alias("landed_at"),
        F.lit("a.csv").alias("source_file"),
    )
    rows.write.parquet(f"{tmp_dir}/landing")
    stream = landed_stream(spark, f"{tmp_dir}/landing", rows.schema, files_per_batch=80)
    run_to_end(spark, lambda: start_late_rows(stream, f"{tmp_dir}/late", f"{tmp_dir}/progress"))
    late = spark.read.parquet(f"{tmp_dir}/late")
    assert late.count() == 800
    # Spark counts 4 MB for opening a file, so a task that reads 16 MB takes 4 of the files at most.
    assert late.select(F.input_file_name()).distinct().count() >= 20
