"""Writes and streams that stop halfway, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tierflow.operators.bronze import EXPORT_COLUMNS
from tierflow.plans.jobs import store_snapshots
from tierflow.sources.catalog import register_table
from tierflow.sources.storage import append_partitioned, overwrite_table, read_parquet, read_snapshot, set_aside
from tierflow.streaming import streams as S


def test_a_failed_snapshot_leaves_the_last_one_readable(spark, tmp_path):
    path = str(tmp_path / "snapshot")
    register_table(spark, "safe", "snapshot", overwrite_table(spark.range(3), path))
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id")), path)
    assert read_snapshot(spark, path).count() == spark.table("safe.snapshot").count() == 3
    register_table(spark, "safe", "snapshot", overwrite_table(spark.range(7), path))
    assert read_snapshot(spark, path).count() == spark.table("safe.snapshot").count() == 7


def test_a_table_that_began_with_bad_dates_stays_readable_by_name(spark, tmp_path):
    path, kind = str(tmp_path / "t"), "row_id long, year int, month int"
    for rows in ([(1, None, None)], [(2, 2024, 5)]):
        append_partitioned(spark, spark.createDataFrame(rows, kind), path, ["year", "month"])
        register_table(spark, "safe", "dated", path, ["year", "month"])
    assert sorted(r.row_id for r in spark.table("safe.dated").collect()) == [1, 2]


def test_a_range_is_read_without_opening_other_files(spark, tmp_path):
    path = str(tmp_path / "t")
    append_partitioned(spark, spark.createDataFrame([(1, 2023), (2, 2024)], "row_id long, year int"), path, ["year"])
    for file in (tmp_path / "t" / "year=2023").glob("*.parquet"):
        file.write_bytes(b"made unreadable")
        (file.parent / f".{file.name}.crc").unlink()
    assert [r.row_id for r in read_parquet(spark, path).where("year = 2024").collect()] == [2]


def test_daily_counts_survive_a_stop_between_merge_and_counts(spark, tmp_path, monkeypatch):
    values = {"row_id": 1, "order_id": "O1", "order_date": "05/03/2024", "product_id": "P1", "sales": 1.0}
    kinds = {"row_id": "long", "sales": "double"}
    row = [F.lit(values.get(c)).cast(kinds.get(c, "string")).alias(c) for c in EXPORT_COLUMNS]
    landed = spark.range(3).select(*row, F.lit("a/b.csv").alias("source_file"), F.current_timestamp().alias("landed_at"), "id")
    landed = landed.withColumns({"row_id": F.col("id"), "product_id": F.concat(F.lit("P"), F.col("id"))}).drop("id")
    landed.write.parquet(str(tmp_path / "landing"))

    def start() -> None:
        stream = S.landed_stream(spark, str(tmp_path / "landing"), landed.schema, files_per_batch=100)
        S.start_daily_counts(stream, *(str(tmp_path / x) for x in ("silver", "counts", "checkpoint"))).awaitTermination()

    with monkeypatch.context() as patched:
        patched.setattr(S, "daily_counts", lambda silver: 1 / 0)
        with pytest.raises(StreamingQueryException):
            start()
    start()
    assert [tuple(r)[:3] for r in read_parquet(spark, str(tmp_path / "counts")).select("orders", "lines").collect()] == [(1, 3)]


def test_a_rerun_of_one_month_replaces_only_its_snapshot(spark, tmp_path):
    silver = spark.createDataFrame([("C", "O1", "2024-01-05"), ("C", "O2", "2024-02-05")], "customer_id string, order_id string, order_date string")
    path = str(tmp_path / "snapshots")
    store_snapshots(spark, silver, path)
    kept = {p.name for p in (tmp_path / "snapshots" / "anchor_date=2024-01-31").glob("*.parquet")}
    more = silver.union(silver.select("customer_id", F.concat("order_id", F.lit("x")), "order_date"))
    store_snapshots(spark, more, path, [dt.date(2024, 2, 29)])
    got = {str(r.anchor_date): r.orders_to_date for r in read_parquet(spark, path).collect()}
    assert got == {"2024-01-31": 1, "2024-02-29": 4}
    assert {p.name for p in (tmp_path / "snapshots" / "anchor_date=2024-01-31").glob("*.parquet")} == kept


def test_rows_set_aside_outlive_their_source(spark, tmp_path):
    path = str(tmp_path / "source")
    spark.range(5).write.parquet(path)
    kept = set_aside(spark.read.parquet(path).where("id > 1"))
    spark.range(9).write.mode("overwrite").parquet(path)
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4]
    assert set_aside(kept.where("id > 9")).count() == 0
