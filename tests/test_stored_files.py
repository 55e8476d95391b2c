"""How tables are stored and read in parts: compression, landing years, date parts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tierflow.operators.bronze import add_date_parts
from tierflow.plans.maintenance import landed_in
from tierflow.sources.storage import overwrite_partitions


def _codecs(path: str) -> set[str]:
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in Path(path).rglob("*.parquet")}


def test_tables_are_stored_with_zstd_unless_the_session_chose_a_codec(spark, tmp_dir):
    rows = spark.range(10).select("id", (F.col("id") % 2).alias("part"))
    overwrite_partitions(spark, rows, f"{tmp_dir}/own", ["part"])
    assert _codecs(f"{tmp_dir}/own") == {"ZSTD"}
    spark.conf.set("spark.sql.parquet.compression.codec", "gzip")
    try:
        overwrite_partitions(spark, rows, f"{tmp_dir}/chosen", ["part"])
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    assert _codecs(f"{tmp_dir}/chosen") == {"GZIP"}


def test_a_landing_year_is_read_by_range(spark, tmp_dir):
    utc = dt.timezone.utc
    times = [
        dt.datetime(2019, 12, 31, 23, 59, 59, 999999, utc),
        dt.datetime(2020, 1, 1, tzinfo=utc),
        dt.datetime(2020, 12, 31, 23, 59, 59, 999999, utc),
        dt.datetime(2021, 1, 1, tzinfo=utc),
    ]
    spark.createDataFrame(list(enumerate(times)), "id int, landed_at timestamp").write.parquet(f"{tmp_dir}/landed")
    year = landed_in(spark.read.parquet(f"{tmp_dir}/landed"), 2020)
    assert sorted(r.id for r in year.collect()) == [1, 2]
    plan = year._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(landed_at,2020-01-01" in plan and "LessThan(landed_at," in plan


def test_a_date_is_parsed_once_for_its_three_parts(spark, tmp_dir):
    spark.createDataFrame([("29/02/2020",), ("30/02/2020",), (None,)], "order_date string").write.parquet(f"{tmp_dir}/dates")
    parts = add_date_parts(spark.read.parquet(f"{tmp_dir}/dates"))
    assert {tuple(r) for r in parts.collect()} == {("29/02/2020", 2020, 2, 29), ("30/02/2020", None, None, None), (None,) * 4}
    assert parts._jdf.queryExecution().executedPlan().toString().count("RLIKE") == 1
