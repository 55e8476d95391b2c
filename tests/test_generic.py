"""General-purpose operators on small made-up tables."""

from __future__ import annotations

import datetime as dt

from tierflow.functions.dates import parse_day_first, utc_date
from tierflow.operators.generic import (
    count_distinct_by,
    distinct_partitions,
    group_count_having,
    row_number_by,
    sql_over_view,
    top_k,
)
from pyspark.sql import functions as F


def test_sql_over_view_binds_parameters(spark):
    df = spark.createDataFrame([("a", dt.date(2020, 3, 5)), ("b", dt.date(2020, 1, 1))], "k string, d date")
    out = sql_over_view(df, "t", "SELECT k FROM t WHERE d BETWEEN date_sub(:anchor, 30) AND :anchor", {"anchor": dt.date(2020, 3, 5)})
    assert [r.k for r in out.collect()] == ["a"]


def test_top_k_sorts_descending_with_nulls_last(spark):
    df = spark.createDataFrame([(2020, 1), (2021, None), (2021, 5), (None, 9)], "y int, m int")
    assert [tuple(r) for r in top_k(df, ["y", "m"], 2).collect()] == [(2021, 5), (2021, None)]


def test_counts_and_partitions(spark):
    df = spark.createDataFrame(
        [(1, 1, "o1"), (1, 1, "o1"), (1, 1, "o2"), (None, None, None)], "year int, month int, order_id string"
    )
    assert sorted(distinct_partitions(df, ["year", "month"]).collect(), key=str) == sorted(
        [(1, 1), (None, None)], key=str
    )
    assert {tuple(r) for r in count_distinct_by(df, ["year"]).collect()} == {(1, 2), (None, 0)}
    assert [tuple(r) for r in group_count_having(df, ["order_id"]).collect()] == [("o1", 2)]
    ranked = row_number_by(df, ["year"], [F.col("order_id").desc_nulls_last()]).where("rn = 1").collect()
    assert {(r.year, r.order_id) for r in ranked} == {(1, "o2"), (None, None)}


def test_strict_day_first_parsing(spark):
    # Made-up date texts covering each malformed shape.
    texts = ["05/03/2020", "31/02/2020", "8/1/2020", " 05/03/2020", "2020-03-05", "", None, "00/05/2020", "15/13/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.p for r in df.select(parse_day_first("d").alias("p")).collect()]
    assert got == [dt.date(2020, 3, 5)] + [None] * 8


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 6, 30, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2024, 6, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
