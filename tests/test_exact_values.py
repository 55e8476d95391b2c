"""Values that are easily lost between text files, patterns and counts. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from tierflow.functions.dates import parse_day_first
from tierflow.operators.reports import new_customers_per_month
from tierflow.sources.landing import fields_of
from tierflow.sources.storage import read_csv, write_csv


def test_csv_fields_may_be_empty_first_or_very_long(spark):
    long = "x" * 100_000 + '""' + "y"
    lines = [",a,b", "", f'1,"{long}",', '"a,b",c']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.fields for r in rows.select("i", fields_of(F.col("line")).alias("fields")).collect()}
    assert got == {0: ["", "a", "b"], 1: [""], 2: ["1", long.replace('""', '"'), ""], 3: ["a,b", "c"]}


def test_csv_export_keeps_padding_quotes_line_feeds_and_empty_text(spark, tmp_dir):
    rows = spark.createDataFrame([(1, " padded "), (2, 'a "quote", a comma'), (3, "two\nlines"), (4, ""), (5, None)], "i int, text string")
    write_csv(rows, f"{tmp_dir}/export")
    assert sorted(read_csv(spark, f"{tmp_dir}/export", rows.schema).collect()) == sorted(rows.collect())


def test_a_date_with_a_line_feed_is_no_date(spark):
    row = spark.createDataFrame([("05/03/2020", "05/03/2020\n")], "good string, bad string")
    assert tuple(row.select(parse_day_first("good"), parse_day_first("bad")).first()) == (date(2020, 3, 5), None)


def test_an_order_shared_by_two_new_customers_counts_once(spark):
    day = date(2020, 3, 5)
    silver = spark.createDataFrame([("a", "o1", day), ("b", "o1", day), ("b", "o2", date(2020, 4, 1))], "customer_id string, order_id string, order_date date")
    silver = silver.withColumn("order_date", F.date_format("order_date", "yyyy-MM-dd"))
    row = new_customers_per_month(silver).first()
    assert (row.year, row.month, row.new_customers, row.first_month_orders) == (2020, 3, 2, 1)
