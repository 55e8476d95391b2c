"""Stored layers: contents, lineage, reruns, catalog and schema evolution."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from compare import assert_same_rows, data_dir, duckdb_rows
from pyspark.sql import functions as F

from tierflow.operators.bronze import to_bronze
from tierflow.operators.silver import to_silver
from tierflow.plans import layers as LY
from tierflow.plans import reports as P
from tierflow.sources.catalog import table_summary
from tierflow.sources.storage import SchemaConflictError, append_partitioned, read_parquet
from tierflow.sources.tables import order_lines

SILVER_DATA = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "postal_code", "product_id", "product_name", "sales",
]


@pytest.fixture(scope="module")
def twice(spark, tmp_path_factory):
    """The whole medallion run, twice, on the same landing."""
    folder = data_dir("sf0.001")
    paths = LY.LayerPaths(str(tmp_path_factory.mktemp("layers")))
    landed = order_lines(spark, folder)
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    LY.run_layers(spark, landed, paths)
    first = {
        "silver": LY.stored_silver(spark, paths).drop("execution_datetime").collect(),
        "sales": LY.stored_gold_sales(spark, paths).collect(),
        "customer": LY.stored_gold_customer(spark, paths).collect(),
    }
    LY.run_layers(spark, landed, paths)
    return folder, paths, first, start


def test_bronze_appends_every_row_each_run(spark, twice):
    folder, paths, _, start = twice
    bronze = LY.stored_bronze(spark, paths)
    n = order_lines(spark, folder).count()
    assert bronze.count() == 2 * n
    stamps = [r[0] for r in bronze.select("execution_datetime").distinct().collect()]
    assert len(stamps) == 2 and all(s >= start - dt.timedelta(seconds=1) for s in stamps)
    assert bronze.where(~F.col("file_path").endswith("/")).count() == 0


def test_silver_matches_sql_and_rerun_keeps_it(spark, twice):
    folder, paths, first, _ = twice
    silver = LY.stored_silver(spark, paths)
    cols, expected = duckdb_rows(
        folder,
        P.SILVER_SQL.join(["WITH ", "SELECT " + ", ".join(SILVER_DATA)
                           + ", CAST(year(CAST(order_date AS DATE)) AS INT), CAST(month(CAST(order_date AS DATE)) AS INT),"
                           " CAST(day(CAST(order_date AS DATE)) AS INT) FROM silver"]),
    )
    got = silver.select(*SILVER_DATA, "year", "month", "day").collect()
    assert_same_rows(got, expected, "silver")
    assert_same_rows(silver.drop("execution_datetime").collect(), first["silver"], "silver rerun")
    suffix = F.concat(
        F.lit("year="), F.coalesce(F.col("year").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")),
        F.lit("/month="), F.coalesce(F.col("month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")),
        F.lit("/day="), F.coalesce(F.col("day").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")), F.lit("/"),
    )
    assert silver.where(~F.col("file_path").endswith(suffix)).count() == 0


def test_gold_tables_match_sql_and_rerun_keeps_them(spark, twice):
    folder, paths, first, _ = twice
    sales = LY.stored_gold_sales(spark, paths).collect()
    _, expected = duckdb_rows(folder, P.GOLD_SALES_SQL)
    assert_same_rows(sales, expected, "gold sales")
    assert_same_rows(sales, first["sales"], "gold sales rerun")
    customer = LY.stored_gold_customer(spark, paths).collect()
    _, expected = duckdb_rows(folder, P.GOLD_CUSTOMER_SQL)
    assert_same_rows(customer, expected, "gold customer")
    assert_same_rows(customer, first["customer"], "gold customer rerun")


def test_catalog_sees_every_layer(spark, twice):
    _, paths, _, _ = twice
    tables = [("bronze", "sales"), ("silver", "sales"), ("gold", "sales"), ("gold", "customer")]
    seen = {(r.database, r.table_name): (r.n_rows, r.n_columns) for r in table_summary(spark, tables).collect()}
    assert seen[("bronze", "sales")] == (LY.stored_bronze(spark, paths).count(), 19)
    assert seen[("silver", "sales")] == (LY.stored_silver(spark, paths).count(), 19)
    assert seen[("gold", "sales")][1] == 5 and seen[("gold", "customer")][1] == 9


def test_new_partition_and_column_become_visible(spark, tmp_path):
    from tierflow.sources.catalog import register_table

    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, 2020, 1, 1, 1.5)], "row_id bigint, year int, month int, day int, sales double")
    append_partitioned(spark, first, path, ["year", "month", "day"])
    register_table(spark, "evolve", "t", path, ["year", "month", "day"])
    register_table(spark, "evolve", "t", path, ["year", "month", "day"])
    assert spark.table("evolve.t").count() == 1
    second = spark.createDataFrame(
        [(2, 2021, 2, 3, 2.5, 0.1)], "row_id bigint, year int, month int, day int, sales double, discount double"
    )
    append_partitioned(spark, second, path, ["year", "month", "day"])
    register_table(spark, "evolve", "t", path, ["year", "month", "day"])
    rows = {r.row_id: r.discount for r in spark.table("evolve.t").collect()}
    assert rows == {1: None, 2: 0.1}


def test_type_drift_is_rejected_before_writing(spark, tmp_path):
    path = str(tmp_path / "t")
    append_partitioned(spark, spark.createDataFrame([(1, 1.5, 1)], "row_id bigint, sales double, day int"), path, ["day"])
    drifted = spark.createDataFrame([(2, 3, 2)], "row_id bigint, sales bigint, day int")
    with pytest.raises(SchemaConflictError):
        append_partitioned(spark, drifted, path, ["day"])
    assert spark.read.parquet(path).count() == 1


def _stored_files(path: str) -> int:
    return sum(1 for _ in Path(path).rglob("part-*.parquet"))


def test_silver_rows_move_once_and_large_dates_are_shared(spark, tmp_path, monkeypatch):
    days = F.format_string("%02d/03/2021", F.col("id") % 5 + 1)
    rows = spark.range(600).select(
        F.col("id").alias("row_id"),
        (F.col("id") % 40).cast("string").alias("order_id"),
        F.lit("p").alias("product_id"),
        F.when(F.col("id") % 7 > 0, days).alias("order_date"),
        F.lit(None).cast("string").alias("ship_date"),
        F.lit(1.0).alias("sales"),
        F.lit("a/b.csv").alias("source_file"),
    )
    by_key = to_silver(rows)
    by_date = to_silver(rows, date_tasks=4)
    assert by_date._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    kept = ["order_id", "order_date", "row_id", "year", "month", "day"]
    expected = sorted(map(str, by_key.select(kept).collect()))
    assert sorted(map(str, by_date.select(kept).collect())) == expected

    bronze = to_bronze(rows, date_col="order_date")
    for limit in (1_000_000, 90):
        monkeypatch.setattr(LY, "LARGE_DATE_ROWS", limit)
        path = str(tmp_path / f"silver-{limit}")
        LY.store_silver(spark, bronze, path, dt.datetime.now(dt.timezone.utc))
        assert sorted(map(str, read_parquet(spark, path).select(kept).collect())) == expected
        assert _stored_files(path) == 6
