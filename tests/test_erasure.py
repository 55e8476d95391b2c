"""Erasure leaves what a build without the erased customers would hold, also after a stop."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from tierflow.operators.gold import customer_order_counts, sales_shipments
from tierflow.operators.silver import silver_from_landed
from tierflow.plans import erasure as E
from tierflow.plans import layers as LY
from tierflow.sources.storage import read_parquet
from tierflow.sources.tables import order_lines


def rows(df, *drop) -> list[str]:
    return sorted(map(str, df.drop(*drop).collect()))


def test_erasure_equals_a_build_without_the_customers(spark, tmp_path, monkeypatch):
    landed = order_lines(spark, data_dir("sf0.001")).where("order_date IS NULL OR order_date RLIKE '^(0|1)[0-9]/0[1-4]/20(19|20)$|^.{0,9}$'")
    keeper = F.col("customer_id") == "CU-00-0000000"
    # Made up for the test: a dormant customer's correction of a line that a current customer placed.
    line = landed.where(keeper & F.col("order_date").endswith("2019") & F.col("order_id").isNotNull()).limit(1)
    correction = line.withColumns({"customer_id": F.lit("gone"), "row_id": F.lit(9_000_000_000_000)})
    landed = landed.union(correction).checkpoint()
    paths = LY.LayerPaths(str(tmp_path))
    LY.run_layers(spark, landed, paths)
    since = dt.date(2020, 1, 1)
    gone = {r.customer_id for r in E.dormant_customers(read_parquet(spark, paths.bronze), since).collect()}
    assert "gone" in gone and "CU-00-0000000" not in gone
    customers = spark.createDataFrame([(c,) for c in sorted(gone)], "customer_id string")
    files = {str(p) for p in tmp_path.glob("silver/sales/year=*/**/*.parquet")}
    with monkeypatch.context() as patched:
        patched.setattr(E, "to_silver", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            E.erase_customers(spark, paths, customers)
    report = {r.table_name: (r.rows_before, r.rows_after) for r in E.erase_customers(spark, paths, customers).collect()}
    left = landed.where(F.col("customer_id").isNull() | ~F.col("customer_id").isin(gone))
    silver = silver_from_landed(left)
    lineage = ("file_path", "execution_datetime")
    assert LY.stored_bronze(spark, paths).count() == left.count() == report["bronze.sales"][1]
    assert rows(LY.stored_silver(spark, paths), *lineage) == rows(silver.select(LY.BRONZE_COLUMNS), *lineage)
    assert rows(LY.stored_gold_sales(spark, paths)) == rows(sales_shipments(silver))
    assert rows(LY.stored_gold_customer(spark, paths)) == rows(customer_order_counts(silver)) == rows(spark.table("gold.customer"))
    assert len({str(p) for p in tmp_path.glob("silver/sales/year=*/**/*.parquet")} & files) > 0
    for file in tmp_path.glob("**/*.parquet"):
        if "customer_id" in pq.read_schema(file).names:
            assert not gone & set(pq.ParquetFile(file).read(["customer_id"])["customer_id"].to_pylist())
    assert all(a == b for a, b in (tuple(r)[1:] for r in E.erase_customers(spark, paths, customers).collect()))
