"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import re

from compare import data_dir

from tierflow.operators.gold import customer_order_counts, sales_shipments
from tierflow.operators.silver import silver_from_landed
from tierflow.plans import jobs as J
from tierflow.plans import reports as P
from tierflow.sources.tables import order_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning)", plan))


def test_dedup_limits_each_key_before_the_shuffle(spark):
    folder = data_dir("sf0.001")
    plan = _plan(silver_from_landed(order_lines(spark, folder)))
    lines = [line for line in plan.splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
    assert len(lines) == 3 and "Exchange" in lines[1] and "WindowGroupLimit" in lines[2]


def test_customer_windows_use_no_expand(spark):
    folder = data_dir("sf0.001")
    plan = _plan(customer_order_counts(silver_from_landed(order_lines(spark, folder)), "2020-01-01"))
    assert "Expand" not in plan
    assert _exchanges(plan) == 3


def test_distinct_shipments_need_one_more_exchange(spark):
    folder = data_dir("sf0.001")
    plan = _plan(sales_shipments(silver_from_landed(order_lines(spark, folder))))
    assert _exchanges(plan) == 2


def test_report_scans_read_only_needed_columns(spark):
    plan = _plan(P.daily_order_counts(spark, data_dir("sf0.001")))
    scanned = re.search(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan).group(1)
    assert "product_name" not in scanned and "city" not in scanned and "sales" in scanned


def test_sales_range_reads_only_its_partitions(spark):
    df = J.sales_date_range(spark, data_dir("sf0.001"))
    plan = _plan(df)
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "order_date" in filters and "2024-01-01" in filters
