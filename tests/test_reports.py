"""Each silver report equals its reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import re

import pytest
from compare import assert_matches_sql, data_dir
from pyspark.sql import functions as F

from tierflow.operators.reports import customer_history as history
from tierflow.operators.reports import month_end_snapshots
from tierflow.operators.reports import products_bought_together as pairs
from tierflow.plans import reports as P

CASES = [
    ("latest_order_date", P.latest_order_date_report, P.LATEST_ORDER_DATE_SQL),
    ("customer_order_counts", P.customer_order_counts_report, P.GOLD_CUSTOMER_SQL),
    ("customer_orders_as_of", P.customer_orders_as_of, P.CUSTOMER_ORDERS_AS_OF_SQL),
    ("sales_shipments", P.sales_shipments_report, P.GOLD_SALES_SQL),
    ("daily_order_counts", P.daily_order_counts, P.DAILY_ORDER_COUNTS_SQL),
    ("country_city_orders", P.country_city_orders, P.COUNTRY_CITY_ORDERS_SQL),
    ("orders_per_customer_histogram", P.orders_per_customer_histogram, P.ORDERS_PER_CUSTOMER_HISTOGRAM_SQL),
    ("monthly_segment_orders", P.monthly_segment_orders, P.MONTHLY_SEGMENT_ORDERS_SQL),
    ("customer_first_last_order", P.customer_first_last_order, P.CUSTOMER_FIRST_LAST_ORDER_SQL),
    ("product_order_counts", P.product_order_counts, P.PRODUCT_ORDER_COUNTS_SQL),
    ("order_totals", P.order_totals, P.ORDER_TOTALS_SQL),
    ("customer_latest_profile", P.customer_latest_profile, P.CUSTOMER_LATEST_PROFILE_SQL),
    ("new_customers_per_month", P.new_customers_per_month, P.NEW_CUSTOMERS_PER_MONTH_SQL),
    ("customer_retention_cohorts", P.customer_retention_cohorts, P.CUSTOMER_RETENTION_COHORTS_SQL),
    ("top_customers_by_orders", P.top_customers_by_orders, P.TOP_CUSTOMERS_BY_ORDERS_SQL),
    ("customer_sales_windows", P.customer_sales_windows, P.CUSTOMER_SALES_WINDOWS_SQL),
    ("sales_value_anomalies", P.sales_value_anomalies, P.SALES_VALUE_ANOMALIES_SQL),
    ("ship_date_anomalies", P.ship_date_anomalies, P.SHIP_DATE_ANOMALIES_SQL),
    ("customer_attribute_changes", P.customer_attribute_changes, P.CUSTOMER_ATTRIBUTE_CHANGES_SQL),
    ("rolling_30d_orders", P.rolling_30d_orders, P.ROLLING_30D_ORDERS_SQL),
    ("split_shipment_orders", P.split_shipment_orders, P.SPLIT_SHIPMENT_ORDERS_SQL),
    ("ship_mode_lead_time", P.ship_mode_lead_time, P.SHIP_MODE_LEAD_TIME_SQL),
    ("ship_mode_monthly_mix", P.ship_mode_monthly_mix, P.SHIP_MODE_MONTHLY_MIX_SQL),
    ("customer_history", P.customer_history, P.CUSTOMER_HISTORY_SQL),
    ("products_bought_together", P.products_bought_together, P.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("month_end_snapshots", P.month_end_snapshots_report, P.CUSTOMER_MONTHLY_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql, f"{name}@{scale}")


def test_history_periods_follow_ties_nulls_and_returning_values(spark):
    rows = [
        ("C", "2024-01-01", 1, "Ann", "x"), ("C", "2024-01-01", 2, "Bo", "x"), ("C", "2024-01-01", 2, None, "x"),
        ("C", "2024-01-05", 3, None, "x"), ("C", "2024-01-07", 4, "Bo", None), ("C", "2024-01-09", 5, None, "x"),
        ("D", "2024-01-01", 1, None, None), ("D", None, 2, "Di", "x"), (None, "2024-01-01", 1, "Ed", "x"),
    ]
    silver = spark.createDataFrame(rows, "customer_id string, order_date string, row_id long, customer_name string, segment string")
    got = history(silver.withColumn("country", F.lit("NL"))).orderBy("customer_id", "valid_from").collect()
    assert [(r.customer_id, str(r.valid_from)[8:], str(r.valid_to)[8:], r.customer_name, r.is_current) for r in got] == [
        ("C", "01", "06", None, False), ("C", "07", "08", "Bo", False), ("C", "09", "", None, True), ("D", "01", "", None, True),
    ]


def test_pairs_of_a_huge_order_are_split_and_complete(spark):
    lines = [("big", f"P{i:03}") for i in range(60)] + [("small", "P001"), ("small", "P000"), ("small", "P000"), ("one", "P000"), (None, "P002")]
    frame = spark.createDataFrame(lines, "order_id string, product_id string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in pairs(frame, block=7).collect()}
    assert len(got) == 60 * 59 // 2 and got["P000", "P001"] == (2, 3, 2) and got["P002", "P059"] == (1, 1, 1)


def test_month_end_snapshots_move_counts_and_not_orders(spark):
    silver = spark.createDataFrame(
        [("c", "o1", "2024-01-10"), ("c", "o1", "2024-03-05"), ("c", "o2", "2024-02-29"), ("c", None, "2024-04-01"), ("n", None, "2024-04-02")],
        "customer_id string, order_id string, order_date string",
    )
    snapshots = month_end_snapshots(silver)
    plan = snapshots._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(customer_id#\d+, anchor_date#\d+, order_id", plan)
    rows = {(r[0], f"{r[1]:%Y-%m}"): tuple(r[2:]) for r in snapshots.collect()}
    assert rows == {
        ("c", "2024-01"): (1, 1, 1, 1),
        ("c", "2024-02"): (1, 2, 2, 2),
        ("c", "2024-03"): (1, 2, 2, 2),
        ("c", "2024-04"): (0, 2, 2, 2),
        ("n", "2024-04"): (0, 0, 0, 0),
    }
