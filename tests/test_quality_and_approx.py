"""Quality reports pass on clean layers and catch planted faults; approximate
reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from compare import assert_same_rows, data_dir, duckdb_rows

from tierflow.operators.quality import silver_report
from tierflow.plans import jobs as J
from tierflow.plans import reports as P


def test_bronze_quality_report_counts(spark):
    folder = data_dir("sf0.001")
    report = {(r.check, r.subject): (r.violations, r.passed) for r in J.bronze_quality_report(spark, folder).collect()}
    assert len(report) == 13
    _, rows = duckdb_rows(folder, "SELECT count(*) FILTER (WHERE order_id IS NULL), count(*) FILTER (WHERE sales IS NULL) FROM order_lines")
    assert report[("not_null", "order_id")] == (rows[0][0], rows[0][0] == 0)
    assert report[("not_null", "sales")][0] == rows[0][1]
    assert report[("row_count", "bronze")] == (0, True)
    assert all(report[("required_column", c)] == (0, True) for c in ["file_path", "execution_datetime", "year", "month", "day"])


def test_silver_quality_report_passes_and_catches_duplicates(spark):
    folder = data_dir("sf0.001")
    clean = J.silver_quality_report(spark, folder).collect()
    assert len(clean) == 4 and all(r.passed for r in clean)
    silver = P._silver(spark, folder)
    doubled = silver.unionByName(silver.limit(3)).withColumnRenamed("sales", "Sales")
    report = {(r.check, r.subject): r.violations for r in silver_report(spark, doubled).collect()}
    assert report[("unique_key", "order_date,product_id,order_id")] == 3
    assert report[("snake_case_names", "silver")] == 1


@pytest.mark.parametrize("estimate", [J.approx_customer_window_counts, J.gold_customer_sketch_store])
def test_approx_window_counts_within_bounds(spark, estimate):
    folder = data_dir("sf0.01")
    exact = {tuple(r[:5]): r[5:] for r in duckdb_rows(folder, P.GOLD_CUSTOMER_SQL)[1]}
    approx = {tuple(r[:5]): tuple(r[5:]) for r in estimate(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, est in approx.items():
        for e, x in zip(est, exact[key]):
            assert e >= 0 and abs(e - x) <= max(0.05 * x, 2) and (e == 0) == (x == 0)


def test_approx_daily_distinct_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r[0]: (r[3], r[1]) for r in duckdb_rows(folder, P.DAILY_ORDER_COUNTS_SQL)[1]}
    got = J.approx_distinct_customers_daily(spark, folder).collect()
    assert {r.order_date for r in got} == set(exact)
    for r in got:
        for e, x in zip((r.approx_customers, r.approx_orders), exact[r.order_date]):
            assert abs(e - x) <= max(0.10 * x, 2)


def test_quantiles_are_values_of_the_group_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    _, rows = duckdb_rows(folder, P.SILVER_SQL.join(["WITH ", "SELECT ship_mode, sales FROM silver WHERE sales IS NOT NULL"]))
    groups: dict = {}
    for mode, sales in rows:
        groups.setdefault(mode, []).append(sales)
    for r in J.approx_sales_quantiles(spark, folder).collect():
        values = sorted(groups[r.ship_mode])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_exact_threshold(spark):
    folder = data_dir("sf0.01")
    _, rows = duckdb_rows(folder, P.SILVER_SQL.join(["WITH ", "SELECT customer_id, count(*) FROM silver GROUP BY 1"]))
    total = sum(c for _, c in rows)
    expected = [(k, c, c / total) for k, c in rows if c >= 0.01 * total]
    assert_same_rows(J.heavy_hitter_customers(spark, folder).collect(), expected, "heavy hitters")


def test_sample_takes_whole_orders_reproducibly(spark):
    folder = data_dir("sf0.01")
    first = J.sample_orders_for_review(spark, folder).collect()
    again = J.sample_orders_for_review(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    chosen = {r.order_id for r in first}
    _, rows = duckdb_rows(folder, P.SILVER_SQL.join(["WITH ", "SELECT order_id, count(*) FROM silver WHERE order_id IS NOT NULL GROUP BY 1"]))
    lines = dict(rows)
    assert len(first) == sum(lines[o] for o in chosen)
    n = len(lines)
    assert abs(len(chosen) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_csv_export_round_trip(spark):
    folder = data_dir("sf0.001")
    got = J.gold_csv_export(spark, folder).collect()
    _, expected = duckdb_rows(folder, P.GOLD_CUSTOMER_SQL)
    assert_same_rows(got, expected, "csv export")
