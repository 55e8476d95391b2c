"""Landed-row and load-log reports equal their reference SQL on DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, data_dir

from tierflow.plans import jobs as J

CASES = [
    ("partition_inventory", J.partition_inventory, J.PARTITION_INVENTORY_SQL),
    ("late_arrivals", J.late_arrivals, J.LATE_ARRIVALS_SQL),
    ("quarantine_bad_dates", J.quarantine_bad_dates, J.QUARANTINE_BAD_DATES_SQL),
    ("duplicate_key_report", J.duplicate_key_report, J.DUPLICATE_KEY_REPORT_SQL),
    ("ingest_run_summary", J.ingest_run_summary, J.INGEST_RUN_SUMMARY_SQL),
    ("stopped_runs", J.stopped_runs, J.STOPPED_RUNS_SQL),
    ("bronze_restart_plan", J.bronze_restart_plan, J.BRONZE_RESTART_PLAN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_landed_report_matches_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), folder, sql, f"{name}@{scale}")
