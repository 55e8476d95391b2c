"""Change reports (earlier build vs the build over all landings) equal their SQL."""

from __future__ import annotations

import pytest
from compare import assert_matches_sql, data_dir

from tierflow.plans import jobs as J

CASES = [
    ("gold_customer_changes", J.gold_customer_changes, J.GOLD_CUSTOMER_CHANGES_SQL),
    ("gold_sales_late_partitions", J.gold_sales_late_partitions, J.GOLD_SALES_LATE_PARTITIONS_SQL),
    ("silver_merge_changes", J.silver_merge_changes, J.SILVER_MERGE_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_change_report_matches_sql(spark, name, job, sql):
    folder = data_dir("sf0.001")
    assert_matches_sql(job(spark, folder), folder, sql, name)
