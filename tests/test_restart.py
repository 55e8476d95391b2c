"""A restart loads exactly the pending landing files, once, and records them."""

from __future__ import annotations

from compare import data_dir

from tierflow.operators.runs import restart_plan
from tierflow.plans import jobs as J
from tierflow.plans.layers import LayerPaths
from tierflow.plans.maintenance import load_pending_files
from tierflow.sources.landing import classify_lines
from tierflow.sources.tables import ingest_runs, landing_lines


def test_restart_loads_pending_files_once(spark, tmp_path):
    folder = data_dir("sf0.01")
    lines, runs = landing_lines(spark, folder), ingest_runs(spark, folder)
    pending = {r.file_name for r in restart_plan(lines, runs).collect()}
    assert pending
    paths = LayerPaths(str(tmp_path / "lake"))
    log = str(tmp_path / "runs")
    recorded = load_pending_files(spark, lines, runs, J.declared_types(spark, folder), paths, log)
    assert {r.file_name for r in recorded.collect()} == pending
    bronze = spark.read.parquet(paths.bronze)
    loaded = classify_lines(lines.where(lines.file_name.isin(sorted(pending)))).where("kind = 'loaded'").count()
    assert bronze.count() == loaded
    after = runs.unionByName(spark.read.parquet(log))
    assert restart_plan(lines, after).count() == 0
