"""Finding and reading files in a landing folder."""

from __future__ import annotations

from tierflow.sources.landing_files import landing_files, read_lines


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    names = [f"dt={n}/a.csv" for n in range(60)]
    for name in names:
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text("Row ID\n1\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "")
    try:
        files = landing_files(spark, str(tmp_path))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= context.defaultParallelism
    assert sorted(r.file_name for r in files.collect()) == sorted(names)
    assert read_lines(spark, str(tmp_path), names).count() == 120
