"""Reports over the load-attempt log (``ingest_runs``) and the declared layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.columns import is_snake_case_col, normalize_name_col


def _seconds(start: str, end: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1_000_000.0)


def run_summary(runs: DataFrame) -> DataFrame:
    """Per (layer, status): runs, finished runs, mean and longest duration of the
    finished ones, and distinct files."""
    secs = F.when(F.col("finished_at").isNotNull(), _seconds("started_at", "finished_at"))
    return runs.groupBy("layer", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("finished_at").alias("finished"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
        F.count_distinct("file_name").alias("files"),
    )


def stopped_runs(runs: DataFrame) -> DataFrame:
    """Runs that never finished, and whether a later successful run of the same
    layer and file (NULL equal to NULL) exists.

    Only the latest success per (layer, file) matters, so the stopped runs are
    compared against that one row per key: no pairing of runs with runs."""
    latest_success = (
        runs.where(F.col("status") == "succeeded")
        .groupBy("layer", "file_name")
        .agg(F.max("started_at").alias("_last_success"))
    )
    stopped = runs.where(F.col("finished_at").isNull())
    joined = stopped.join(
        latest_success,
        (stopped["layer"] == latest_success["layer"]) & stopped["file_name"].eqNullSafe(latest_success["file_name"]),
        "left",
    )
    return joined.select(
        stopped["run_id"],
        stopped["layer"],
        stopped["file_name"],
        stopped["started_at"],
        stopped["status"],
        F.coalesce(F.col("_last_success") > stopped["started_at"], F.lit(False)).alias("superseded"),
    )


def restart_plan(landing_files: DataFrame, runs: DataFrame) -> DataFrame:
    """Landing files with no successful bronze run: attempts so far and the
    status and error of the latest one (ties to the higher run id)."""
    bronze = runs.where(F.col("layer") == "bronze")
    per_file = bronze.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("status") == "succeeded").alias("_done"),
        F.max_by(F.struct("status", "error"), F.struct("started_at", "run_id")).alias("_last"),
    )
    files = landing_files.select("file_name").distinct()
    joined = files.join(per_file, "file_name", "left")
    return joined.where(~F.coalesce(F.col("_done"), F.lit(False))).select(
        "file_name",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
    )


def normalized_names(source_columns: DataFrame) -> DataFrame:
    """Each declared column name, its normalised form, whether that is snake case,
    and whether another name normalises to the same text."""
    d = source_columns.select("column_name", normalize_name_col("column_name").alias("normalized"))
    counts = d.groupBy("normalized").agg(F.count_distinct("column_name").alias("_n"))
    return d.join(counts, "normalized").select(
        "column_name",
        "normalized",
        is_snake_case_col("normalized").alias("passes"),
        (F.col("_n") > 1).alias("collides"),
    )
