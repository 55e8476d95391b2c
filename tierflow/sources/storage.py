"""Parquet and CSV sinks for the layers.

Writes never funnel through one task.  Rows are *rebalanced* on the partition
columns: with adaptive execution on, Spark sizes the write tasks from the
data, splits a date that holds a large share of all rows over several tasks
(several files in its directory) and packs small dates together, so every
directory gets few, large files.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, StructType
from pyspark.errors import AnalysisException

from tierflow.session import run_dir
from tierflow.sources.journal import Journal, new_run


class SchemaConflictError(ValueError):
    """An append would store a column under a type other than the stored one."""


def recorded_schema(spark: SparkSession, path: str) -> StructType | None:
    """The table's schema as its writers noted it, in a hidden folder inside the table's.

    With it a table is read without opening the footer of every file first."""
    try:
        versions = [StructType.fromJson(json.loads(r.value)) for r in spark.read.text(f"{path}/_schema").collect()]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return max(versions, key=lambda v: len(v.fields), default=None)


def record_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Note the schema after a write that made the table or added columns to it."""
    version = spark.createDataFrame([(schema.json(),)], "value string")
    version.coalesce(1).write.mode("append").text(f"{path}/_schema")


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Merged schema of the Parquet table at ``path``; ``None`` when nothing is stored."""
    if (known := recorded_schema(spark, path)) is not None:
        return known
    try:
        with fast_listing(spark):
            return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def schema_conflicts(stored: StructType, incoming: StructType) -> list[str]:
    """Columns present in both schemas under different types (names compared
    case-insensitively, as Spark resolves them).  New columns are no conflict, nor are
    partition columns that hold nothing but NULL so far and thus have no type."""
    old = {f.name.lower(): f.dataType for f in stored.fields}
    return [
        f"{f.name}: stored {old[f.name.lower()].simpleString()}, incoming {f.dataType.simpleString()}"
        for f in incoming.fields
        if f.name.lower() in old and old[f.name.lower()] not in (f.dataType, NullType())
    ]


def check_append(spark: SparkSession, df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> StructType | None:
    """Reject an append whose column types conflict with what is stored;
    accept added columns (they read as NULL for earlier rows).

    Returns the schema to record after the write, or ``None`` if it is recorded already."""
    known = recorded_schema(spark, path)
    stored = known or stored_schema(spark, path)
    if stored is not None:
        conflicts = schema_conflicts(stored, df.schema)
        if conflicts:
            raise SchemaConflictError("append rejected: " + "; ".join(conflicts))
    held = {f.name.lower() for f in stored.fields if f.dataType != NullType()} if stored else set()
    added = [f for f in df.schema.fields if f.name.lower() not in held]
    if known is not None and not added:
        return None
    fields = [f for f in stored.fields if f.name.lower() in held] + added if stored else added
    keys = [c.lower() for c in partition_cols]
    return StructType(sorted(fields, key=lambda f: keys.index(f.name.lower()) + 1 if f.name.lower() in keys else 0))


def spread_rows(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows moved so that every partition is written by few tasks, a large one by several."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df.hint("rebalance")


#: Adaptive execution never coalesces write tasks below this size when the
#: session keeps Spark's default (1MB), so small tables still get one writer per
#: core; large tables are sized by the advisory partition size as usual.
MIN_WRITE_PARTITION = "64KB"
#: What a task reads at most when it sorts its input, if the session keeps Spark's default (128MB):
#: order lines take ten times their stored size in memory.
MAX_READ = "16MB"
_MIN_PARTITION_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _scoped_default(spark: SparkSession, key: str, value: str, defaults: tuple) -> Iterator[None]:
    """Set ``key`` to ``value`` for the block, unless the session chose its own value."""
    current = spark.conf.get(key, None)
    if current not in defaults:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, current)


def parallel_writes(spark: SparkSession):
    """Let small writes use every core (see :data:`MIN_WRITE_PARTITION`)."""
    return _scoped_default(spark, _MIN_PARTITION_KEY, MIN_WRITE_PARTITION, (None, "1MB", "1m", "1048576"))


def dense_files(spark: SparkSession):
    """Store tables with zstd, a third smaller than with Spark's default (snappy)."""
    return _scoped_default(spark, "spark.sql.parquet.compression.codec", "zstd", (None, "snappy"))


def fast_listing(spark: SparkSession):
    """List a table's partition directories with one task per core rather than
    one per directory (Spark's default caps at 10000 tasks, which for thousands
    of small date directories costs far more in scheduling than in listing)."""
    cores = str(max(1, spark.sparkContext.defaultParallelism))
    return _scoped_default(spark, _LISTING_KEY, cores, (None, "10000"))


def small_reads(spark: SparkSession):
    """Let each task read a bounded part of its input (see :data:`MAX_READ`)."""
    return _scoped_default(spark, "spark.sql.files.maxPartitionBytes", MAX_READ, (None, "128MB", "134217728", "134217728b"))


def append_partitioned(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    max_records_per_file: int = 0,
) -> None:
    """Append under ``key=value`` directories after the schema check.  Rows whose
    keys are NULL land in the null partition; none are dropped."""
    schema = check_append(spark, df, path, partition_cols)
    with parallel_writes(spark), dense_files(spark):
        (
            spread_rows(df, partition_cols)
            .write.mode("append")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    if schema is not None:
        record_schema(spark, path, schema)


def overwrite_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    max_records_per_file: int = 0,
    spread: bool = True,
) -> None:
    """Replace exactly the partitions that ``df`` holds rows for; other
    partitions keep their files.  A rerun therefore never appends copies.

    ``spread=False`` writes the rows from the tasks that hold them already."""
    schema = check_append(spark, df, path, partition_cols)
    with parallel_writes(spark), dense_files(spark):
        (
            (spread_rows(df, partition_cols) if spread else df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(*partition_cols)
            .parquet(path)
        )
    if schema is not None:
        record_schema(spark, path, schema)


def overwrite_table(df: DataFrame, path: str) -> str:
    """Replace a whole unpartitioned table (a snapshot such as gold customer).

    The new version is written into a folder of its own and then published by one entry in
    the table's journal, so a write that fails leaves readers the version before it.
    Returns the version's folder; older versions stay where they are."""
    at = dt.datetime.now(dt.timezone.utc)
    run = new_run(at)
    with dense_files(df.sparkSession):
        spread_rows(df, []).write.parquet(f"{path}/{run}")
    Journal(df.sparkSession, path).write("published", run, at)
    return f"{path}/{run}"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The last published version of a table that :func:`overwrite_table` wrote."""
    return spark.read.parquet(f"{path}/{Journal(spark, path).entries('published')[-1].run}")


def set_aside(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared folder and read back, so that its sources may be overwritten.

    Unlike a checkpoint this runs ``df`` once and stores columns, not rows."""
    path = run_dir(df.sparkSession, "set_aside")
    with dense_files(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV: fields holding a comma, quote or line feed are quoted with
    inner quotes doubled; NULL is an empty field and ``''`` is ``""``; dates are
    ``yyyy-MM-dd``."""
    (
        spread_rows(df, [])
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what :func:`write_csv` wrote, under a known schema: an empty
    unquoted field is NULL and ``""`` is the empty string (no text is taken to
    mean NULL)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .option("multiLine", True)
        .csv(path)
    )


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """A stored layer, partition columns recovered from directory names.

    The recorded schema spares opening every file; a table without one has its files'
    schemas merged."""
    with fast_listing(spark):
        if (known := recorded_schema(spark, path)) is not None:
            return spark.read.schema(known).parquet(path)
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
