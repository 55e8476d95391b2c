"""Registering stored layers in the session catalog, so SQL reads them by name.

Tables are external: dropping or re-creating one never touches its files.
Registration is synchronous and raises on failure, so a job that loads data
but cannot publish it fails instead of reporting success.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tierflow.sources.storage import fast_listing, read_parquet


class RegistrationError(RuntimeError):
    """A table could not be registered or refreshed."""


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}")


def register_table(
    spark: SparkSession,
    db: str,
    name: str,
    path: str,
    partition_cols: Sequence[str] = (),
) -> None:
    """Make the Parquet table at ``path`` queryable as ``db.name``.

    A first call creates the table; later calls make new partitions visible and,
    when the stored columns grew, re-create the table so new columns appear.
    Calling it twice changes nothing."""
    full = f"{db}.{name}"
    try:
        with fast_listing(spark):
            _register(spark, db, full, path, partition_cols)
    except Exception as err:
        raise RegistrationError(f"could not register {full} at {path}: {err}") from err


def _register(spark: SparkSession, db: str, full: str, path: str, partition_cols: Sequence[str]) -> None:
    ensure_database(spark, db)
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "VIEW":
        spark.sql(f"DROP VIEW {_quote(full)}")
    if spark.catalog.tableExists(full):
        # Types too: a partition column that held only NULL at first has none.
        same = spark.table(full).dtypes == read_parquet(spark, path).dtypes
        if same and not partition_cols and not _same_path(_location(spark, full), path):
            # A new version of a snapshot: readers see the old files or the new ones.
            spark.sql(f"ALTER TABLE {_quote(full)} SET LOCATION '{path}'")
        elif not same or not _same_path(_location(spark, full), path):
            spark.sql(f"DROP TABLE {_quote(full)}")
    if not spark.catalog.tableExists(full):
        spark.catalog.createTable(full, path=path, source="parquet", mergeSchema="true")
    if partition_cols:
        spark.sql(f"ALTER TABLE {_quote(full)} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {_quote(full)}")


def _location(spark: SparkSession, full: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(full)}").collect()
    return next((r.data_type for r in rows if r.col_name == "Location"), "")


def _same_path(a: str, b: str) -> bool:
    """Paths equal once a local ``file:`` scheme and repeated or trailing slashes are dropped."""

    def norm(p: str) -> str:
        p = re.sub(r"^file:(//)?", "", p)
        return re.sub(r"/+", "/", p).rstrip("/")

    return norm(a) == norm(b)


def table_summary(spark: SparkSession, tables: Sequence[tuple[str, str]]):
    """One row per registered (database, table): rows and columns seen by name."""
    from pyspark.sql import functions as F

    parts = [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(db).alias("database"),
            F.lit(name).alias("table_name"),
            "n_rows",
            F.lit(len(spark.table(f"{db}.{name}").columns)).cast("int").alias("n_columns"),
        )
        for db, name in tables
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def register_view(spark: SparkSession, db: str, name: str, sql: str) -> None:
    """Make a query readable as ``db.name``, in place of what had the name before."""
    full = f"{db}.{name}"
    try:
        ensure_database(spark, db)
        if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
            spark.sql(f"DROP TABLE {_quote(full)}")
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(full)} AS {sql}")
    except Exception as err:
        raise RegistrationError(f"could not register {full}: {err}") from err
