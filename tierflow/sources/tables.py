"""Readers for the landed tables: one Parquet table per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables that the jobs read.
ORDER_LINES = "order_lines"
LANDING_LINES = "landing_lines"
INGEST_RUNS = "ingest_runs"
SOURCE_COLUMNS = "source_columns"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_LINES)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_LINES)


def ingest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INGEST_RUNS)


def source_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SOURCE_COLUMNS)


def column_types(columns: DataFrame) -> list[tuple[str, str]]:
    """(name, type) of every declared column, in position order, columns added later last.

    The declaration holds a row for each column of the export."""
    order = (F.col("position").asc_nulls_last(), "added_on", "column_name")
    return [tuple(r) for r in columns.orderBy(*order).select("column_name", "data_type").collect()]
