"""CSV export files read straight from a landing folder.

A doubled quote inside a quoted field is a literal quote.  With a declared
schema, ``enforceSchema`` is off, so a file whose header names differ from the
schema's (a reordered header, say) fails the load instead of silently swapping
values.  Without one, types are inferred from the data (an extra pass).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierflow.operators.bronze import to_bronze

CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": False}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every CSV file under ``path``, header on line 1."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_bronze(
    spark: SparkSession, path: str, schema: StructType | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Bronze rows from the CSV files under ``path``: the source columns as read,
    ``file_path`` (the file's directory), the run's load time and date parts of
    ``Order Date``.  The file path is captured at the scan."""
    rows = csv_scan(spark, path, schema)
    return to_bronze(rows, path=F.col("_metadata.file_path"), run_ts=run_ts, date_col="Order Date")
