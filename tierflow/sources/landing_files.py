"""CSV export files in a landing folder, as numbered lines.

Files differ in the order and number of their columns, and hold lines that are no records,
so they are read as text; :mod:`tierflow.sources.landing` matches fields to each file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.session import shared_dir
from tierflow.sources.storage import fast_listing


def _root(spark: SparkSession, folder: str) -> str:
    """The folder as Spark writes it at the head of a file's path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


def _name(spark: SparkSession, folder: str) -> Column:
    """A file's path below ``folder``; Spark reports paths with special characters encoded."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substring(path, len(_root(spark, folder)) + 2, 1 << 30)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` (below ``folder``) of every CSV file, found without reading any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
    with fast_listing(spark):
        return files.load(folder).select(_name(spark, folder).alias("file_name"))


def read_lines(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """``file_name, line_no, line`` of the named files, numbered from 1 in each.

    Spark splits large files over tasks, so lines are numbered within their part of the
    file and shifted by the lines of the parts before it. The lines are kept in the shared
    folder, since headers, records and rejected lines are each taken from them.
    """
    if not names:
        return spark.createDataFrame([], "file_name string, line_no long, line string")
    shared_dir(spark)
    with fast_listing(spark):
        text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text([f"{folder}/{n}" for n in names])
    start = F.col("_metadata.file_block_start")
    raw = text.select(_name(spark, folder).alias("file_name"), start.alias("start"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    raw = raw.checkpoint()
    before = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = raw.groupBy("file_name", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.select("file_name", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return raw.join(parts, ["file_name", "start"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")
