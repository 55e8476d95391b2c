"""Intermediate tables in the shared folder, which cut lineage and outlive executors."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from tierflow.session import run_dir


class Scratch:
    """Tables of one run, under a new folder inside ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.n = spark, run_dir(spark, name), 0

    def store(self, table: DataFrame) -> DataFrame:
        """Write a table and read it back.

        What led to the table is then garbage. Spark deletes its shuffle files only when
        the driver collects garbage, by default every half hour, so it is asked to now.
        """
        self.n += 1
        path = f"{self.folder}/{self.n}"
        table.write.parquet(path)
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()
        return self.spark.read.schema(table.schema).parquet(path)

    def clear(self) -> None:
        """Delete this run's folder, once nothing reads its tables any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
