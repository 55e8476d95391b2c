"""A table's journal: what each run meant to do and what it finished.

The journal lies in a hidden folder inside the table's own, which readers of the table
skip. Every entry is one row in one file, so it is there whole or not at all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ENTRY = "event string, run string, at timestamp, items array<string>, dates array<date>"


@dataclass(frozen=True)
class Journal:
    """Entries ``event, run, at, items, dates`` about the table at ``path``."""

    spark: SparkSession
    path: str

    def write(
        self, event: str, run: str, at: dt.datetime, items: Iterable[str] = (), dates: Sequence[dt.date | None] = ()
    ) -> None:
        entry = self.spark.createDataFrame([(event, run, at, list(items), list(dates))], ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/_journal")

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(ENTRY).parquet(f"{self.path}/_journal")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], ENTRY)

    def entries(self, event: str) -> list:
        """All entries of one kind, oldest first: a few for each run, without their items."""
        rows = self.read().where(f"event = '{event}'").select("run", "at", "dates").collect()
        return sorted(rows, key=lambda r: r.run)


def new_run(at: dt.datetime) -> str:
    """An id for the run that starts now; later runs sort later."""
    return f"r{at:%Y%m%dT%H%M%S%f}"
