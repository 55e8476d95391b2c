"""General-purpose building blocks the layer jobs are made of, for use on any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.columns import as_column


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULLs group together."""
    return df.select(*[as_column(c) for c in cols]).distinct()


def distinct_partitions(df: DataFrame, cols: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Partition values that hold rows (reads only partition columns)."""
    return distinct_rows(df, cols)


def count_distinct_by(df: DataFrame, keys: Sequence[str | Column], col: str = "order_id", name: str = "n") -> DataFrame:
    """Exact distinct non-NULL ``col`` per group."""
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(name))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def group_count_having(df: DataFrame, keys: Sequence[str], above: int = 1) -> DataFrame:
    """Row count per key, keeping keys with more than ``above`` rows."""
    return df.groupBy(*keys).count().where(F.col("count") > above)


def row_number_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "rn") -> DataFrame:
    """Numbers rows within each key in the given order (use ``desc_nulls_last``
    columns for newest first)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def top_k(df: DataFrame, cols: Sequence[str], k: int = 1) -> DataFrame:
    """The ``k`` rows greatest on ``cols`` (descending, NULLs last); planned as a
    per-task top-k followed by a merge of ``k`` rows per task."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols]).limit(k)


def sql_over_view(df: DataFrame, name: str, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL against ``df`` exposed as the temporary view ``name``; values are
    bound as named parameters (``:anchor``) rather than pasted into the text."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql, args=dict(args or {}))
