"""Data-quality checks that return a report instead of asserting.

Every report has the columns ``check, subject, violations, passed``.  Counting
checks over data run as one aggregate per table (one scan, partial
aggregation); schema checks read ``df.columns`` and touch no data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tierflow.functions.columns import as_column, is_snake_case

REPORT_SCHEMA = StructType(
    [
        StructField("check", StringType()),
        StructField("subject", StringType()),
        StructField("violations", LongType()),
        StructField("passed", BooleanType()),
    ]
)


def _report(rows: DataFrame) -> DataFrame:
    """``check, subject, violations`` plus ``passed = violations == 0``."""
    return rows.select(
        F.col("check").cast("string"),
        F.col("subject").cast("string"),
        F.col("violations").cast("long"),
        (F.col("violations") == 0).alias("passed"),
    )


def _counted(df: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One aggregate computing every (check, subject, count) at once, unpivoted."""
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    one_row = df.agg(*aggs)
    entries = ", ".join(
        f"'{check}', '{subject}', c{i}" for i, (check, subject, _) in enumerate(checks)
    )
    return one_row.selectExpr(f"stack({len(checks)}, {entries}) AS (check, subject, violations)")


def _schema_rows(spark: SparkSession, rows: Sequence[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(
        [(c, s, int(v)) for c, s, v in rows], "check string, subject string, violations bigint"
    )


def check_row_counts(source: DataFrame, target: DataFrame, subject: str = "bronze") -> DataFrame:
    """``row_count``: absolute difference between the two row counts."""
    target_rows = target.agg(F.count(F.lit(1))).scalar()
    diff = source.agg(F.count(F.lit(1)).alias("s")).select(
        F.lit("row_count").alias("check"),
        F.lit(subject).alias("subject"),
        F.abs(F.col("s") - target_rows).alias("violations"),
    )
    return _report(diff)


def check_not_null(df: DataFrame, cols: Sequence[str], check: str = "not_null") -> DataFrame:
    """Rows where each column is NULL (empty text is not NULL)."""
    return _report(_counted(df, [(check, c, as_column(c).isNull()) for c in cols]))


def check_required_columns(spark: SparkSession, df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """0 when the column exists, 1 otherwise; reads no data."""
    present = set(df.columns)
    return _report(_schema_rows(spark, [("required_column", c, 0 if c in present else 1) for c in cols]))


def check_column_names(spark: SparkSession, df: DataFrame, subject: str = "silver") -> DataFrame:
    """``snake_case_names``: names without a cased letter, with an upper-case
    letter or with a space."""
    bad = sum(1 for c in df.columns if not is_snake_case(c))
    return _report(_schema_rows(spark, [("snake_case_names", subject, bad)]))


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``unique_key``: key values (NULL equal to NULL) held by more than one row;
    counts offending keys, not surplus rows."""
    offending = df.groupBy(*keys).count().where(F.col("count") > 1)
    out = offending.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("unique_key").alias("check"), F.lit(",".join(keys)).alias("subject"), "violations"
    )
    return _report(out)


def bronze_report(spark: SparkSession, source: DataFrame, bronze: DataFrame) -> DataFrame:
    """The bronze checks: row counts, not-NULL keys and sales, non-NULL
    partitions and the lineage and partition columns."""
    not_null = ["order_id", "product_id", "order_date", "sales"]
    partitions = ["year", "month", "day"]
    counted = [("not_null", c, F.col(c).isNull()) for c in not_null if c in bronze.columns]
    counted += [("partition_not_null", c, F.col(c).isNull()) for c in partitions if c in bronze.columns]
    parts = [
        check_row_counts(source, bronze),
        _report(_counted(bronze, counted)),
        check_required_columns(spark, bronze, ["file_path", "execution_datetime", *partitions]),
    ]
    missing = [c for c in [*not_null, *partitions] if c not in bronze.columns]
    if missing:
        kinds = {c: "partition_not_null" if c in partitions else "not_null" for c in missing}
        parts.append(_report(_schema_rows(spark, [(kinds[c], c, 1) for c in missing])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_report(spark: SparkSession, silver: DataFrame, keys: Sequence[str] = ("order_date", "product_id", "order_id")) -> DataFrame:
    """The silver checks: snake-case names, lineage columns, unique key."""
    return (
        check_column_names(spark, silver)
        .unionByName(check_required_columns(spark, silver, ["file_path", "execution_datetime"]))
        .unionByName(check_unique_key(silver, list(keys)))
    )


#: Directory name Spark gives a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def silver_partition_checks(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Stored-silver consistency, one row per check with its violations:

    * ``partition_matches_date`` - year/month/day differ from the order date's;
    * ``file_path_partition`` - ``file_path`` does not end in the row's own
      ``year=Y/month=M/day=D/`` (the null partition under Spark's name for it);
    * ``execution_after_bronze`` - silver's stamp is not later than the bronze
      stamp of the same row (same key and row id)."""
    from tierflow.functions.dates import day_first_to_iso, parse_iso

    d = parse_iso(F.col("s.order_date"))
    same_parts = (
        F.col("s.year").eqNullSafe(F.year(d))
        & F.col("s.month").eqNullSafe(F.month(d))
        & F.col("s.day").eqNullSafe(F.dayofmonth(d))
    )

    def part(name: str) -> Column:
        value = F.coalesce(F.col(f"s.{name}").cast("string"), F.lit(NULL_PARTITION))
        return F.concat(F.lit(f"{name}="), value, F.lit("/"))

    suffix = F.concat(part("year"), part("month"), part("day"))
    keys = ["order_id", "product_id", "order_date", "row_id"]
    stamped = bronze.select(
        "order_id", "product_id", day_first_to_iso("order_date").alias("order_date"), "row_id", "execution_datetime"
    ).groupBy(*keys).agg(F.max("execution_datetime").alias("_bronze_ts"))
    s = silver.alias("s")
    b = stamped.alias("b")
    on = None
    for k in keys:
        c = F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}"))
        on = c if on is None else on & c
    joined = s.join(b, on, "left")
    counts = joined.agg(
        F.count_if(~same_parts).alias("partition_matches_date"),
        F.count_if(~F.col("s.file_path").endswith(suffix)).alias("file_path_partition"),
        F.count_if(~F.coalesce(F.col("s.execution_datetime") > F.col("_bronze_ts"), F.lit(False))).alias(
            "execution_after_bronze"
        ),
    )
    return counts.selectExpr(
        "stack(3, 'partition_matches_date', partition_matches_date, 'file_path_partition', file_path_partition, "
        "'execution_after_bronze', execution_after_bronze) AS (check, violations)"
    )
