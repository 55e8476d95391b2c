"""Jobs that read the landed tables under ``folder`` and, where the job's purpose
is a stored table, write it under a fresh folder inside the cluster's shared
folder (``spark.checkpoint.dir``) and return the stored rows.

Returned frames are lazy; stored tables are left in place so they stay readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators import approx as A
from tierflow.operators import landed as L
from tierflow.operators import quality as Q
from tierflow.operators import reports as R
from tierflow.operators import runs as U
from tierflow.operators.bronze import PARTITION_COLUMNS
from tierflow.operators.gold import SALES_COLUMNS, anchor_of, latest_order_date
from tierflow.operators.silver import silver_from_landed
from tierflow.plans import layers as LY
from tierflow.plans.customer_state import CustomerTable
from tierflow.plans.daily import land_rows, refresh_silver, refresh_sketches
from tierflow.plans.erasure import dormant_customers, erase_customers
from tierflow.session import run_dir
from tierflow.sources import landing as LD
from tierflow.sources.catalog import register_table, table_summary
from tierflow.sources.journal import new_run
from tierflow.sources.storage import overwrite_partitions, read_csv, read_parquet, write_csv
from tierflow.sources.tables import column_types, ingest_runs, landing_lines, order_lines, source_columns

#: Landing cutoff used by the change reports: rows landed before it form the
#: earlier build.
LANDING_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
#: Customers whose last order is older are erased.
RETAINED_SINCE = dt.date(2020, 1, 1)
#: Where the rows after the first cutoff are split again into two loads.
LATER_CUTOFF = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
#: Order-date range read by :func:`sales_date_range`.
SALES_RANGE = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))


def _paths(spark: SparkSession, name: str) -> LY.LayerPaths:
    return LY.LayerPaths(run_dir(spark, name))


def _landed_anchor(landed: DataFrame):
    return anchor_of(latest_order_date(landed, day_first=True))


# ---------------------------------------------------------------- stored layers


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every order line in bronze (append, partitioned by year/month/day)."""
    paths = _paths(spark, "bronze_ingest")
    LY.load_bronze(spark, order_lines(spark, folder), paths)
    return LY.stored_bronze(spark, paths)


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, then silver rebuilt from stored bronze; returns stored silver."""
    paths = _paths(spark, "silver_clean")
    LY.load_bronze(spark, order_lines(spark, folder), paths)
    LY.build_silver(spark, paths)
    return LY.stored_silver(spark, paths)


def gold_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shipments stored by order date; returns the stored table."""
    paths = _paths(spark, "gold_sales")
    LY.build_gold_sales(spark, silver_from_landed(order_lines(spark, folder)), paths)
    return LY.stored_gold_sales(spark, paths)


def gold_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer order counts, overwritten whole; returns the stored table."""
    paths = _paths(spark, "gold_customer")
    landed = order_lines(spark, folder)
    LY.build_gold_customer(spark, silver_from_landed(landed), paths, anchor=_landed_anchor(landed))
    return LY.stored_gold_customer(spark, paths)


def _gold_source(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of silver that the gold tables need, kept in the shared folder for both."""
    columns = dict.fromkeys([*SALES_COLUMNS, "customer_id", "customer_name", "segment", "country"])
    return silver_from_landed(order_lines(spark, folder)).select(*columns).checkpoint()


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Gold sales, the anchor and gold customer from one silver snapshot.

    Silver is checkpointed once into the shared folder, which fixes its content
    for both tables and cuts the lineage the two writes would otherwise rerun."""
    paths = _paths(spark, "gold_layer")
    silver = _gold_source(spark, folder)
    LY.build_gold_sales(spark, silver, paths)
    LY.build_gold_customer(spark, silver, paths, anchor=anchor_of(latest_order_date(silver)))
    return LY.stored_gold_customer(spark, paths)


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Landing -> bronze -> silver -> gold through stored layers; returns gold customer."""
    paths = _paths(spark, "medallion_run")
    LY.run_layers(spark, order_lines(spark, folder), paths)
    return LY.stored_gold_customer(spark, paths)


LAYER_TABLES = [("bronze", "sales"), ("silver", "sales"), ("gold", "sales"), ("gold", "customer")]


def catalog_register_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Stores every layer, registers the four tables and reports what SQL sees by name."""
    paths = _paths(spark, "catalog_register_layers")
    LY.run_layers(spark, order_lines(spark, folder), paths)
    return table_summary(spark, LAYER_TABLES)


def gold_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Both gold tables as headed CSV; returns the customer CSV read back."""
    paths = _paths(spark, "gold_csv_export")
    silver = _gold_source(spark, folder)
    LY.build_gold_sales(spark, silver, paths, register=False)
    LY.build_gold_customer(spark, silver, paths, anchor=anchor_of(latest_order_date(silver)), register=False)
    customer = LY.stored_gold_customer(spark, paths)
    write_csv(LY.stored_gold_sales(spark, paths), f"{paths.root}/export/sales")
    write_csv(customer, f"{paths.root}/export/customer")
    return read_csv(spark, f"{paths.root}/export/customer", customer.schema)


def sales_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored gold sales of one order-date range; the filter on the partition
    column prunes the scan to that range's directories."""
    paths = _paths(spark, "sales_date_range")
    LY.build_gold_sales(spark, silver_from_landed(order_lines(spark, folder)), paths, register=False)
    start, end = SALES_RANGE
    return LY.stored_gold_sales(spark, paths).where(F.col("order_date").between(F.lit(start), F.lit(end)))


def silver_partition_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Checks that stored silver rows sit in their order date's partition, point
    at their bronze directory and were stamped after bronze."""
    paths = _paths(spark, "silver_partition_consistency")
    LY.load_bronze(spark, order_lines(spark, folder), paths, register=False)
    LY.build_silver(spark, paths, register=False)
    return Q.silver_partition_checks(read_parquet(spark, paths.silver), read_parquet(spark, paths.bronze))


def store_snapshots(spark: SparkSession, silver: DataFrame, path: str, months: list[dt.date] | None = None) -> None:
    """Store the month-end order counts, one partition for each month end.

    With ``months`` (month ends) only their partitions are built and replaced."""
    snapshots = R.month_end_snapshots(silver)
    wanted = snapshots if months is None else snapshots.where(F.col("anchor_date").isin(months))
    overwrite_partitions(spark, wanted, path, ["anchor_date"])


def customer_monthly_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end order-count snapshots, one stored partition per anchor month."""
    root = run_dir(spark, "customer_monthly_snapshots")
    store_snapshots(spark, silver_from_landed(order_lines(spark, folder)), f"{root}/snapshots")
    stored = read_parquet(spark, f"{root}/snapshots")
    return stored.select(
        "customer_id", "anchor_date", "orders_30d", "orders_180d", "orders_365d", "orders_to_date"
    )


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose order date does not parse, stored in their own table (they
    also stay in bronze); returns the stored rows."""
    root = run_dir(spark, "quarantine_bad_dates")
    bad = L.bad_order_dates(order_lines(spark, folder))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return read_parquet(spark, f"{root}/quarantine")


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze loaded in several small runs, then compacted; per partition the
    rows and the row-id checksum after compaction."""
    from tierflow.plans.maintenance import compact_bronze, load_in_batches, partition_checksums

    paths = _paths(spark, "bronze_compaction")
    load_in_batches(spark, order_lines(spark, folder), paths)
    compacted = compact_bronze(spark, paths)
    return partition_checksums(read_parquet(spark, compacted))


# ---------------------------------------------------------------- daily loads


def _load_in_turn(spark: SparkSession, landed: DataFrame, paths: LY.LayerPaths, cutoffs: list[dt.datetime], refresh) -> None:
    """Land the rows up to each cutoff, then the rest, and call ``refresh`` after every load."""
    at = F.col("landed_at")
    bounds = [None, *cutoffs, None]
    for after, before in zip(bounds[:-1], bounds[1:]):
        batch = landed.where(at >= F.lit(after)) if after else landed
        now = dt.datetime.now(dt.timezone.utc)
        land_rows(spark, batch.where(at < F.lit(before)) if before else batch, paths.bronze, new_run(now), now)
        refresh()


def silver_incremental_build(spark: SparkSession, folder: str) -> DataFrame:
    """Silver built from the rows landed before the cutoff, then brought up to date with
    the later ones by rebuilding only the order dates that they touch."""
    paths = _paths(spark, "silver_incremental_build")
    _load_in_turn(
        spark, order_lines(spark, folder), paths, [LANDING_CUTOFF], lambda: refresh_silver(spark, paths.bronze, paths.silver)
    )
    register_table(spark, "silver", "sales", paths.silver, PARTITION_COLUMNS)
    return LY.stored_silver(spark, paths)


def gold_customer_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Gold customer kept current over three loads, counting again only the groups that each one changes."""
    paths = _paths(spark, "gold_customer_incremental")
    customers = CustomerTable(spark, paths.gold_customer)

    def refresh() -> None:
        refresh_silver(spark, paths.bronze, paths.silver)
        customers.refresh(paths.silver)

    _load_in_turn(spark, order_lines(spark, folder), paths, [LANDING_CUTOFF, LATER_CUTOFF], refresh)
    customers.register("gold", "customer")
    return customers.read()


def gold_customer_sketch_store(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate customer counts from stored daily summaries, which a later load updates
    for the order dates that it touches."""
    paths = _paths(spark, "gold_customer_sketch_store")
    store = f"{paths.root}/gold/customer_sketches"

    def refresh() -> None:
        refresh_silver(spark, paths.bronze, paths.silver)
        refresh_sketches(spark, paths.silver, store)

    _load_in_turn(spark, order_lines(spark, folder), paths, [LANDING_CUTOFF], refresh)
    sketches = read_parquet(spark, store)
    return A.window_estimates(sketches, sketches.agg(F.max("order_date")).scalar())


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase customers without an order since the retention date from all four stored tables."""
    paths = _paths(spark, "customer_erasure")
    LY.run_layers(spark, order_lines(spark, folder), paths)
    return erase_customers(spark, paths, dormant_customers(read_parquet(spark, paths.bronze), RETAINED_SINCE))


# ---------------------------------------------------------------- quality


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze checks over order lines (source) and stored bronze."""
    paths, source = _paths(spark, "bronze_quality_report"), order_lines(spark, folder)
    LY.load_bronze(spark, source, paths, register=False)
    return Q.bronze_report(spark, source, read_parquet(spark, paths.bronze))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The silver checks over stored silver: snake-case names, lineage columns, unique key."""
    paths = _paths(spark, "silver_quality_report")
    LY.load_bronze(spark, order_lines(spark, folder), paths, register=False)
    LY.build_silver(spark, paths, register=False)
    return Q.silver_report(spark, read_parquet(spark, paths.silver))


# ---------------------------------------------------------------- landed rows


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze date partitions with row, file and arrival figures."""
    return L.partition_inventory(order_lines(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """How late lines land after their order date, per order month."""
    return L.late_arrivals(order_lines(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Silver keys carried by more than one landed row."""
    return L.duplicate_keys(order_lines(spark, folder))


# ---------------------------------------------------------------- landing files


def landing_file_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: blank, loaded and quarantined lines and the trailer."""
    return LD.reconcile(landing_lines(spark, folder))


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type a schema-less load would infer for each file's columns."""
    return LD.infer_types(landing_lines(spark, folder))


def declared_layout(spark: SparkSession, folder: str) -> list[str]:
    """Declared column names in position order (a schema: a handful of rows)."""
    rows = (
        source_columns(spark, folder)
        .where(F.col("position").isNotNull())
        .orderBy("position")
        .select("column_name")
        .collect()
    )
    return [r.column_name for r in rows]


def declared_types(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Every declared column with its type."""
    return column_types(source_columns(spark, folder))


def bronze_ingest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Land the landing files' lines in bronze.

    Each data line with its header's field count is loaded, fields matched to
    the declared columns by header name (so reordered headers and added
    columns load correctly) and typed by the declared layout; empty fields are
    NULL.  Other non-blank lines, and lines with a value of another type, go to a
    quarantine table with their file and line number.  Bronze is appended, partitioned by the order date's parts."""
    paths = _paths(spark, "bronze_ingest_csv")
    lines = landing_lines(spark, folder)
    layout = declared_types(spark, folder)
    LY.load_bronze(spark, LD.typed_records(lines, layout).drop("_dir"), paths)
    LD.rejected_lines(lines, layout).write.mode("overwrite").parquet(f"{paths.root}/quarantine")
    return read_parquet(spark, paths.bronze)


def schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing file's header and Sales values against the declared layout."""
    return LD.header_drift(landing_lines(spark, folder), declared_layout(spark, folder))


def column_name_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised export column names, snake-case check and collisions."""
    return U.normalized_names(source_columns(spark, folder))


# ---------------------------------------------------------------- load log


def ingest_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load attempts per layer and status, and how long finished ones took."""
    return U.run_summary(ingest_runs(spark, folder))


def stopped_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts that never finished and whether a later success covered them."""
    return U.stopped_runs(ingest_runs(spark, folder))


def bronze_restart_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files that still need a bronze load after a stop."""
    return U.restart_plan(landing_lines(spark, folder), ingest_runs(spark, folder))


# ---------------------------------------------------------------- approximate


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers and orders per order date."""
    return A.approx_distinct_per_day(silver_from_landed(order_lines(spark, folder)))


def approx_customer_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gold customer counts estimated from mergeable per-day sketches."""
    landed = order_lines(spark, folder)
    return A.approx_window_counts(silver_from_landed(landed), _landed_anchor(landed))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per ship mode."""
    return A.approx_sales_quantiles(silver_from_landed(order_lines(spark, folder)))


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least one percent of silver lines."""
    return A.heavy_hitters(silver_from_landed(order_lines(spark, folder)))


SAMPLE_COLUMNS = ["row_id", "order_id", "product_id", "order_date", "customer_id", "segment", "sales"]


def sample_orders_for_review(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of whole orders."""
    silver = silver_from_landed(order_lines(spark, folder))
    return A.sample_whole_orders(silver, 0.01, seed).select(*SAMPLE_COLUMNS)


# ---------------------------------------------------------------- changes


def _landed_before(landed: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return landed.where(F.col("landed_at") < F.lit(cutoff))


def gold_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Gold customer rows that differ between the build before the landing
    cutoff and the build over all landings, stored as a table for those who follow it."""
    from tierflow.operators.changes import customer_changes

    landed = order_lines(spark, folder)
    feed = f"{run_dir(spark, 'gold_customer_changes')}/changes"
    customer_changes(_landed_before(landed, LANDING_CUTOFF), landed).write.parquet(feed)
    return read_parquet(spark, feed)


def gold_sales_late_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Order-date partitions of gold sales that late-landed rows change; only
    those partitions are rewritten in the stored table."""
    from tierflow.operators.changes import sales_partition_changes
    from tierflow.plans.maintenance import rewrite_changed_sales

    landed = order_lines(spark, folder)
    old = _landed_before(landed, LANDING_CUTOFF)
    paths = _paths(spark, "gold_sales_late_partitions")
    LY.build_gold_sales(spark, silver_from_landed(old), paths, register=False)
    changes = sales_partition_changes(old, landed).checkpoint()
    rewrite_changed_sales(spark, silver_from_landed(landed), changes, paths)
    return changes


def silver_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rows landed after the cutoff into the earlier silver and report
    every inserted or replaced key; the stored silver is updated in place."""
    from tierflow.plans.maintenance import merge_into_silver

    landed = order_lines(spark, folder)
    paths = _paths(spark, "silver_merge_changes")
    batch = landed.where(F.col("landed_at") >= F.lit(LANDING_CUTOFF))
    now = dt.datetime.now(dt.timezone.utc)
    land_rows(spark, _landed_before(landed, LANDING_CUTOFF), paths.bronze, new_run(now), now)
    refresh_silver(spark, paths.bronze, paths.silver)
    return merge_into_silver(spark, batch, paths)



# ---------------------------------------------------------------- reference SQL
#: Strict day-first order date of a landed row, as a date.
_ORDER_DATE_SQL = (
    "CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(order_date, 7, 4) <> '0000' "
    "THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END"
)

PARTITION_INVENTORY_SQL = f"""
WITH d AS (SELECT *, {_ORDER_DATE_SQL} AS od FROM order_lines)
SELECT CAST(year(od) AS INT) AS year, CAST(month(od) AS INT) AS month, CAST(day(od) AS INT) AS day,
  count(*) AS rows, count(DISTINCT source_file) AS source_files,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM d GROUP BY ALL
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT *, {_ORDER_DATE_SQL} AS od FROM order_lines),
l AS (SELECT *, CAST(CAST(timezone('UTC', landed_at) AS DATE) - od AS INT) AS lag FROM d WHERE od IS NOT NULL)
SELECT CAST(year(od) AS INT) AS year, CAST(month(od) AS INT) AS month, count(*) AS lines,
  count(*) FILTER (WHERE lag > 30) AS late_lines, max(lag) AS max_lag_days,
  count(DISTINCT source_file) FILTER (WHERE lag > 30) AS late_files
FROM l GROUP BY ALL
"""

QUARANTINE_BAD_DATES_SQL = f"""
SELECT row_id, order_id, order_date AS order_date_text, source_file,
  CASE WHEN order_date IS NULL THEN 'null'
       WHEN regexp_full_match(order_date, '\\s*') THEN 'blank'
       WHEN regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN 'calendar'
       ELSE 'format' END AS reason
FROM order_lines WHERE ({_ORDER_DATE_SQL}) IS NULL
"""

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT order_id, product_id, strftime({_ORDER_DATE_SQL}, '%Y-%m-%d') AS order_date, count(*) AS n_rows,
  count(DISTINCT row_id) AS n_row_ids, max(row_id) AS max_row_id, count(DISTINCT sales) AS n_sales,
  count(DISTINCT source_file) AS n_files
FROM order_lines GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

INGEST_RUN_SUMMARY_SQL = """
SELECT layer, status, count(*) AS runs, count(finished_at) AS finished,
  avg(epoch(finished_at) - epoch(started_at)) AS avg_seconds,
  max(epoch(finished_at) - epoch(started_at)) AS max_seconds,
  count(DISTINCT file_name) AS files
FROM ingest_runs GROUP BY layer, status
"""

STOPPED_RUNS_SQL = """
SELECT r.run_id, r.layer, r.file_name, r.started_at, r.status,
  EXISTS (SELECT 1 FROM ingest_runs s WHERE s.layer = r.layer AND s.file_name IS NOT DISTINCT FROM r.file_name
          AND s.status = 'succeeded' AND s.started_at > r.started_at) AS superseded
FROM ingest_runs r WHERE r.finished_at IS NULL
"""

BRONZE_RESTART_PLAN_SQL = """
WITH files AS (SELECT DISTINCT file_name FROM landing_lines),
b AS (SELECT * FROM ingest_runs WHERE layer = 'bronze'),
last AS (SELECT file_name, status, error FROM b
         QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, run_id DESC) = 1)
SELECT f.file_name, (SELECT count(*) FROM b WHERE b.file_name = f.file_name) AS attempts,
  last.status AS last_status, last.error AS last_error
FROM files f LEFT JOIN last USING (file_name)
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.file_name = f.file_name AND b.status = 'succeeded')
"""

#: Rows landed before the cutoff, as a CTE named ``old_lines``.
_OLD_LINES_SQL = "old_lines AS (SELECT * FROM order_lines WHERE landed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')"
_CUSTOMER_KEY_SQL = ["customer_id", "customer_first_name", "customer_last_name", "segment", "country"]


def _change_sql() -> str:
    from tierflow.plans.reports import gold_customer_sql, silver_sql

    on = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in _CUSTOMER_KEY_SQL)
    keys = ", ".join(f"CASE WHEN n.customer_id IS NOT NULL OR n.total_quantity_of_orders IS NOT NULL THEN n.{k} ELSE o.{k} END AS {k}" for k in _CUSTOMER_KEY_SQL)
    counts = ["order_quantity_last_30_days", "order_quantity_last_6_months", "order_quantity_last_12_months", "total_quantity_of_orders"]
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in counts)
    return f"""
WITH {_OLD_LINES_SQL},
{silver_sql("old_lines", "o_")}, {gold_customer_sql("o_")},
{silver_sql("order_lines", "n_")}, {gold_customer_sql("n_")},
j AS (SELECT {keys},
  CASE WHEN o.total_quantity_of_orders IS NULL THEN 'added'
       WHEN n.total_quantity_of_orders IS NULL THEN 'removed'
       WHEN {differs} THEN 'changed' END AS change,
  o.total_quantity_of_orders AS old_total, n.total_quantity_of_orders AS new_total,
  o.order_quantity_last_30_days AS old_30d, n.order_quantity_last_30_days AS new_30d
  FROM o_gold o FULL OUTER JOIN n_gold n ON {on})
SELECT * FROM j WHERE change IS NOT NULL
"""


GOLD_CUSTOMER_CHANGES_SQL = _change_sql()


def _late_partitions_sql() -> str:
    from tierflow.plans.reports import silver_sql

    return f"""
WITH {_OLD_LINES_SQL},
{silver_sql("old_lines", "o_")}, {silver_sql("order_lines", "n_")},
o_g AS (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_date, ship_date, ship_mode, city FROM o_silver),
n_g AS (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_date, ship_date, ship_mode, city FROM n_silver),
a AS (SELECT * FROM n_g EXCEPT SELECT * FROM o_g),
r AS (SELECT * FROM o_g EXCEPT SELECT * FROM n_g),
u AS (SELECT order_date, 1 AS a, 0 AS r FROM a UNION ALL SELECT order_date, 0, 1 FROM r)
SELECT order_date, CAST(sum(a) AS BIGINT) AS added, CAST(sum(r) AS BIGINT) AS removed FROM u GROUP BY order_date
"""


GOLD_SALES_LATE_PARTITIONS_SQL = _late_partitions_sql()


def _merge_changes_sql() -> str:
    from tierflow.plans.reports import silver_sql

    on = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in ["order_id", "product_id", "order_date"])
    return f"""
WITH {_OLD_LINES_SQL},
{silver_sql("old_lines", "o_")}, {silver_sql("order_lines", "n_")}
SELECT n.order_id, n.product_id, n.order_date,
  CASE WHEN o.row_id IS NULL THEN 'insert' ELSE 'update' END AS action,
  o.row_id AS old_row_id, n.row_id AS new_row_id, o.sales AS old_sales, n.sales AS new_sales
FROM n_silver n LEFT JOIN o_silver o ON {on}
WHERE o.row_id IS NULL OR n.row_id > o.row_id
"""


SILVER_MERGE_CHANGES_SQL = _merge_changes_sql()
