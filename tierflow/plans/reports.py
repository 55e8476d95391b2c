"""Report jobs over silver rows derived from the landed order lines.

Each job takes ``(spark, folder)``, where ``folder`` holds the landed tables,
and returns a lazy DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over the landed tables (as views named like them); the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tierflow.operators import reports as R
from tierflow.operators.gold import (
    anchor_of,
    as_anchor,
    customer_order_counts,
    latest_order_date,
    sales_shipments,
)
from tierflow.operators.silver import silver_from_landed
from tierflow.sources.tables import order_lines

def silver_sql(source: str = "order_lines", prefix: str = "") -> str:
    """Silver in SQL as three CTEs (``parsed``, ``silver``, ``sd`` with dates),
    names prefixed by ``prefix``: strict day-first dates as ISO text, then the
    highest row_id per (order_id, product_id, order_date), NULL equal to NULL;
    ties on row_id go to the later landing (rows equal in row_id and
    source_file are copies)."""
    return rf"""
{prefix}parsed AS (
  SELECT * EXCLUDE (order_date, ship_date),
    CASE WHEN regexp_full_match(order_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND substr(order_date, 7, 4) <> '0000'
         THEN strftime(try_strptime(order_date, '%d/%m/%Y'), '%Y-%m-%d') END AS order_date,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND substr(ship_date, 7, 4) <> '0000'
         THEN strftime(try_strptime(ship_date, '%d/%m/%Y'), '%Y-%m-%d') END AS ship_date
  FROM {source}
),
{prefix}silver AS (
  SELECT * FROM {prefix}parsed
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id, order_date
    ORDER BY row_id DESC NULLS LAST, landed_at DESC NULLS LAST, source_file DESC NULLS LAST) = 1
),
{prefix}sd AS (
  SELECT * EXCLUDE (order_date, ship_date), CAST(order_date AS DATE) AS order_date, CAST(ship_date AS DATE) AS ship_date
  FROM {prefix}silver
)
"""


def gold_customer_sql(prefix: str = "") -> str:
    """Gold customer in SQL over the ``{prefix}sd`` CTE, as CTE ``{prefix}gold``."""
    return f"""
{prefix}a AS (SELECT max(order_date) AS a FROM {prefix}sd),
{prefix}gold AS (
  SELECT customer_id,
    split_part(customer_name, ' ', 1) AS customer_first_name,
    split_part(customer_name, ' ', 2) AS customer_last_name,
    segment, country,
    CAST(count(DISTINCT CASE WHEN order_date BETWEEN a - 30 AND a THEN order_id END) AS BIGINT) AS order_quantity_last_30_days,
    CAST(count(DISTINCT CASE WHEN order_date BETWEEN a - 180 AND a THEN order_id END) AS BIGINT) AS order_quantity_last_6_months,
    CAST(count(DISTINCT CASE WHEN order_date BETWEEN a - 365 AND a THEN order_id END) AS BIGINT) AS order_quantity_last_12_months,
    CAST(count(DISTINCT order_id) AS BIGINT) AS total_quantity_of_orders
  FROM {prefix}sd, {prefix}a
  GROUP BY ALL
)
"""


SILVER_SQL = silver_sql()


def _with_silver(body: str) -> str:
    return "WITH " + SILVER_SQL.strip() + "\n" + body.strip()


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return silver_from_landed(order_lines(spark, folder))


def _landed_anchor(spark: SparkSession, folder: str):
    """Newest parseable order date, from one column of the landed rows."""
    return anchor_of(latest_order_date(order_lines(spark, folder), day_first=True))


LATEST_ORDER_DATE_SQL = _with_silver("SELECT max(CAST(order_date AS DATE)) AS latest_date FROM silver")


def latest_order_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """The anchor of the customer windows: newest order date in silver (one row)."""
    return latest_order_date(order_lines(spark, folder), day_first=True)


GOLD_CUSTOMER_SQL = _with_silver(
    """
, a AS (SELECT max(order_date) AS a FROM sd)
SELECT customer_id,
  split_part(customer_name, ' ', 1) AS customer_first_name,
  split_part(customer_name, ' ', 2) AS customer_last_name,
  segment, country,
  CAST(count(DISTINCT CASE WHEN order_date BETWEEN a - 30 AND a THEN order_id END) AS BIGINT) AS order_quantity_last_30_days,
  CAST(count(DISTINCT CASE WHEN order_date BETWEEN a - 180 AND a THEN order_id END) AS BIGINT) AS order_quantity_last_6_months,
  CAST(count(DISTINCT CASE WHEN order_date BETWEEN a - 365 AND a THEN order_id END) AS BIGINT) AS order_quantity_last_12_months,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_quantity_of_orders
FROM sd, a
GROUP BY ALL
"""
)


def customer_order_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gold customer counts computed in memory (no stored layers)."""
    return customer_order_counts(_silver(spark, folder), _landed_anchor(spark, folder))


CUSTOMER_ORDERS_AS_OF_SQL = GOLD_CUSTOMER_SQL.replace(
    "a AS (SELECT max(order_date) AS a FROM sd)", "a AS (SELECT DATE '2023-12-31' AS a)"
)
#: Anchor of :func:`customer_orders_as_of`.
AS_OF_DATE = dt.date(2023, 12, 31)


def customer_orders_as_of(spark: SparkSession, folder: str, anchor: dt.date = AS_OF_DATE) -> DataFrame:
    """Gold customer counts with a fixed anchor date instead of the newest order date."""
    return customer_order_counts(_silver(spark, folder), as_anchor(anchor))


DAILY_ORDER_COUNTS_SQL = _with_silver(
    """
SELECT order_date, count(DISTINCT order_id) AS orders, count(*) AS lines,
  count(DISTINCT customer_id) AS customers, coalesce(sum(sales), 0) AS sales
FROM sd WHERE order_date IS NOT NULL GROUP BY order_date
"""
)


def daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, customers and sales per order date."""
    return R.orders_per_day(_silver(spark, folder))


COUNTRY_CITY_ORDERS_SQL = _with_silver(
    """
SELECT country, city, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  coalesce(sum(sales), 0) AS sales
FROM sd GROUP BY country, city
"""
)


def country_city_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and customers and sales per (country, city)."""
    return R.orders_per_place(_silver(spark, folder))


ORDERS_PER_CUSTOMER_HISTOGRAM_SQL = _with_silver(
    """
, c AS (SELECT customer_id, count(DISTINCT order_id) AS n, count(*) AS lines FROM sd
        WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT n AS orders, count(*) AS customers, CAST(sum(lines) AS BIGINT) AS lines FROM c GROUP BY n
"""
)


def orders_per_customer_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers placed one, two, three or more orders."""
    return R.orders_per_customer_histogram(_silver(spark, folder))


MONTHLY_SEGMENT_ORDERS_SQL = _with_silver(
    """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, segment,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, coalesce(sum(sales), 0) AS sales
FROM sd WHERE order_date IS NOT NULL GROUP BY ALL
"""
)


def monthly_segment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and customers and sales per (year, month, segment)."""
    return R.orders_per_month_segment(_silver(spark, folder))


CUSTOMER_FIRST_LAST_ORDER_SQL = _with_silver(
    """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_id) AS orders, count(DISTINCT order_date) AS active_days
FROM sd GROUP BY customer_id
"""
)


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date, distinct orders and active days per customer."""
    return R.customer_first_last(_silver(spark, folder))


PRODUCT_ORDER_COUNTS_SQL = _with_silver(
    """
SELECT product_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
  count(DISTINCT customer_id) AS customers, coalesce(sum(sales), 0) AS sales,
  count(DISTINCT product_name) AS names
FROM sd GROUP BY product_id
"""
)


def product_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, customers, sales and names per product."""
    return R.orders_per_product(_silver(spark, folder))


ORDER_TOTALS_SQL = _with_silver(
    """
SELECT order_id, order_date, count(*) AS lines, count(DISTINCT product_id) AS products,
  coalesce(sum(sales), 0) AS order_sales, count(DISTINCT customer_id) AS customers,
  count(DISTINCT ship_date) AS ship_dates
FROM sd WHERE order_id IS NOT NULL GROUP BY order_id, order_date
"""
)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, products, sales, customers and ship dates per order."""
    return R.order_totals(_silver(spark, folder))


CUSTOMER_LATEST_PROFILE_SQL = _with_silver(
    """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, row_id DESC) AS rn,
    max(order_date) OVER (PARTITION BY customer_id) AS last_order_date
  FROM sd WHERE customer_id IS NOT NULL),
v AS (SELECT customer_id, count(DISTINCT (customer_name, segment, country)) AS variants FROM sd
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT r.customer_id, customer_name, segment, country, city, last_order_date, variants
FROM ranked r JOIN v USING (customer_id) WHERE rn = 1
"""
)


def customer_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Name, segment, country and city of each customer's latest order line."""
    return R.customer_latest_profile(_silver(spark, folder))


NEW_CUSTOMERS_PER_MONTH_SQL = _with_silver(
    """
, d AS (SELECT customer_id, order_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM sd
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS m FROM d GROUP BY customer_id)
SELECT CAST(f.m // 12 AS INT) AS year, CAST(f.m % 12 + 1 AS INT) AS month,
  count(DISTINCT f.customer_id) AS new_customers, count(DISTINCT d.order_id) AS first_month_orders
FROM f JOIN d ON d.customer_id = f.customer_id AND d.m = f.m GROUP BY f.m
"""
)


def new_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose first dated order falls in each month, and their first-month orders."""
    return R.new_customers_per_month(_silver(spark, folder))


CUSTOMER_RETENTION_COHORTS_SQL = _with_silver(
    """
, d AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM sd
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort FROM d GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(c.cohort // 12 AS INT) AS cohort_year, CAST(c.cohort % 12 + 1 AS INT) AS cohort_month,
  CAST(d.m - c.cohort AS INT) AS months_since, count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM d JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY c.cohort, d.m - c.cohort
"""
)


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-order month active in each later month."""
    return R.retention_cohorts(_silver(spark, folder))


TOP_CUSTOMERS_BY_ORDERS_SQL = _with_silver(
    """
, c AS (SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines FROM sd
        WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id ASC) AS INT) AS rank, customer_id, orders, lines
FROM c ORDER BY rank LIMIT 10
"""
)


def top_customers_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the most distinct orders."""
    return R.top_customers_by_orders(_silver(spark, folder))


CUSTOMER_SALES_WINDOWS_SQL = _with_silver(
    """
, a AS (SELECT max(order_date) AS a FROM sd)
SELECT customer_id,
  coalesce(sum(CASE WHEN order_date BETWEEN a - 30 AND a THEN sales END), 0) AS sales_last_30_days,
  coalesce(sum(CASE WHEN order_date BETWEEN a - 180 AND a THEN sales END), 0) AS sales_last_180_days,
  coalesce(sum(CASE WHEN order_date BETWEEN a - 365 AND a THEN sales END), 0) AS sales_last_365_days,
  coalesce(sum(sales), 0) AS sales_total
FROM sd, a GROUP BY customer_id
"""
)


def customer_sales_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per customer in the trailing 30/180/365 days and in total."""
    return R.customer_sales_windows(_silver(spark, folder), _landed_anchor(spark, folder))


SALES_VALUE_ANOMALIES_SQL = _with_silver(
    """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, count(*) AS lines,
  count(*) FILTER (WHERE sales IS NULL) AS null_sales, count(*) FILTER (WHERE sales = 0) AS zero_sales,
  count(*) FILTER (WHERE sales < 0) AS negative_sales,
  coalesce(sum(sales) FILTER (WHERE sales < 0), 0) AS negative_total
FROM sd GROUP BY ALL
"""
)


def sales_value_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, zero and negative sales per order month."""
    return R.sales_value_anomalies(_silver(spark, folder))


SHIP_DATE_ANOMALIES_SQL = _with_silver(
    """
SELECT row_id, order_id, order_date, ship_date,
  CASE WHEN ship_date IS NULL THEN 'missing' ELSE 'before_order' END AS reason,
  CAST(ship_date - order_date AS INT) AS days
FROM sd WHERE order_date IS NOT NULL AND (ship_date IS NULL OR ship_date < order_date)
"""
)


def ship_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Silver lines whose ship date is missing or before the order date."""
    return R.ship_date_anomalies(_silver(spark, folder))


CUSTOMER_ATTRIBUTE_CHANGES_SQL = _with_silver(
    """
, d AS (SELECT * FROM sd WHERE customer_id IS NOT NULL),
r0 AS (SELECT customer_id, customer_name, segment, country FROM d WHERE order_date IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, row_id) = 1),
v AS (SELECT customer_id, count(DISTINCT (customer_name, segment, country)) AS variants,
        list_sort(list_distinct(list(segment))) AS segments, list_sort(list_distinct(list(country))) AS countries
      FROM d GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment, country)) >= 2),
fc AS (SELECT d.customer_id, min(d.order_date) AS first_change_date FROM d JOIN r0 USING (customer_id)
       WHERE d.order_date IS NOT NULL AND ((d.customer_name, d.segment, d.country) IS DISTINCT FROM (r0.customer_name, r0.segment, r0.country))
       GROUP BY d.customer_id)
SELECT v.customer_id, variants, segments, countries, first_change_date FROM v LEFT JOIN fc USING (customer_id)
"""
)


def customer_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose name, segment or country varies between order lines."""
    return R.customer_attribute_changes(_silver(spark, folder))


ROLLING_30D_ORDERS_SQL = _with_silver(
    """
, d AS (SELECT * FROM sd WHERE order_date IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT day,
  (SELECT count(DISTINCT order_id) FROM d WHERE d.order_date BETWEEN cal.day - 30 AND cal.day) AS orders_30d,
  (SELECT count(DISTINCT customer_id) FROM d WHERE d.order_date BETWEEN cal.day - 30 AND cal.day) AS customers_30d
FROM cal
"""
)


def rolling_30d_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and customers in the trailing 31 days of every calendar day."""
    return R.rolling_distinct_orders(_silver(spark, folder), 30)


SPLIT_SHIPMENT_ORDERS_SQL = _with_silver(
    """
, g AS (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_date, ship_date, ship_mode, city FROM silver)
SELECT order_id, order_date, count(*) AS shipments, min(CAST(ship_date AS DATE)) AS first_ship_date,
  max(CAST(ship_date AS DATE)) AS last_ship_date, count(DISTINCT ship_mode) AS modes, count(DISTINCT city) AS cities
FROM g WHERE order_id IS NOT NULL GROUP BY order_id, order_date HAVING count(*) >= 2
"""
)


def split_shipment_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders shipped as two or more distinct shipments."""
    return R.split_shipments(_silver(spark, folder))


SHIP_MODE_LEAD_TIME_SQL = _with_silver(
    """
, g AS (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_date, ship_date, ship_mode, city FROM silver),
l AS (SELECT ship_mode, CAST(ship_date AS DATE) - order_date AS lead FROM g
      WHERE order_date IS NOT NULL AND ship_date IS NOT NULL)
SELECT ship_mode, count(*) AS shipments, avg(lead) AS avg_days, CAST(min(lead) AS INT) AS min_days,
  CAST(max(lead) AS INT) AS max_days, count(*) FILTER (WHERE lead < 0) AS negative
FROM l GROUP BY ship_mode
"""
)


def ship_mode_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Lead days from order to shipment per ship mode, over distinct shipments."""
    return R.ship_mode_lead_time(sales_shipments(_silver(spark, folder)))


SHIP_MODE_MONTHLY_MIX_SQL = _with_silver(
    """
, g AS (SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_date, ship_date, ship_mode, city FROM silver),
m AS (SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, ship_mode,
        count(*) AS shipments, count(DISTINCT order_id) AS orders FROM g WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT *, shipments / sum(shipments) OVER (PARTITION BY year, month) AS share FROM m
"""
)


def ship_mode_monthly_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shipments per order month and ship mode, with each mode's share."""
    return R.ship_mode_monthly_mix(sales_shipments(_silver(spark, folder)))


GOLD_SALES_SQL = _with_silver(
    "SELECT DISTINCT order_id, CAST(order_date AS DATE) AS order_date, ship_date, ship_mode, city FROM silver"
)


def sales_shipments_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct shipments computed in memory (no stored layers)."""
    return sales_shipments(_silver(spark, folder))


CUSTOMER_MONTHLY_SNAPSHOTS_SQL = _with_silver(
    """
, d AS (SELECT DISTINCT customer_id, order_id, order_date FROM sd WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
months AS (SELECT CAST(last_day(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH))) AS DATE) AS m FROM d),
starts AS (SELECT customer_id, min(order_date) AS first_d FROM d GROUP BY customer_id)
SELECT s.customer_id, months.m AS anchor_date,
  count(DISTINCT CASE WHEN d.order_date BETWEEN months.m - 30 AND months.m THEN d.order_id END) AS orders_30d,
  count(DISTINCT CASE WHEN d.order_date BETWEEN months.m - 180 AND months.m THEN d.order_id END) AS orders_180d,
  count(DISTINCT CASE WHEN d.order_date BETWEEN months.m - 365 AND months.m THEN d.order_id END) AS orders_365d,
  count(DISTINCT CASE WHEN d.order_date <= months.m THEN d.order_id END) AS orders_to_date
FROM starts s JOIN months ON months.m >= s.first_d
LEFT JOIN d ON d.customer_id = s.customer_id AND d.order_date <= months.m
GROUP BY s.customer_id, months.m
"""
)


def month_end_snapshots_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer order counts as of every month end, computed in memory."""
    return R.month_end_snapshots(_silver(spark, folder))



CUSTOMER_HISTORY_SQL = _with_silver(
    """
, days AS (
  SELECT customer_id, order_date AS valid_from, customer_name, segment, country FROM sd
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, order_date
    ORDER BY row_id DESC, customer_name NULLS FIRST, segment NULLS FIRST, country NULLS FIRST) = 1
), starts AS (
  SELECT * FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
  QUALIFY row_number() OVER w = 1 OR lag(customer_name) OVER w IS DISTINCT FROM customer_name
    OR lag(segment) OVER w IS DISTINCT FROM segment OR lag(country) OVER w IS DISTINCT FROM country
)
SELECT customer_id, valid_from, lead(valid_from) OVER w - 1 AS valid_to, customer_name, segment, country,
  lead(valid_from) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
"""
)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's name, segment and country with the dates they applied."""
    return R.customer_history(_silver(spark, folder))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
  any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id
GROUP BY ALL
"""


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often each two products occur in the same order.

    Deduplication never takes the last line of a product from an order, so the landed
    lines are read as they are."""
    return R.products_bought_together(order_lines(spark, folder))
