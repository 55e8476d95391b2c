"""Reporting aggregates over silver rows.

Each function takes silver rows (text dates, as stored) and returns one report.
They use only built-in aggregates, which Spark runs as partial aggregation
before each shuffle: a key that holds a third of all rows reaches its reducer
as one pre-aggregated row per map task, never as raw rows.  Where a per-group
state is needed (first month, first variant), it is first reduced to a table
bounded by the calendar or by the number of variants, and only then windowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.dates import in_trailing_window, parse_iso
from tierflow.operators.gold import sales_shipments


def _dated(silver: DataFrame) -> DataFrame:
    """Silver with ``order_date`` as a date."""
    return silver.withColumn("order_date", parse_iso("order_date"))


def _sum_or_zero(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0.0))


def orders_per_day(silver: DataFrame) -> DataFrame:
    """Per order date: distinct orders, lines, distinct customers and sales."""
    return (
        _dated(silver)
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("customer_id").alias("customers"),
            _sum_or_zero("sales").alias("sales"),
        )
    )


def orders_per_place(silver: DataFrame) -> DataFrame:
    """Per (country, city): distinct orders, distinct customers and sales."""
    return silver.groupBy("country", "city").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        _sum_or_zero("sales").alias("sales"),
    )


def orders_per_customer_histogram(silver: DataFrame) -> DataFrame:
    """How many customers placed n distinct orders, and their lines, per n."""
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"))
    )
    return per_customer.groupBy("orders").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lines").alias("lines")
    )


def orders_per_month_segment(silver: DataFrame) -> DataFrame:
    """Per (year, month, segment) of dated rows: distinct orders and customers, sales."""
    d = _dated(silver).where(F.col("order_date").isNotNull())
    return d.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "segment").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        _sum_or_zero("sales").alias("sales"),
    )


def customer_first_last(silver: DataFrame) -> DataFrame:
    """Per customer: first and last order date, distinct orders and active days."""
    return (
        _dated(silver)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("order_date").alias("active_days"),
        )
    )


def orders_per_product(silver: DataFrame) -> DataFrame:
    """Per product: distinct orders, lines, distinct customers, sales and names."""
    return silver.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        _sum_or_zero("sales").alias("sales"),
        F.count_distinct("product_name").alias("names"),
    )


def order_totals(silver: DataFrame) -> DataFrame:
    """Per (order, order date): lines, products, sales, customers and ship dates."""
    return (
        _dated(silver)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("product_id").alias("products"),
            _sum_or_zero("sales").alias("order_sales"),
            F.count_distinct("customer_id").alias("customers"),
            F.count_distinct("ship_date").alias("ship_dates"),
        )
    )


def customer_latest_profile(silver: DataFrame) -> DataFrame:
    """Per customer: name, segment, country and city of the latest order line
    (greatest date, NULL lowest, then highest ``row_id``) and the number of
    distinct (name, segment, country) variants."""
    d = _dated(silver).where(F.col("customer_id").isNotNull())
    latest = F.max_by(
        F.struct("customer_name", "segment", "country", "city"), F.struct("order_date", "row_id")
    )
    out = d.groupBy("customer_id").agg(
        latest.alias("_p"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct(F.struct("customer_name", "segment", "country")).alias("variants"),
    )
    return out.select(
        "customer_id",
        "_p.customer_name",
        "_p.segment",
        "_p.country",
        "_p.city",
        "last_order_date",
        "variants",
    )


def _customer_months(silver: DataFrame) -> DataFrame:
    """Distinct (customer, month index) of dated rows with a customer; the month
    index counts calendar months from year 0."""
    d = _dated(silver).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return d.select(
        "customer_id",
        "order_id",
        (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month_idx"),
    )


def new_customers_per_month(silver: DataFrame) -> DataFrame:
    """Per calendar month: customers whose first dated order falls in it, and the
    distinct orders those customers placed within that month."""
    placed = _customer_months(silver).distinct()
    first = placed.groupBy("customer_id").agg(F.min("month_idx").alias("month_idx"))
    out = placed.join(first, ["customer_id", "month_idx"]).groupBy("month_idx").agg(
        F.count_distinct("customer_id").alias("new_customers"), F.count_distinct("order_id").alias("first_month_orders")
    )
    return out.select(
        F.floor(F.col("month_idx") / 12).cast("int").alias("year"),
        (F.col("month_idx") % 12 + 1).cast("int").alias("month"),
        "new_customers",
        "first_month_orders",
    )


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """Per (cohort month, months since): customers of the cohort active then,
    and the cohort's size.  A customer's active months are bounded by the
    calendar, so collecting them per customer stays small for any customer."""
    months = (
        _customer_months(silver)
        .groupBy("customer_id")
        .agg(F.collect_set("month_idx").alias("months"))
        .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month_idx"))
    )
    active = months.groupBy("cohort", (F.col("month_idx") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # Every customer is active in its own cohort month, so the cohort's size is
    # its count at months_since 0; the window spans one cohort's few rows.
    by_cohort = Window.partitionBy("cohort")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(by_cohort)
    return active.select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "active_customers",
        size.alias("cohort_size"),
    )


def top_customers_by_orders(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most distinct orders, ties by customer id."""
    per_customer = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"))
    )
    top = per_customer.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "orders", "lines")


def customer_sales_windows(silver: DataFrame, anchor: Column) -> DataFrame:
    """Per customer: sales in the 30, 180 and 365 days up to ``anchor`` and in total."""
    d = _dated(silver)
    sums = [
        _sum_or_zero(F.when(in_trailing_window("order_date", anchor, days), F.col("sales"))).alias(
            f"sales_last_{days}_days"
        )
        for days in (30, 180, 365)
    ]
    return d.groupBy("customer_id").agg(*sums, _sum_or_zero("sales").alias("sales_total"))


def sales_value_anomalies(silver: DataFrame) -> DataFrame:
    """Per order month (NULL month for undated rows): lines and missing, zero and
    negative sales."""
    d = _dated(silver)
    return d.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.count_if(F.col("sales") == 0).alias("zero_sales"),
        F.count_if(F.col("sales") < 0).alias("negative_sales"),
        _sum_or_zero(F.when(F.col("sales") < 0, F.col("sales"))).alias("negative_total"),
    )


def ship_date_anomalies(silver: DataFrame) -> DataFrame:
    """Dated silver rows whose ship date is missing or before the order date."""
    d = silver.select(
        "row_id",
        "order_id",
        parse_iso("order_date").alias("order_date"),
        parse_iso("ship_date").alias("ship_date"),
    ).where(F.col("order_date").isNotNull())
    reason = F.when(F.col("ship_date").isNull(), F.lit("missing")).when(
        F.col("ship_date") < F.col("order_date"), F.lit("before_order")
    )
    return (
        d.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn("days", F.datediff("ship_date", "order_date").cast("int"))
    )


def customer_attribute_changes(silver: DataFrame) -> DataFrame:
    """Customers with two or more (name, segment, country) variants, their
    segments and countries, and the first date a variant other than the one of
    their earliest dated row appears."""
    d = _dated(silver).where(F.col("customer_id").isNotNull())
    variant = ["customer_name", "segment", "country"]
    # One row per (customer, variant): bounded by a customer's variants, however
    # many lines the customer has.
    per_variant = d.groupBy("customer_id", *variant).agg(
        F.min(F.when(F.col("order_date").isNotNull(), F.struct("order_date", "row_id"))).alias("first_pos"),
        F.min("order_date").alias("first_date"),
    )
    r0 = F.min("first_pos").over(Window.partitionBy("customer_id"))
    marked = per_variant.withColumn("_r0", r0)
    is_r0 = F.coalesce(F.col("first_pos") == F.col("_r0"), F.lit(False))
    out = marked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.min(F.when(~is_r0, F.col("first_date"))).alias("first_change_date"),
    )
    return out.where(F.col("variants") >= 2)


def _covered_days(pairs: DataFrame, who: str, days: int) -> DataFrame:
    """Per day, the number of distinct ``who`` having a date within the trailing
    ``days + 1`` days.  Each (who, date) covers the days from its date to the
    earlier of ``date + days`` and the day before the next date of the same
    ``who``: disjoint pieces whose +1/-1 edges sum to exact distinct counts."""
    nxt = F.lead("d").over(Window.partitionBy(who).orderBy("d"))
    pieces = pairs.select(
        "d", F.least(F.date_add("d", days), F.date_sub(nxt, 1)).alias("end")
    )
    edges = pieces.select(F.col("d").alias("day"), F.lit(1).alias("delta")).unionByName(
        pieces.select(F.date_add("end", 1).alias("day"), F.lit(-1).alias("delta"))
    )
    return edges.groupBy("day").agg(F.sum("delta").alias("delta"))


def rolling_distinct_orders(silver: DataFrame, days: int = 30) -> DataFrame:
    """For every calendar day between the least and greatest order date: distinct
    orders and customers dated in the trailing ``days + 1`` days ending that day.

    Work is proportional to the distinct (order, date) and (customer, date)
    pairs; the final running sum spans one row per calendar day."""
    d = _dated(silver).where(F.col("order_date").isNotNull())
    orders = d.where(F.col("order_id").isNotNull()).select("order_id", F.col("order_date").alias("d")).distinct()
    customers = (
        d.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.col("order_date").alias("d"))
        .distinct()
    )
    o = _covered_days(orders, "order_id", days).withColumnRenamed("delta", "o")
    c = _covered_days(customers, "customer_id", days).withColumnRenamed("delta", "c")
    span = d.agg(F.min("order_date").alias("d0"), F.max("order_date").alias("d1"))
    calendar = span.select(F.explode(F.sequence("d0", "d1")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = calendar.join(o, "day", "left").join(c, "day", "left")
    return joined.select(
        "day",
        F.sum(F.coalesce("o", F.lit(0))).over(running).cast("long").alias("orders_30d"),
        F.sum(F.coalesce("c", F.lit(0))).over(running).cast("long").alias("customers_30d"),
    )


def split_shipments(silver: DataFrame) -> DataFrame:
    """Orders with two or more distinct shipments, with the spread of ship dates."""
    sales = sales_shipments(silver).where(F.col("order_id").isNotNull())
    out = sales.groupBy("order_id", "order_date").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.min(parse_iso("ship_date")).alias("first_ship_date"),
        F.max(parse_iso("ship_date")).alias("last_ship_date"),
        F.count_distinct("ship_mode").alias("modes"),
        F.count_distinct("city").alias("cities"),
    )
    return out.where(F.col("shipments") >= 2)


def ship_mode_lead_time(sales: DataFrame) -> DataFrame:
    """Per ship mode over distinct shipments: count and mean/min/max lead days."""
    d = sales.select("ship_mode", F.datediff(parse_iso("ship_date"), "order_date").alias("lead"))
    return (
        d.where(F.col("lead").isNotNull())
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg("lead").alias("avg_days"),
            F.min("lead").cast("int").alias("min_days"),
            F.max("lead").cast("int").alias("max_days"),
            F.count_if(F.col("lead") < 0).alias("negative"),
        )
    )


def ship_mode_monthly_mix(sales: DataFrame) -> DataFrame:
    """Per (order month, ship mode): shipments, distinct orders and the mode's
    share of the month's shipments."""
    d = sales.where(F.col("order_date").isNotNull())
    per_mode = d.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "ship_mode").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_distinct("order_id").alias("orders")
    )
    month_total = F.sum("shipments").over(Window.partitionBy("year", "month"))
    return per_mode.withColumn("share", F.col("shipments") / month_total)


def month_end_snapshots(silver: DataFrame, windows: tuple[int, ...] = (30, 180, 365)) -> DataFrame:
    """Per customer and month end M from the first order month to the last: the
    distinct orders dated in each trailing window ending at M and up to M.

    Each distinct (customer, order, date) is spread only to the month ends its
    windows reach (at most 14 for 365 days); the to-date count is a running sum
    of first-order months over a customer's months, bounded by the calendar."""
    orders = (
        _dated(silver)
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(
            F.collect_set("order_date").alias("dates"),
            F.min("order_date").alias("first_d"),
            F.max("order_date").alias("newest_d"),
            # As an aggregate it stays above the deduplication, which all uses of this frame then share.
            F.bool_or(F.col("order_id").isNotNull()).alias("has_id"),
        )
    )
    longest = max(windows)

    def month_ends(d: Column) -> Column:
        return F.transform(F.sequence(F.last_day(d), F.last_day(F.date_add(d, longest)), F.expr("INTERVAL 1 MONTH")), F.last_day)

    # The newest of an order's dates up to a month end decides which windows count it there.
    reach = (
        orders.where("has_id")
        .withColumn("anchor_date", F.explode(F.array_distinct(F.flatten(F.transform("dates", month_ends)))))
        .withColumn("last_d", F.array_max(F.filter("dates", lambda d: d <= F.col("anchor_date"))))
    )
    window_counts = reach.groupBy("customer_id", "anchor_date").agg(
        F.count_if(F.col("anchor_date") == F.last_day("first_d")).alias("new_orders"),
        *[
            F.count_if(F.datediff("anchor_date", "last_d") <= days).alias(f"orders_{days}d")
            for days in windows
        ],
    )
    last_m = orders.agg(F.last_day(F.max("newest_d"))).scalar()
    starts = orders.groupBy("customer_id").agg(F.last_day(F.min("first_d")).alias("first_m"))
    grid = starts.select(
        "customer_id",
        F.explode(F.sequence("first_m", last_m, F.expr("INTERVAL 1 MONTH"))).alias("anchor_date"),
    ).select("customer_id", F.last_day("anchor_date").alias("anchor_date"))
    full = grid.join(window_counts, ["customer_id", "anchor_date"], "left")
    to_date = F.sum(F.coalesce("new_orders", F.lit(0))).over(
        Window.partitionBy("customer_id").orderBy("anchor_date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return full.select(
        "customer_id",
        "anchor_date",
        *[F.coalesce(f"orders_{days}d", F.lit(0)).cast("long").alias(f"orders_{days}d") for days in windows],
        to_date.cast("long").alias("orders_to_date"),
    )



def customer_history(silver: DataFrame) -> DataFrame:
    """The periods over which each customer's name, segment and country stayed the same.

    A day's attributes are those of its row with the highest ``row_id``; ties go to the
    attributes that sort first, NULL before text. A period runs from its first order date to
    the day before the next period, the last one without an end. A customer is first reduced
    to one row a day, so the calendar bounds what the second window holds of the largest one."""
    attributes = ["customer_name", "segment", "country"]
    days = silver.select("customer_id", parse_iso("order_date").alias("valid_from"), "row_id", *attributes)
    days = days.where("customer_id IS NOT NULL AND valid_from IS NOT NULL")
    best = Window.partitionBy("customer_id", "valid_from").orderBy(F.desc_nulls_last("row_id"), *[F.asc_nulls_first(c) for c in attributes])
    days = days.withColumn("rank", F.row_number().over(best)).where("rank = 1")
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    before = F.lag(F.struct(*attributes)).over(in_time)
    starts = days.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct(*attributes)))
    following = F.lead("valid_from").over(in_time)
    return starts.select(
        "customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), *attributes, following.isNull().alias("is_current")
    )


def products_bought_together(lines: DataFrame, block: int = 500) -> DataFrame:
    """For each two products that share an order: orders with both, and with either.

    Products of one order are paired by a join on the order. An order with more than
    ``block`` products is dealt into blocks of about that size, and each two blocks meet
    under a key of their own, so that no task pairs a huge order alone."""
    held = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    sizes = held.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks")).where("blocks > 1")
    dealt = held.join(sizes, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, others = F.pmod(F.hash("product_id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = dealt.select("order_id", F.col("product_id").alias("product_a"), own.alias("i"), others.alias("j"))
    b = dealt.select("order_id", F.col("product_id").alias("product_b"), own.alias("j"), others.alias("i"))
    pairs = a.join(b, ["order_id", "i", "j"]).where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        own_orders = orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        together = together.join(own_orders, f"product_{side}")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b")
