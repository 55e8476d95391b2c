"""Gold customer kept current from stored state, at the cost of what changed.

Two append-only tables, each run in a partition of its own:

* the state: every distinct (customer group, order, order date), by month. A run replaces
  the months in which silver changed.
* the customer table: the rows of groups that a run changed or removed.

A group's row can change because its orders changed, or because the newest order date
moved and one of its orders left a look-back window. Both are found from the changed months
and from the few dates at the windows' edges; only these groups are counted again.

One journal entry publishes a run's part of both tables. Until then readers see the table
as the last run left it, and what a stopped run wrote is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.dates import parse_iso
from tierflow.operators.changes import null_safe_on
from tierflow.operators.gold import CUSTOMER_KEYS, CUSTOMER_TOTAL, CUSTOMER_WINDOWS, customer_names, distinct_in_windows
from tierflow.session import shared_dir
from tierflow.sources.catalog import register_view
from tierflow.sources.journal import Journal, new_run
from tierflow.sources.storage import overwrite_partitions, read_parquet

COUNTS = [*CUSTOMER_WINDOWS.values(), CUSTOMER_TOTAL]
ORDER = [*CUSTOMER_KEYS, "order_id", "order_date"]
UNDATED = "none"
#: Every so many runs one holds the whole table, so that readers never go back further.
WHOLE_EVERY = 30


def _month(date: dt.date | None) -> str:
    return UNDATED if date is None else f"{date:%Y-%m}"


def _in_months(months: Sequence[str]) -> Column:
    """Rows of date-partitioned silver in the given months."""
    month = F.concat_ws("-", F.lpad("year", 4, "0"), F.lpad("month", 2, "0"))
    return F.coalesce(F.when(F.col("year").isNotNull(), month), F.lit(UNDATED)).isin(list(months))


def orders_of(silver: DataFrame) -> DataFrame:
    """The distinct orders of each customer group, with their dates and months."""
    dated = customer_names(silver).withColumn("order_date", parse_iso("order_date"))
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit(UNDATED))
    return dated.select(*ORDER).distinct().withColumn("month", month)


class CustomerTable:
    """The customer table at ``path`` and its state beside it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.state_path = spark, path, f"{path}_orders"
        self.journal = Journal(spark, path)

    def runs(self) -> list[str]:
        """Published runs since the last that holds the whole table, oldest first."""
        whole = [e.run for e in self.journal.entries("whole")]
        return sorted([*whole[-1:], *(e.run for e in self.journal.entries("changed") if not whole or e.run > whole[-1])])

    def sql(self) -> str:
        """The current table as a query: each group's newest row, unless it says that the group is gone."""
        keys, runs = ", ".join(CUSTOMER_KEYS), ", ".join(f"'{r}'" for r in self.runs())
        newest = f"max_by(struct({', '.join(COUNTS)}, gone), run)"
        rows = f"SELECT {keys}, {newest} AS newest FROM parquet.`{self.path}` WHERE run IN ({runs}) GROUP BY {keys}"
        return f"SELECT {keys}, {', '.join(f'newest.{c}' for c in COUNTS)} FROM ({rows}) WHERE NOT newest.gone"

    def read(self) -> DataFrame:
        """The customer table as of the last finished run."""
        if not self.runs():
            kinds = [f"{c} string" for c in CUSTOMER_KEYS] + [f"{c} long" for c in COUNTS]
            return self.spark.createDataFrame([], ", ".join(kinds))
        return self.spark.sql(self.sql())

    def orders(self) -> DataFrame:
        """The current state: of each month, the rows of the last run that replaced it."""
        entries = sorted([*self.journal.entries("whole"), *self.journal.entries("changed")], key=lambda e: e.run)
        if not entries:
            return self.spark.createDataFrame([], "customer_id string").select(
                *[F.lit(None).cast("date" if c == "order_date" else "string").alias(c) for c in [*ORDER, "month"]]
            )
        newest = {_month(d): e.run for e in entries for d in e.dates}
        current = self.spark.createDataFrame(list(newest.items()), "month string, run string")
        # One row a month: the calendar bounds it.
        return read_parquet(self.spark, self.state_path).join(F.broadcast(current), ["month", "run"]).select(*ORDER, "month")

    def refresh(self, silver: str) -> int:
        """Take in what silver rebuilt since the last run; returns the number of rows written."""
        shared_dir(self.spark)
        taken = {r[0] for r in self.journal.read().select(F.explode("items")).collect()}
        builds = [e for e in Journal(self.spark, silver).entries("built") if e.run not in taken]
        if not any(e.dates for e in builds):
            return 0
        at = dt.datetime.now(dt.timezone.utc)
        run, dates = new_run(at), {_month(d): d for e in builds for d in e.dates}
        before = self.orders()
        replaced = F.col("month").isin(list(dates))
        fresh = orders_of(read_parquet(self.spark, silver).where(_in_months(list(dates))))
        overwrite_partitions(self.spark, fresh.withColumn("run", F.lit(run)), self.state_path, ["run", "month"])
        written = read_parquet(self.spark, self.state_path).where(F.col("run") == run).select(*ORDER, "month")
        after = before.where(~replaced).union(written)
        whole = len(self.runs()) % WHOLE_EVERY == 0
        if whole:
            rows = self._count(after).withColumn("gone", F.lit(False)).checkpoint()
        else:
            groups = self._changed_groups(before.where(replaced), written, before, after).checkpoint()
            rows = self._recount(after, groups).checkpoint()
        overwrite_partitions(self.spark, rows.withColumn("run", F.lit(run)), self.path, ["run"])
        self.journal.write("whole" if whole else "changed", run, at, [e.run for e in builds], list(dates.values()))
        return rows.count()

    def _changed_groups(self, old: DataFrame, new: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
        """Groups with an order that came or went, or that left a window as the newest date moved."""
        both = old.select(*ORDER, F.lit(1).alias("side")).union(new.select(*ORDER, F.lit(2).alias("side")))
        moved = both.groupBy(*ORDER).agg(F.sum("side").alias("side")).where("side < 3").select(*CUSTOMER_KEYS)
        then, now = (_newest(x) for x in (before, after))
        if then is None or now is None or then == now:
            return moved.distinct()
        edges = [F.col("order_date").between(*sorted((then - dt.timedelta(w), now - dt.timedelta(w)))) for w in CUSTOMER_WINDOWS]
        return moved.union(after.where(reduce(or_, edges)).select(*CUSTOMER_KEYS)).distinct()

    def _count(self, orders: DataFrame) -> DataFrame:
        anchor = F.lit(_newest(orders)).cast("date")
        return distinct_in_windows(orders, CUSTOMER_KEYS, "order_id", "order_date", anchor, CUSTOMER_WINDOWS, CUSTOMER_TOTAL)

    def _recount(self, orders: DataFrame, groups: DataFrame) -> DataFrame:
        """The rows of ``groups`` that differ from the current table, ``gone`` for groups without lines."""
        theirs = orders.join(groups, null_safe_on(orders, groups, CUSTOMER_KEYS), "left_semi")
        anchor = F.lit(_newest(orders)).cast("date")
        counted = distinct_in_windows(theirs, CUSTOMER_KEYS, "order_id", "order_date", anchor, CUSTOMER_WINDOWS, CUSTOMER_TOTAL)
        current = self.read()
        current = current.join(groups, null_safe_on(current, groups, CUSTOMER_KEYS), "left_semi")
        sides = counted.withColumn("side", F.lit(2)).union(current.withColumn("side", F.lit(1)))
        counts = F.struct(*COUNTS)
        pairs = sides.groupBy(*CUSTOMER_KEYS).agg(
            F.max_by(counts, "side").alias("now"), F.min_by(counts, "side").alias("then"), F.sum("side").alias("sides")
        )
        changed = pairs.where("sides < 3 OR NOT (now <=> then)")
        return changed.select(*CUSTOMER_KEYS, "now.*", (F.col("sides") == 1).alias("gone"))

    def register(self, db: str, name: str) -> None:
        """Let SQL read the current table by name; the switch to a new run is one change in the catalog."""
        register_view(self.spark, db, name, self.sql())


def _newest(orders: DataFrame) -> dt.date | None:
    """The newest order date, read from the last month alone."""
    month = orders.where(F.col("month") != UNDATED).agg(F.max("month")).first()[0]
    return orders.where(F.col("month") == month).agg(F.max("order_date")).first()[0] if month else None
