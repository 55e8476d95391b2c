"""Daily loads over a folder that grows, with stops at every step, against a plain recount."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from tierflow.__main__ import run
from tierflow.operators.gold import customer_order_counts
from tierflow.operators.silver import silver_from_landed
from tierflow.plans.customer_state import CustomerTable
from tierflow.plans.daily import land_rows, refresh_silver, run_day
from tierflow.plans.layers import LayerPaths
from tierflow.sources.journal import Journal, new_run
from tierflow.sources.tables import order_lines

LAYOUT = [
    ("Row ID", "bigint"), ("Order ID", "string"), ("Order Date", "string"), ("Ship Date", "string"), ("Ship Mode", "string"),
    ("Customer ID", "string"), ("Customer Name", "string"), ("Segment", "string"), ("Country", "string"), ("City", "string"),
    ("Postal Code", "string"), ("Product ID", "string"), ("Product Name", "string"), ("Sales", "double"), ("Discount", "double"),
]
HEADER = [name for name, _ in LAYOUT]


def export(folder, day: str, records: list[dict], header: list[str] = HEADER[:-1], extra: tuple[str, ...] = (), end: str = "\n") -> None:
    """Write one made-up export file; ``extra`` lines are no records."""
    target = folder / f"dt={day}" / "export + one.csv"
    target.parent.mkdir(parents=True)
    lines = [",".join(header), *(",".join(str(r.get(name, "")) for name in header) for r in records), *extra]
    target.write_bytes((end.join(lines) + end).encode())


def record(row: int, order: str, date: str, customer: str = "C1", name: str = "Ann Lee", sales: object = 1.5) -> dict:
    return {
        "Row ID": row, "Order ID": order, "Order Date": date, "Ship Date": date, "Ship Mode": "Standard", "Customer ID": customer,
        "Customer Name": name, "Segment": "Consumer", "Country": "NL", "City": '"Delft, South"', "Product ID": "P1", "Sales": sales,
    }


FIRST = [record(1, "O1", "01/01/2020"), record(2, "O2", "05/02/2020"), record(3, "O3", "bad")]
SECOND = [record(4, "O1", "01/01/2020", "C2", "Bo"), record(5, "O4", "10/01/2021") | {"Discount": 0.25}]


@pytest.fixture
def lake(tmp_path):
    source = tmp_path / "source"
    # Lines made up to be rejected: a stray quote, a value of another type, a trailer, a cut line.
    strays = ('9,O9,01/01/2020,,,C9,5" pipe,,,,,P9,,3', "8,O8,01/01/2020,,,C8,,,,,,P8,,much", "", "TOTAL ROWS,3", "7,O7")
    export(source, "2020-03-01", FIRST, extra=strays, end="\r\n")
    return source, LayerPaths(str(tmp_path / "lake"))


def contents(spark, paths: LayerPaths) -> tuple:
    bronze = sorted((r.row_id, r.discount) for r in spark.read.parquet(paths.bronze).select("row_id", "discount").collect())
    silver = sorted(r.row_id for r in spark.read.parquet(paths.silver).select("row_id").collect())
    sales = sorted((r.order_id, str(r.order_date)) for r in spark.read.parquet(paths.gold_sales).collect())
    customers = sorted(tuple(r)[:2] + tuple(r)[5:] for r in CustomerTable(spark, paths.gold_customer).read().collect())
    return bronze, silver, sales, customers


BOTH_DAYS = (
    [(1, None), (2, None), (3, None), (4, None), (5, 0.25)],
    [2, 3, 4, 5],
    [("O1", "2020-01-01"), ("O2", "2020-02-05"), ("O3", "None"), ("O4", "2021-01-10")],
    [("C1", "Ann", 1, 1, 2, 3), ("C2", "Bo", 0, 0, 0, 1)],
)


def test_each_file_is_loaded_once_while_the_folder_grows(spark, lake):
    source, paths = lake
    assert len(run_day(spark, str(source), paths, LAYOUT)) == 1
    assert contents(spark, paths)[3] == [("C1", "Ann", 0 + 1, 2, 2, 3)]
    rejected = spark.read.parquet(f"{paths.bronze}_rejected").collect()
    assert {(r.line_no, r.reason) for r in rejected} == {(5, "fields"), (6, "type"), (8, "fields"), (9, "fields")}
    swapped = [HEADER[i] for i in (0, 1, 3, 2, *range(4, 15))]
    export(source, "2021-02-01", SECOND, swapped)
    assert len(run_day(spark, str(source), paths, LAYOUT)) == 1
    assert contents(spark, paths) == BOTH_DAYS
    before = {str(p) for p in source.parent.glob("lake/**/*.parquet")}
    assert run_day(spark, str(source), paths, LAYOUT) == []
    assert {str(p) for p in source.parent.glob("lake/**/*.parquet")} == before
    assert spark.table("bronze.sales").count() == 5 and spark.table("silver.sales").where("discount = 0.25").count() == 1
    assert {r.customer_id for r in spark.table("gold.customer").collect()} == {"C1", "C2"}


def test_a_stop_at_any_step_loses_and_doubles_nothing(spark, lake, monkeypatch):
    source, paths = lake
    run_day(spark, str(source), paths, LAYOUT, register=False)
    export(source, "2021-02-01", SECOND, HEADER)
    write = Journal.write
    steps = ["planned", "loaded", "built", "built", "changed"]
    for stop in range(len(steps)):
        # Each run gets one step further than the one before: it stops just before noting that step.
        def stopping(self, event, *args, left=[1 if stop else 0]):
            if left[0] == 0:
                raise InterruptedError(event)
            left[0] -= 1
            write(self, event, *args)

        monkeypatch.setattr(Journal, "write", stopping)
        with pytest.raises(InterruptedError, match=steps[stop]):
            run_day(spark, str(source), paths, LAYOUT, register=False)
    monkeypatch.setattr(Journal, "write", write)
    run_day(spark, str(source), paths, LAYOUT, register=False)
    assert contents(spark, paths) == BOTH_DAYS


def test_updates_rewrite_only_touched_dates_and_match_a_full_build(spark, tmp_path):
    paths, landed = LayerPaths(str(tmp_path)), order_lines(spark, data_dir("sf0.001"))
    recent = landed.where("order_date IS NULL OR order_date RLIKE '/(2023|2024)$|^$'").checkpoint()
    customers, rng = CustomerTable(spark, paths.gold_customer), random.Random(2)
    cutoffs = sorted(dt.datetime(2024, rng.randint(1, 12), 1, tzinfo=dt.timezone.utc) for _ in range(2))
    kept, dates = {}, []
    for after, before in zip([dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), *cutoffs], [*cutoffs, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)], strict=True):
        now = dt.datetime.now(dt.timezone.utc)
        batch = recent.where((F.col("landed_at") >= F.lit(after)) & (F.col("landed_at") < F.lit(before)))
        land_rows(spark, batch, paths.bronze, new_run(now), now)
        dates = refresh_silver(spark, paths.bronze, paths.silver)
        files = {str(p) for p in tmp_path.glob("silver/sales/year=*/**/*.parquet")}
        touched = tuple(f"/year={d.year}/month={d.month}/day={d.day}/" if d else "/year=__HIVE" for d in dates)
        assert {f for f in kept if not any(t in f for t in touched)} <= files
        assert not {f for f in kept if any(t in f for t in touched)} & files
        kept = files
        customers.refresh(paths.silver)
        so_far = recent.where(F.col("landed_at") < F.lit(before))
        expected = sorted(map(str, customer_order_counts(silver_from_landed(so_far)).collect()))
        assert sorted(map(str, customers.read().collect())) == expected
    assert dates and refresh_silver(spark, paths.bronze, paths.silver) == [] and customers.refresh(paths.silver) == 0


def test_jobs_run_alone_from_the_command_line(spark, lake, tmp_path):
    source, paths = lake
    rows = [(name, kind, i, None) for i, (name, kind) in enumerate(LAYOUT)]
    columns = str(tmp_path / "columns.parquet")
    spark.createDataFrame(rows, "column_name string, data_type string, position int, added_on date").write.parquet(columns)
    jobs = (["bronze", str(source), paths.bronze, "--columns", columns], ["silver", paths.bronze, paths.silver], ["gold", paths.silver, f"{paths.root}/gold"])
    for job in jobs:
        run(spark, job)
    assert contents(spark, paths)[1:] == ([1, 2, 3], [("O1", "2020-01-01"), ("O2", "2020-02-05"), ("O3", "None")], [("C1", "Ann", 1, 2, 2, 3)])


def test_a_whole_customer_table_is_counted_without_looking_for_changes(spark, lake, monkeypatch):
    source, paths = lake
    monkeypatch.setattr(CustomerTable, "_changed_groups", None)
    run_day(spark, str(source), paths, LAYOUT, register=False)
    assert CustomerTable(spark, paths.gold_customer).read().count() == 1
