"""Edge semantics on a small made-up export read from real CSV files."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows

from tierflow.operators.gold import anchor_of, customer_order_counts, latest_order_date, sales_shipments
from tierflow.operators.quality import bronze_report
from tierflow.operators.silver import NameCollisionError, normalize_columns, to_silver
from tierflow.sources.csv_files import csv_bronze, csv_scan

# Made up for the test: window edges, a correction, a doubled quote, an impossible date.
EDGE_CSV = """Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,Product ID,Sales
1,O1,05/03/2020,07/03/2020,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,10.0
2,O1,05/03/2020,07/03/2020,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,11.0
3,O1,05/03/2020,07/03/2020,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P2,5.0
4,O2,04/02/2020,06/02/2020,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,1.0
5,O3,03/02/2020,06/02/2020,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,1.0
6,O4,07/09/2019,09/09/2019,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,1.0
7,O5,06/09/2019,09/09/2019,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,1.0
8,O6,06/03/2019,09/03/2019,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,1.0
9,O7,05/03/2019,09/03/2019,Standard,C1,Ann Lee,Consumer,NL,Utrecht,P1,1.0
10,O8,01/01/2018,03/01/2018,Standard,C2,Bo,Consumer,NL,"The ""Old"" Town, East",P1,
11,O9,01/03/2020,02/03/2020,Express,C3,Cy van Dam,Consumer,BE,Gent,P1,2.0
12,O9,01/03/2020,04/03/2020,Standard,C3,Cy van Dam,Consumer,BE,Gent,P2,2.0
13,O10,01/03/2020,04/03/2020,Standard,C3,Cy van Dam,Corporate,BE,Gent,P1,2.0
14,O11,31/02/2020,04/03/2020,Standard,C2,Bo,Consumer,NL,Delft,P1,3.0
"""

CUSTOMER = [
    ("C1", "Ann", "Lee", "Consumer", "NL", 2, 4, 6, 7),
    ("C2", "Bo", "", "Consumer", "NL", 0, 0, 0, 2),
    ("C3", "Cy", "van", "Consumer", "BE", 1, 1, 1, 1),
    ("C3", "Cy", "van", "Corporate", "BE", 1, 1, 1, 1),
]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing") / "dt=2020-03-06"
    folder.mkdir()
    (folder / "export.csv").write_text(EDGE_CSV)
    return str(folder.parent)


@pytest.fixture(scope="module")
def silver(spark, landing):
    return to_silver(csv_bronze(spark, landing)).cache()


def test_csv_reads_doubled_quotes_and_infers_types(spark, landing):
    rows = csv_scan(spark, landing)
    assert rows.count() == 14
    assert dict(rows.dtypes)["Row ID"] == "int" and dict(rows.dtypes)["Sales"] == "double"
    city = rows.where("`Row ID` = 10").first()["City"]
    assert city == 'The "Old" Town, East'


def test_bronze_lineage_and_bad_date(spark, landing):
    bronze = csv_bronze(spark, landing)
    assert bronze.count() == 14
    assert all(r.file_path.endswith("dt=2020-03-06/") for r in bronze.select("file_path").collect())
    bad = bronze.where("`Row ID` = 14").first()
    assert (bad.year, bad.month, bad.day) == (None, None, None)
    report = {(r.check, r.subject): r.violations for r in bronze_report(spark, csv_scan(spark, landing), normalize_columns(bronze)).collect()}
    assert report[("not_null", "sales")] == 1
    assert report[("partition_not_null", "year")] == 1
    assert report[("row_count", "bronze")] == 0


def test_silver_keeps_latest_row(spark, silver):
    assert silver.count() == 13
    kept = silver.where("order_id = 'O1' AND product_id = 'P1'").collect()
    assert [(r.row_id, r.sales) for r in kept] == [(2, 11.0)]
    assert silver.where("row_id = 14").first().order_date is None


def test_gold_sales_and_anchor(spark, silver):
    assert sales_shipments(silver).count() == 12
    assert latest_order_date(silver).first().latest_date == dt.date(2020, 3, 5)


def test_gold_customer_windows(spark, silver):
    got = customer_order_counts(silver, anchor_of(latest_order_date(silver))).collect()
    assert_same_rows(got, CUSTOMER, "edge customer")


def test_earlier_anchor(spark, silver):
    got = {(r.customer_id, r.segment): tuple(r[5:]) for r in customer_order_counts(silver, dt.date(2020, 2, 4)).collect()}
    assert got[("C1", "Consumer")] == (2, 4, 6, 7)
    assert got[("C3", "Consumer")] == (0, 0, 0, 1)


def test_empty_input_gives_no_rows_and_null_anchor(spark, silver):
    empty = silver.limit(0)
    assert latest_order_date(empty).first().latest_date is None
    assert customer_order_counts(empty).count() == 0


def test_awkward_names(spark):
    df = spark.createDataFrame([(1, 2)], "`Sub-Total` int, `a.b` int")
    assert normalize_columns(df).columns == ["sub-total", "a.b"]
    with pytest.raises(NameCollisionError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`A B` int, a_b int"))
