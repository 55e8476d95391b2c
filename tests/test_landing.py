"""Landing-file queries against a brute-force reading of the same lines with
Python's csv module."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import duckdb
import pytest
from compare import assert_same_rows, data_dir

from tierflow.plans import jobs as J


def _files(folder: str) -> dict[str, list[tuple[int, str]]]:
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{folder}/landing_lines.parquet'").fetchall()
    files: dict[str, list[tuple[int, str]]] = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, line))
    return {k: sorted(v) for k, v in files.items()}


def _fields(text: str) -> list[str]:
    return next(csv.reader([text], quotechar='"', doublequote=True))


def _strip_cr(text: str) -> str:
    return text[:-1] if text.endswith("\r") else text


def _parsed(folder):
    out = {}
    for name, lines in _files(folder).items():
        header_text = dict(lines).get(1)
        header = _fields(_strip_cr(header_text).lstrip("\ufeff")) if header_text is not None else None
        data = []
        for no, line in lines:
            if no == 1:
                continue
            text = _strip_cr(line)
            if text == "":
                kind = "blank"
                fields = []
            else:
                fields = _fields(text)
                kind = "loaded" if header is not None and len(fields) == len(header) else "quarantined"
            data.append((no, text, kind, fields))
        out[name] = (header, data)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconcile(spark, scale):
    folder = data_dir(scale)
    expected = []
    for name, (_, data) in _parsed(folder).items():
        kinds = [k for _, _, k, _ in data]
        nonempty = [t for _, t, _, _ in data if t != ""]
        m = re.fullmatch(r"TOTAL ROWS,([0-9]+)", nonempty[-1]) if nonempty else None
        trailer = int(m.group(1)) if m else None
        loaded = kinds.count("loaded")
        expected.append(
            (name, len(data), kinds.count("blank"), loaded, kinds.count("quarantined"), trailer,
             None if trailer is None else loaded == trailer)
        )
    assert_same_rows(J.landing_file_reconcile(spark, folder).collect(), expected, "reconcile")


def _rank(v: str) -> int:
    if re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        if -(2**31) <= n < 2**31:
            return 0
        if -(2**63) <= n < 2**63:
            return 1
        return 2
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
        return 2
    return 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_infer_types(spark, scale):
    folder = data_dir(scale)
    names = ["int", "bigint", "double", "string"]
    expected = set()
    for name, (header, data) in _parsed(folder).items():
        ranks = defaultdict(lambda: -1)
        for _, _, kind, fields in data:
            if kind != "loaded":
                continue
            for col, v in zip(header, fields):
                if v != "":
                    ranks[col] = max(ranks[col], _rank(v))
        for col in header:
            r = ranks[col]
            expected.add((name, col, names[3 if r < 0 else r]))
    assert_same_rows(J.csv_infer_types(spark, folder).collect(), sorted(expected), "infer")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_schema_drift(spark, scale):
    folder = data_dir(scale)
    declared = [
        r[0]
        for r in duckdb.sql(
            f"SELECT column_name FROM '{folder}/source_columns.parquet' WHERE position IS NOT NULL ORDER BY position"
        ).fetchall()
    ]
    expected = []
    for name, (header, data) in _parsed(folder).items():
        in_dec = [h for h in header if h in declared]
        in_head = [d for d in declared if d in header]
        extra = [h for h in header if h not in declared]
        missing = [d for d in declared if d not in header]
        whole = None
        if "Sales" in header:
            i = header.index("Sales")
            vals = [f[i] for _, _, k, f in data if k == "loaded" and f[i] != ""]
            if vals:
                whole = all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals)
        expected.append((name, in_dec == in_head, tuple(extra), tuple(missing), whole))
    assert_same_rows(J.schema_drift_check(spark, folder).collect(), expected, "drift")


def test_csv_lines_ingest_matches_fields_by_name(spark):
    folder = data_dir("sf0.001")
    names = ["Row ID", "Order ID", "Order Date", "Ship Date", "Segment", "Country", "Sales"]
    expected = []
    for name, (header, data) in _parsed(folder).items():
        for _, _, kind, fields in data:
            if kind != "loaded":
                continue
            row = dict(zip(reversed(header), reversed(fields)))
            values = [row.get(n) or None for n in names]
            rid = int(values[0]) if values[0] and re.fullmatch(r"[+-]?[0-9]+", values[0]) else None
            sales = float(values[6]) if values[6] and re.fullmatch(r"[+-]?[0-9.eE+-]+", values[6]) else None
            expected.append((rid, *values[1:6], sales))
    got = J.bronze_ingest_csv(spark, folder).select(
        "row_id", "order_id", "order_date", "ship_date", "segment", "country", "sales"
    )
    assert_same_rows(got.collect(), expected, "csv ingest")
