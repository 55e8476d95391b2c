"""Helpers that compare a Spark result with SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable, Sequence

import duckdb

TABLES = ("order_lines", "landing_lines", "ingest_runs", "source_columns")


def data_dir(scale: str) -> str:
    """``$TEST_DATA_DIR/<scale>``; the variable names the folder holding the scales."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return value
    if hasattr(value, "__float__") and not isinstance(value, (str, dt.date)):
        return float(value)
    return value


def _sort_key(row: Sequence) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 3)))
        else:
            key.append((1, repr(v) if isinstance(v, tuple) else v))
    return tuple(key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], label: str = "") -> None:
    """Multiset equality with a tolerance on floats."""
    left = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows, expected {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (
            f"{label}: row {i} differs:\n  got      {a}\n  expected {b}"
        )


def assert_matches_sql(df, folder: str, sql: str, label: str = "") -> None:
    """The DataFrame holds the same columns and rows as ``sql`` on DuckDB."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], f"{label}: columns {df.columns} vs {cols}"
    assert_same_rows(df.collect(), expected, label)
