"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Iterable, Sequence

import duckdb

TABLES = [
    "retail_lines",
    "retail_csv_lines",
    "text_lines",
    "link_lines",
    "kv_lines",
    "person_lines",
    "person_addresses",
    "person_json",
    "animal_lines",
    "events",
]


def data_dir(scale: str) -> str:
    """Folder of one scale under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        return value if not math.isnan(value) else "NaN"
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def _sort_key(row: tuple):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 3))
        if isinstance(v, (int, bool)):
            return (1, float(v))
        return (2, repr(v))

    return tuple(key(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_bag(actual: Iterable[Sequence], expected: Iterable[Sequence], *, label: str = "") -> None:
    got = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"{label}: row {i} differs\n got  {g}\n want {w}"


def check_against_sql(spark_df, tables_dir: str, sql: str, *, label: str = "") -> int:
    """Assert the DataFrame equals the SQL result; returns the row count."""
    actual = spark_df.collect()
    expected = duck_rows(tables_dir, sql)
    assert_same_bag(actual, expected, label=label)
    return len(expected)
