"""Comparing query results with DuckDB's."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("products", "product_text", "reviews", "rating_train", "rating_test", "embeddings")


def duck(sql: str, data_dir: str) -> list[tuple]:
    """Run oracle SQL in DuckDB with each table registered as a view under its name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def values_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_rows_match(spark_rows, oracle_rows, rel=1e-9, abs_tol=1e-9):
    """Compare two multisets of rows with a float tolerance (order ignored)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert values_equal(x, y, rel, abs_tol), f"row {i} differs:\n spark={x}\n oracle={y}"


def spark_rows(df) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def _plain(value):
    from pyspark.sql import Row
    if isinstance(value, Row):
        return tuple(_plain(v) for v in value)
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return value
