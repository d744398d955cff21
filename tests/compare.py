"""Comparing a Spark result with a DuckDB reference result, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from mercato.sources.bronze import LANDING_TABLE, TYPED_TABLES, table_path

REL_TOL = 1e-9
ABS_TOL = 1e-6


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TYPED_TABLES + [LANDING_TABLE]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row) -> tuple:
    return tuple((v is None, str(type(v).__name__) if v is not None else "", repr(round(v, 6)) if isinstance(v, float)
                  else str(v)) for v in row)


def same_value(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], label: str = "") -> None:
    assert len(spark_rows) == len(ref_rows), f"{label}: {len(spark_rows)} rows vs {len(ref_rows)} expected"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y), f"{label}: row widths differ"
        for j, (a, b) in enumerate(zip(x, y)):
            assert same_value(a, b), f"{label}: row {i} column {j}: {a!r} != {b!r}\n  spark: {x}\n  ref:   {y}"
