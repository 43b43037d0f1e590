"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUTS = ["movies_raw", "titles_raw", "api_raw", "id_lookup", "responses"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm_value(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(norm_value(v, digits) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(norm_value(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple]) -> bool:
    """Multiset equality, with floats equal within a small tolerance."""
    extra = list((Counter(got) - Counter(want)).elements())
    missing = list((Counter(want) - Counter(got)).elements())
    if len(extra) != len(missing):
        return False
    for row in extra:
        match = next((i for i, m in enumerate(missing) if _close(row, m)), None)
        if match is None:
            return False
        missing.pop(match)
    return True


def assert_same(df, con, sql: str, ordered: bool = False, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, digits)
    if ordered:
        assert len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want)), _diff(got, want)
    else:
        assert same_rows(got, want), _diff(got, want)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"rows got={len(got)} want={len(want)}; extra={extra}; missing={missing}"
