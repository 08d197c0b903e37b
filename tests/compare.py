"""Comparison of a Spark result with rows from DuckDB or from a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = (
    "subjects", "cgm_export", "food_log", "gi_lookup", "gi_catalog", "gi_pages",
    "wrist_acc", "wrist_eda", "wrist_temp", "wrist_hr", "wrist_ibi",
)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Same multiset of rows; floats equal within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"{ra} != {re_}"
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"
