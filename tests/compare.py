"""Helpers that run a job's SQL on DuckDB and compare it with the Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from portolan.specs import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, str) else x) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def run_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, data_dir: str, sql: str, ordered: bool = False):
    """Assert that ``df`` and ``sql`` give the same columns and rows."""
    cols, expected = run_sql(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalise(got), normalise(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
