"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "order_lines landing_files seen_files loaded_batches known_customers "
    "known_products known_orders known_locations"
).split()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if v is pd.NaT:
        return None
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in records]


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        return (1, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def run_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(spark_df, expected: tuple[list[str], list[tuple]]):
    """Rows of ``spark_df`` equal ``expected`` (columns, rows) as multisets.

    Floats compare with a relative tolerance of 1e-9, NULL equals NULL, NaN
    equals NaN, dates equal timestamps at midnight of the same day.
    """
    exp_cols, exp_rows = expected
    assert spark_df.columns == exp_cols, (spark_df.columns, exp_cols)
    g = sorted(_rows(tuple(r) for r in spark_df.collect()), key=_key)
    e = sorted(_rows(exp_rows), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
