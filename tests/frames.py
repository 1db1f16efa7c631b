"""Helpers for comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np

TABLES = ["tag_master", "analog_samples", "digital_samples", "hourly_summary", "equipment_capacity",
          "holiday_calendar", "request_batches", "load_forecast", "work_order_log"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table of ``folder``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(sdf, digits: int = 6) -> tuple[list[str], Counter]:
    rows = sdf.collect()
    cols = sdf.columns
    c = Counter()
    for r in rows:
        c[tuple(_norm(r[k], digits) for k in cols)] += 1
    return cols, c


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str], digits: int = 6) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pick = [names.index(c) for c in columns]
    out = Counter()
    for rec in cur.fetchall():
        out[tuple(_norm(rec[i], digits) for i in pick)] += 1
    return out


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> tuple[Counter, Counter]:
    """Rows only in the Spark result and rows only in the reference result."""
    cols, s = spark_rows(spark_df, digits)
    d = duck_rows(con, sql, cols, digits)
    return s - d, d - s
