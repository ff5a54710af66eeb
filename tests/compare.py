"""Helpers for comparing Spark results with DuckDB statements as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("raw_events", "older_events", "archive_lines", "prior_contributions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
