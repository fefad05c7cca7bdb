"""Helpers to compare a Spark result with a DuckDB result or with expected rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = [
    "drive_readings", "drive_batches", "initial_centroids", "feature_ranges",
    "text_lines", "course_credits", "weighted_points", "drive_inventory",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR/<scale>)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, folder: str, digits=9):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return names, sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, folder: str, digits=9):
    names, expected = duckdb_rows(sql, folder, digits)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of_spark(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
