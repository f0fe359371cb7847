"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from lineworks.schemas import LINE_TABLES, OUTPUT_TABLES

FLOAT_TOLERANCE = 1e-6


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*LINE_TABLES, *OUTPUT_TABLES]:
        if os.path.exists(f"{folder}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 4)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=FLOAT_TOLERANCE, abs_tol=FLOAT_TOLERANCE)
    return a == b


def compare(spark_rows, spark_cols, ref_rows, ref_cols) -> str | None:
    """None when equal as multisets (floats within tolerance), else a message."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row: {a} vs {b}"
    return None
