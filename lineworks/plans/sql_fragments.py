"""Shared pieces of the reference SQL (DuckDB dialect) of the exact reports.

Each report's SQL is a ``<QUERY>_SQL`` constant beside the report's plan code;
this module holds the common table expressions they start from (current batch
versions, prepared batches, latest downtime rows, the long stops table) and the
text helpers for percentages and top-k selections.

Written independently of the Spark plans: fan-out reports use the literal
batch-to-stop joins of the original scripts rather than weights, and
percentages use integer arithmetic.  Tests run these over the same Parquet
tables registered as views ``batches``, ``downtime_wide``, ``products`` and
``factors`` and compare with the Spark results.
"""

from __future__ import annotations

FACTOR_COLUMNS = ", ".join(f"factor_{i}" for i in range(1, 13))
CLOCK_PATTERN = r"'^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z'"


def _secs(c: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({c}, {CLOCK_PATTERN}) THEN "
        f"CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({c}, ':', 2) AS INTEGER) * 60 "
        f"+ CAST(split_part({c}, ':', 3) AS INTEGER) END)"
    )


START_SECONDS, END_SECONDS = _secs("start_time"), _secs("end_time")
BATCH_MINUTES = f"CAST(({END_SECONDS} // 60) - ({START_SECONDS} // 60) + CASE WHEN {END_SECONDS} < {START_SECONDS} THEN 1440 ELSE 0 END AS INTEGER)"
SHIFT = (
    f"CASE WHEN {START_SECONDS} // 3600 BETWEEN 6 AND 13 THEN 'Morning Shift' "
    f"WHEN {START_SECONDS} // 3600 BETWEEN 14 AND 21 THEN 'Afternoon Shift' ELSE 'Night Shift' END"
)

CURRENT = (
    "cur AS (SELECT * FROM batches "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY loaded_at DESC) = 1)"
)
PREPARED = (
    f"prep AS (SELECT batch_id, production_date, product, operator, start_time, end_time, "
    f"{BATCH_MINUTES} AS batch_minutes, {SHIFT} AS shift FROM cur)"
)
LATEST_DOWNTIME = (
    "dl AS (SELECT DISTINCT * FROM (SELECT * FROM downtime_wide WHERE batch_id IS NOT NULL "
    "QUALIFY rank() OVER (PARTITION BY batch_id ORDER BY loaded_at DESC) = 1))"
)
STOPS = (
    f"stops AS (SELECT batch_id, CAST(substr(fcol, 8) AS INTEGER) AS factor_id, "
    f"CAST(downtime_minutes AS DOUBLE) AS downtime_minutes FROM "
    f"(UNPIVOT (SELECT batch_id, {FACTOR_COLUMNS} FROM dl) ON {FACTOR_COLUMNS} INTO NAME fcol VALUE downtime_minutes) "
    f"WHERE downtime_minutes IS NOT NULL)"
)
PAIRS = "pairs AS (SELECT DISTINCT product, flavor FROM products)"
BASE = f"WITH {CURRENT}, {PREPARED}, {LATEST_DOWNTIME}, {STOPS}, {PAIRS}"


def _hundredths(part: str, whole: str) -> str:
    # exact half-up rounding on half-minute parts: parts are whole or half minutes
    return (
        f"(sign({part}) * ((CAST(round(abs({part}) * 2) AS HUGEINT) * 10000 + CAST({whole} AS HUGEINT)) "
        f"// (2 * CAST({whole} AS HUGEINT))))"
    )


def _fmt(h: str) -> str:
    return f"(CASE WHEN {h} < 0 THEN '-' ELSE '' END || CAST(abs({h}) // 100 AS VARCHAR) || '.' || lpad(CAST(abs({h}) % 100 AS VARCHAR), 2, '0'))"


def spaced_pct(part: str, whole: str) -> str:
    h = _hundredths(part, whole)
    return f"(CASE WHEN {part} IS NULL OR {whole} IS NULL OR {whole} = 0 THEN ' %' ELSE {_fmt(h)} || ' %' END)"


def compact_pct(part: str, whole: str) -> str:
    p = f"coalesce({part}, 0.0)"
    h = _hundredths(p, whole)
    return f"(CASE WHEN {whole} IS NULL THEN '%' WHEN {whole} = 0 THEN '0%' ELSE {_fmt(h)} || '%' END)"


def ranked_top(select: str, measure: str, keys: str, k: int = 1) -> str:
    return f"{select} ORDER BY {measure} DESC NULLS LAST, {keys} ASC NULLS FIRST LIMIT {k}"
