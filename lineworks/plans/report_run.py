"""Run the full set of line reports and write each to its own folder.

Reports start from the prepared stops and batch tables, so each is a small job
and a lost executor costs little.  They are submitted from a few driver threads
at once and share the executors instead of waiting for one another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.facts import flavor_pairs
from lineworks.plans import factors, forecast, line, operators, products
from lineworks.sources.tables import LineTables, write_table


def line_reports(facts: DataFrame, stops: DataFrame, tables: LineTables) -> dict[str, Callable[[], DataFrame]]:
    """The dashboard's reports by name, built from prepared tables."""
    pairs = flavor_pairs(tables.products)
    return {
        "daily_summary": lambda: line.daily_summary(facts),
        "daily_summary_once": lambda: line.daily_summary(facts, once=True),
        "daily_shift_summary": lambda: line.daily_shift_summary(facts),
        "daily_factor_downtime": lambda: line.daily_factor_downtime(facts, stops),
        "line_summary": lambda: line.line_summary(facts, stops),
        "shift_summary": lambda: line.shift_summary(facts),
        "factor_summary": lambda: factors.factor_summary(stops, tables.factors),
        "factor_pareto": lambda: factors.factor_pareto(stops, tables.factors),
        "operator_summary": lambda: operators.operator_summary(facts),
        "operator_performance": lambda: operators.operator_performance(facts),
        "operator_error_summary": lambda: operators.operator_error_summary(facts, stops, tables.factors),
        "product_summary": lambda: products.product_summary(facts),
        "product_summary_once": lambda: products.product_summary(facts, once=True),
        "flavor_summary": lambda: products.flavor_summary(facts, pairs),
        "flavor_summary_once": lambda: products.flavor_summary(facts, pairs, once=True),
        "next_day_forecast": lambda: forecast.next_day_forecast(facts, stops, tables.factors),
        "forecast_batches_adjusted": lambda: forecast.forecast_batches_adjusted(facts),
    }


def run_line_reports(
    spark: SparkSession, facts: DataFrame, stops: DataFrame, tables: LineTables, root: str, concurrent_reports: int = 8
) -> DataFrame:
    """Write every report under ``root``; return a manifest.

    ``facts`` and ``stops`` are the prepared tables, best read from storage
    because every report scans them.  The manifest has one row per report:
    report, path and row_count (counted from the written table).
    ``concurrent_reports`` reports are written at a time.
    """
    reports = line_reports(facts, stops, tables)
    paths = {name: f"{root}/reports/{name}" for name in reports}
    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        # list() waits for every write and re-raises the first failure
        list(pool.map(lambda name: write_table(reports[name](), paths[name]), reports))
    manifest = None
    for name, path in paths.items():
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "row_count"
        )
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest
