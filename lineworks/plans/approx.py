"""Approximate distinct counts and quantiles with bounded error.

HyperLogLog++ and Greenwald-Khanna sketches are built per task and merged, so
memory per group stays fixed however many rows a day, cause or product holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# bound holds at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_operators_per_day(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct operators per production day."""
    return (
        facts.where(F.col("production_date").isNotNull())
        .groupBy("production_date")
        .agg(F.approx_count_distinct("operator", rsd).cast("bigint").alias("approx_operators"))
        .orderBy("production_date")
    )


def approx_stop_minutes_quantiles(stops: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cause: exact stop count with approximate median and 90th percentile minutes."""
    q = F.percentile_approx("downtime_minutes", [0.5, 0.9], accuracy)
    return (
        stops.groupBy("factor_id")
        .agg(F.count(F.lit(1)).alias("stop_count"), q.alias("_q"))
        .select(
            "factor_id",
            "stop_count",
            F.col("_q")[0].alias("p50_minutes"),
            F.col("_q")[1].alias("p90_minutes"),
        )
        .orderBy("factor_id")
    )


def approx_batch_minutes_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: exact batch count with approximate median and 95th percentile minutes."""
    q = F.percentile_approx("batch_minutes", [0.5, 0.95], accuracy)
    return (
        facts.where(F.col("batch_minutes").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("batch_count"), q.alias("_q"))
        .select(
            "product",
            "batch_count",
            F.col("_q")[0].cast("double").alias("p50_minutes"),
            F.col("_q")[1].cast("double").alias("p95_minutes"),
        )
        .orderBy(F.col("product").asc_nulls_first())
    )
