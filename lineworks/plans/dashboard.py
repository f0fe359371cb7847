"""The dashboard's data model: two fact tables, two dimensions and a flat table for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.plans.sql_fragments import BASE


def data_model(facts: DataFrame, stops: DataFrame, products: DataFrame, factors: DataFrame) -> dict[str, DataFrame]:
    """Batch and stop facts, one row per product and one per cause.

    A product entered several times has the smallest of its flavors and of its
    target times.
    """
    return {
        "batches": facts,
        "stops": stops,
        "products": products.groupBy("product").agg(F.min("flavor").alias("flavor"), F.min("min_batch_minutes").alias("min_batch_minutes")),
        "causes": factors.groupBy("factor_id").agg(F.min("description").alias("description"), F.min("operator_error").alias("operator_error")),
    }


def flat_table(batches: DataFrame, stops: DataFrame, products: DataFrame, causes: DataFrame) -> DataFrame:
    """One row per stop, and one per batch without stops.

    ``production_minutes`` is the batch's duration divided by its number of rows,
    so sums over the flat table count each batch once.  Stops of unknown batches
    stay, with nothing but their number known of the batch.
    """
    share = F.col("batch_minutes") / F.greatest("stop_count", F.lit(1))
    described = batches.withColumn("production_minutes", share).join(products, "product", "left")
    return (
        described.drop("downtime_minutes")
        .join(stops, "batch_id", "full")
        .join(causes, "factor_id", "left")
        .select(
            "batch_id", "production_date", "shift", "operator", "product", "flavor", "production_minutes",
            "factor_id", "description", "operator_error", "downtime_minutes",
        )
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the flat table holds; tests compare the Spark results with it.

DASHBOARD_DATA_MODEL_SQL = f"""{BASE}
        SELECT coalesce(p.batch_id, s.batch_id) AS batch_id, p.production_date, p.shift, p.operator, p.product,
               (SELECT min(flavor) FROM products x WHERE x.product = p.product) AS flavor,
               CASE WHEN p.batch_id IS NOT NULL
                    THEN p.batch_minutes / count(*) OVER (PARTITION BY coalesce(p.batch_id, s.batch_id)) END AS production_minutes,
               s.factor_id, f.description, f.operator_error, s.downtime_minutes
        FROM prep p FULL JOIN stops s ON s.batch_id = p.batch_id
             LEFT JOIN (SELECT DISTINCT * FROM factors) f ON f.factor_id = s.factor_id"""
