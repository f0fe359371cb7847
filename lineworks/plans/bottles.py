"""Bottles that each downtime cause costs a line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of
from lineworks.plans.sql_fragments import BASE


def lost_bottles(details: DataFrame, stops: DataFrame, factors: DataFrame, output: DataFrame, speeds: DataFrame) -> DataFrame:
    """Per line and cause, bottles not filled while it stood still and bottles spoiled beyond the usual.

    A batch spoils what it rejected beyond its product's usual rate, that of its batches
    without stops; its stops share that equally.  Unknown speeds, counts and rates give 0.
    """
    counted = output.where("good_units is not null and rejected_units is not null").dropDuplicates(["batch_id"])
    batches = details.select("batch_id", line_of().alias("line"), "product", "stop_count").join(counted, "batch_id", "left")
    units = F.col("good_units") + F.col("rejected_units")
    undisturbed = batches.where("stop_count = 0 and product is not null and rejected_units is not null").groupBy("product")
    usual = undisturbed.agg(F.try_divide(F.sum("rejected_units"), F.sum(units)).alias("usual_rate"))
    stopped = batches.where("stop_count > 0").join(usual, "product", "left").join(speeds, "product", "left")
    spoiled = (F.col("rejected_units") - units * F.col("usual_rate")) / F.col("stop_count")
    costs = stopped.select("batch_id", "line", "units_per_minute", spoiled.alias("spoiled_per_stop"))
    lost = stops.join(costs, "batch_id").groupBy("line", "factor_id").agg(
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.coalesce(F.sum(F.col("downtime_minutes") * F.col("units_per_minute")), F.lit(0.0)).alias("unfilled_units"),
        F.coalesce(F.sum("spoiled_per_stop"), F.lit(0.0)).alias("spoiled_units"),
    )
    named = lost.join(factors.select("factor_id", "description"), "factor_id", "left")
    return named.select("line", "factor_id", "description", "downtime_minutes", "unfilled_units", "spoiled_units")


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the query of this module returns; tests compare the Spark results
# with it.  It is written independently of the Spark plans above.

LOST_BOTTLES_SQL = f"""{BASE},
        o AS (SELECT DISTINCT batch_id, good_units AS g, rejected_units AS r FROM batch_output WHERE good_units IS NOT NULL AND rejected_units IS NOT NULL),
        b AS (SELECT batch_id, regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS line, product, g, r,
                     (SELECT count(*) FROM stops s WHERE s.batch_id = cur.batch_id) AS k FROM cur LEFT JOIN o USING (batch_id)),
        u AS (SELECT product, sum(r) / nullif(sum(g + r), 0) AS rate FROM b WHERE k = 0 GROUP BY 1),
        x AS (SELECT b.line, s.factor_id, s.downtime_minutes AS m, coalesce(v.units_per_minute, 0) * s.downtime_minutes AS unfilled,
                     coalesce((b.r - (b.g + b.r) * u.rate) / b.k, 0) AS spoiled
              FROM b JOIN stops s USING (batch_id) LEFT JOIN u ON u.product = b.product LEFT JOIN product_speeds v ON v.product = b.product)
        SELECT line, x.factor_id, f.description, sum(m) AS downtime_minutes, sum(unfilled) AS unfilled_units, sum(spoiled) AS spoiled_units
        FROM x LEFT JOIN factors f ON f.factor_id = x.factor_id GROUP BY 1, 2, 3"""
