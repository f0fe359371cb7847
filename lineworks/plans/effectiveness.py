"""Overall equipment effectiveness of the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of
from lineworks.plans.sql_fragments import BASE


def _ratio(part: str, whole: str) -> F.Column:
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def equipment_effectiveness(details: DataFrame, output: DataFrame, calendar: DataFrame, speeds: DataFrame) -> DataFrame:
    """Availability, performance and quality per line and production day, and their product.

    Availability is run time (batch minutes less stops) against the scheduled
    time of the day's last plan, performance the minutes that the bottles need
    at the product's rated speed against run time, quality the share of good
    bottles.  A ratio without a part or with a zero whole is null.  Days that
    are only planned or only worked are listed too.

    Batches are reduced to one row per line and day before they meet the
    calendar; planned days are stacked with them, so one aggregation joins both.
    """
    counted = output.where("good_units is not null and rejected_units is not null").distinct()
    rated = speeds.where("units_per_minute != 0").distinct()
    units = F.col("good_units") + F.col("rejected_units")
    keys = ["line", "production_date"]
    worked = (
        details.where("production_date is not null")
        .join(counted, "batch_id", "left")
        .join(rated, "product", "left")
        .groupBy(line_of().alias("line"), "production_date")
        .agg(
            F.sum(F.col("batch_minutes") - F.coalesce("downtime_minutes", F.lit(0.0))).alias("run_minutes"),
            F.sum("good_units").alias("good_units"),
            F.sum(units).alias("total_units"),
            F.sum(units / F.col("units_per_minute")).alias("ideal_minutes"),
        )
    )
    planned = calendar.where("production_date is not null").groupBy(*keys).agg(
        F.max_by("scheduled_minutes", "plan_id").alias("scheduled_minutes")
    )
    days = worked.unionByName(planned, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("scheduled_minutes").alias("scheduled_minutes"),
        *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("run_minutes", "ideal_minutes")],
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("good_units", "total_units")],
    )
    rates = {
        "availability": _ratio("run_minutes", "scheduled_minutes"),
        "performance": _ratio("ideal_minutes", "run_minutes"),
        "quality": _ratio("good_units", "total_units"),
    }
    return days.select(
        *keys, "scheduled_minutes", "run_minutes", "good_units", "total_units", "ideal_minutes",
        *[rate.alias(name) for name, rate in rates.items()],
    ).withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

EQUIPMENT_EFFECTIVENESS_SQL = f"""{BASE},
        lost AS (SELECT batch_id, sum(downtime_minutes) AS lost FROM stops GROUP BY 1),
        units AS (SELECT DISTINCT * FROM batch_output WHERE good_units IS NOT NULL AND rejected_units IS NOT NULL),
        done AS (
            SELECT regexp_extract(c.source_file, '^[^/]*(/[^/]*)?') AS line, c.production_date,
                   sum(p.batch_minutes - coalesce(l.lost, 0)) AS run, sum(u.good_units) AS good,
                   sum(u.good_units + u.rejected_units) AS total,
                   sum((u.good_units + u.rejected_units) / nullif(s.units_per_minute, 0)) AS ideal
            FROM cur c JOIN prep p USING (batch_id) LEFT JOIN lost l USING (batch_id) LEFT JOIN units u USING (batch_id)
                 LEFT JOIN (SELECT DISTINCT * FROM product_speeds) s ON s.product = c.product
            WHERE c.production_date IS NOT NULL GROUP BY 1, 2),
        plan AS (SELECT line, production_date, scheduled_minutes FROM line_calendar
                 QUALIFY row_number() OVER (PARTITION BY line, production_date ORDER BY plan_id DESC) = 1),
        parts AS (
            SELECT coalesce(d.line, p.line) AS line, coalesce(d.production_date, p.production_date) AS production_date,
                   scheduled_minutes, coalesce(run, 0.0) AS run_minutes, CAST(coalesce(good, 0) AS BIGINT) AS good_units,
                   CAST(coalesce(total, 0) AS BIGINT) AS total_units, coalesce(ideal, 0.0) AS ideal_minutes
            FROM done d FULL JOIN plan p ON p.line = d.line AND p.production_date = d.production_date)
        SELECT *, run_minutes / nullif(scheduled_minutes, 0) AS availability, ideal_minutes / nullif(run_minutes, 0) AS performance,
               good_units / nullif(total_units, 0) AS quality, availability * performance * quality AS oee
        FROM parts"""
