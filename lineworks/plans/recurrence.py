"""How many batches a line runs after a stop before the same cause strikes again.

Each batch that a cause strikes starts a run, which ends with the next batch of the line
that it strikes.  Runs still open when the line's batches end are not known to be that
short, so they count as at risk up to their length and never as ended: the product-limit
estimate of survival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import clock_seconds
from lineworks.operators.facts import line_of
from lineworks.plans.sql_fragments import BASE, START_SECONDS


def numbered_batches(details: DataFrame) -> DataFrame:
    """Per dated batch its line, ``place`` in the line's order, and the line's number of batches.

    Places are counted within each day and added to the batches of the days before, so
    the rows of a line are spread over its days.
    """
    dated = details.withColumns({"line": line_of(), "clock": clock_seconds("start_time")}).where("production_date is not null and clock is not null")
    line = Window.partitionBy("line").orderBy("production_date")
    days = dated.groupBy("line", "production_date").agg(F.count(F.lit(1)).alias("n"))
    days = days.select("line", "production_date", (F.sum("n").over(line) - F.col("n")).alias("earlier"), F.sum("n").over(Window.partitionBy("line")).alias("line_batches"))
    in_day = Window.partitionBy("line", "production_date").orderBy("clock", "batch_id")
    placed = dated.select("line", "production_date", "batch_id", F.row_number().over(in_day).alias("place"))
    return placed.join(days, ["line", "production_date"]).select("line", "batch_id", (F.col("earlier") + F.col("place")).alias("place"), "line_batches")


def batches_between_stops(details: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Per cause and number of batches at which a run ended: runs at risk, runs ended, and survival beyond it."""
    struck = numbered_batches(details).join(stops.select("batch_id", "factor_id").distinct(), "batch_id")
    following = F.lead("place").over(Window.partitionBy("line", "factor_id").orderBy("place"))
    runs = struck.withColumn("next", following)
    length = F.coalesce("next", "line_batches") - F.col("place")
    lengths = runs.groupBy("factor_id", length.alias("batches_run")).agg(F.count(F.lit(1)).alias("runs"), F.count("next").alias("runs_ended"))
    longest_first = Window.partitionBy("factor_id").orderBy(F.desc("batches_run"))
    at_risk = lengths.withColumn("runs_at_risk", F.sum("runs").over(longest_first)).where("runs_ended > 0")
    shortest_first = Window.partitionBy("factor_id").orderBy("batches_run").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(1 - F.col("runs_ended") / F.col("runs_at_risk")).over(shortest_first)
    described = at_risk.withColumn("survival", survival).join(factors.select("factor_id", "description"), "factor_id", "left")
    return described.select("factor_id", "batches_run", "description", "runs_at_risk", "runs_ended", "survival")


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the query of this module returns; tests compare the Spark results
# with it.  It is written independently of the Spark plans above.

BATCHES_BETWEEN_STOPS_SQL = f"""{BASE},
        o AS (SELECT batch_id, regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS line, production_date, {START_SECONDS} AS clock FROM cur),
        n AS (SELECT batch_id, line, row_number() OVER (PARTITION BY line ORDER BY production_date, clock, batch_id) AS k,
                     count(*) OVER (PARTITION BY line) AS total FROM o WHERE production_date IS NOT NULL AND clock IS NOT NULL),
        r AS (SELECT factor_id, k, total, lead(k) OVER (PARTITION BY line, factor_id ORDER BY k) AS nxt
              FROM n JOIN (SELECT DISTINCT batch_id, factor_id FROM stops) USING (batch_id)),
        l AS (SELECT factor_id, coalesce(nxt, total) - k AS length, nxt IS NOT NULL AS ended FROM r),
        e AS (SELECT factor_id, length, count(*) AS ended FROM l WHERE ended GROUP BY 1, 2),
        a AS (SELECT e.factor_id, e.length, e.ended, count(*) AS at_risk FROM e JOIN l ON l.factor_id = e.factor_id AND l.length >= e.length GROUP BY 1, 2, 3)
        SELECT x.factor_id, x.length AS batches_run, f.description, x.at_risk AS runs_at_risk, x.ended AS runs_ended,
               product(1 - y.ended / y.at_risk) AS survival
        FROM a x JOIN a y ON y.factor_id = x.factor_id AND y.length <= x.length LEFT JOIN factors f ON f.factor_id = x.factor_id GROUP BY 1, 2, 3, 4, 5"""
