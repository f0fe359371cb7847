"""Operator reports: activity, scorecards, performance and operator errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import clock_seconds
from lineworks.functions.text import percent_text
from lineworks.operators.ranking import sort_desc, top_rows
from lineworks.plans.sql_fragments import BASE, CURRENT, END_SECONDS, START_SECONDS, compact_pct, ranked_top


def _minutes_sum(c) -> F.Column:
    return F.sum(c).cast("bigint")


def distinct_operators(facts: DataFrame) -> DataFrame:
    """Distinct operator values of current batches, null included."""
    return facts.select("operator").distinct().orderBy(F.col("operator").asc_nulls_first())


def operator_activity(facts: DataFrame) -> DataFrame:
    """Batches per non-null operator, most active first."""
    counts = facts.where(F.col("operator").isNotNull()).groupBy("operator").agg(
        F.count(F.lit(1)).alias("batch_count")
    )
    return sort_desc(counts, "batch_count", ["operator"])


def top_operator_by_time(facts: DataFrame) -> DataFrame:
    """The operator with the most production minutes, with their batch count."""
    per_operator = facts.groupBy("operator").agg(
        _minutes_sum("batch_minutes").alias("production_minutes"),
        F.count(F.lit(1)).alias("batch_count"),
    )
    return top_rows(per_operator, "production_minutes", ["operator"])


def top_operator_by_downtime(facts: DataFrame) -> DataFrame:
    """The operator whose batches lost the most minutes to stops."""
    per_operator = (
        facts.where(F.col("stop_count") > 0)
        .groupBy("operator")
        .agg(F.sum("downtime_minutes").alias("downtime_minutes"))
    )
    return top_rows(per_operator, "downtime_minutes", ["operator"])


def operator_summary(facts: DataFrame) -> DataFrame:
    """Operator scorecard with a compact downtime percentage.

    The original report joined its stop totals back on the operator name, so
    batches without an operator keep their count and minutes but show no
    downtime and no stops; that is kept.
    """
    per_operator = facts.groupBy("operator").agg(
        F.count(F.lit(1)).alias("batch_count"),
        _minutes_sum("batch_minutes").alias("production_minutes"),
        F.sum("downtime_minutes").alias("_downtime"),
        F.sum("stop_count").cast("bigint").alias("_stops"),
    )
    named = F.col("operator").isNotNull()
    downtime = F.when(named, F.coalesce(F.col("_downtime"), F.lit(0.0))).otherwise(F.lit(0.0))
    return per_operator.select(
        "operator",
        "batch_count",
        "production_minutes",
        downtime.alias("downtime_minutes"),
        F.when(named, F.col("_stops")).otherwise(F.lit(0)).cast("bigint").alias("stop_count"),
        percent_text(downtime, F.col("production_minutes"), "compact").alias("downtime_pct"),
    ).orderBy(F.col("operator").asc_nulls_first())


def operator_performance(facts: DataFrame) -> DataFrame:
    """Per operator: batches, production minutes, fastest and slowest batch."""
    return facts.groupBy("operator").agg(
        F.count(F.lit(1)).alias("batch_count"),
        _minutes_sum("batch_minutes").alias("production_minutes"),
        F.min("batch_minutes").alias("fastest_minutes"),
        F.max("batch_minutes").alias("slowest_minutes"),
    )


def operator_flavor_stops(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stops per operator and flavor; a stop counts once per flavor of its product.

    Stops are summed per (operator, product) first, so only that small table
    meets the product sheet.
    """
    per_product = (
        facts.where(F.col("stop_count") > 0)
        .groupBy("operator", "product")
        .agg(F.sum("stop_count").alias("stop_count"))
    )
    return (
        per_product.join(pairs, "product", "inner")
        .groupBy("operator", "flavor")
        .agg(F.sum("stop_count").cast("bigint").alias("stop_count"))
        .orderBy(F.col("operator").asc_nulls_first(), F.col("flavor").asc_nulls_first())
    )


def error_stops(stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Stops whose cause is flagged as an operator error ('Yes')."""
    error_ids = factors.where(F.col("operator_error") == "Yes").select("factor_id").distinct()
    return stops.join(error_ids, "factor_id", "left_semi")


def operator_error_breakdown(facts: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Operator-error downtime per operator and cause (known batches only)."""
    staffed = error_stops(stops, factors).join(facts.select("batch_id", "operator"), "batch_id", "inner")
    per_pair = staffed.groupBy("operator", "factor_id").agg(
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.count(F.lit(1)).alias("stop_count"),
    )
    return (
        per_pair.join(factors.select("factor_id", "description"), "factor_id", "inner")
        .select("operator", "factor_id", "description", "downtime_minutes", "stop_count")
        .orderBy(F.col("operator").asc_nulls_first(), "factor_id")
    )


def operator_error_summary(facts: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Per operator with stops: all downtime, operator-error downtime and its share."""
    flags = factors.select("factor_id", (F.col("operator_error") == "Yes").alias("_is_error"))
    per_batch = (
        stops.join(flags, "factor_id", "left")
        .groupBy("batch_id")
        .agg(
            F.sum("downtime_minutes").alias("downtime_minutes"),
            F.sum(F.when(F.col("_is_error"), F.col("downtime_minutes")).otherwise(0.0)).alias("error_minutes"),
            F.count_if(F.coalesce(F.col("_is_error"), F.lit(False))).alias("error_stop_count"),
        )
    )
    per_operator = (
        per_batch.join(facts.select("batch_id", "operator"), "batch_id", "inner")
        .groupBy("operator")
        .agg(
            F.sum("downtime_minutes").alias("downtime_minutes"),
            F.sum("error_minutes").alias("error_minutes"),
            F.sum("error_stop_count").cast("bigint").alias("error_stop_count"),
        )
    )
    return per_operator.select(
        "operator",
        "downtime_minutes",
        "error_minutes",
        "error_stop_count",
        (F.col("error_minutes") / F.when(F.col("downtime_minutes") != 0, F.col("downtime_minutes"))).alias(
            "error_share"
        ),
    ).orderBy(F.col("operator").asc_nulls_first())


def operator_week_trend(facts: DataFrame) -> DataFrame:
    """Per operator and production week: output, downtime and its share, beside the week before.

    The week is the Monday of the production day, and the operator is as
    stored (null is its own group).  ``downtime_share`` is downtime minutes
    over production minutes, null without production.
    ``previous_week_share`` is the same operator's share in the calendar week
    before, null if the operator ran no batch that week, and
    ``share_change`` is the difference.  The window runs over the weekly rows,
    at most one per week for each operator, however many batches an operator
    runs.
    """
    weekly = facts.groupBy("operator", F.date_trunc("week", "production_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("batch_count"),
        _minutes_sum("batch_minutes").alias("production_minutes"),
        F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("downtime_minutes"),
        F.sum("stop_count").cast("bigint").alias("stop_count"),
    )
    share = F.col("downtime_minutes") / F.when(F.col("production_minutes") != 0, F.col("production_minutes"))
    by_week = Window.partitionBy("operator").orderBy(F.col("week_start").asc_nulls_first())
    previous = F.when(F.lag("week_start").over(by_week) == F.date_sub("week_start", 7), F.lag("downtime_share").over(by_week))
    return (
        weekly.withColumn("downtime_share", share)
        .withColumn("previous_week_share", previous)
        .select(
            "operator",
            "week_start",
            "batch_count",
            "production_minutes",
            "downtime_minutes",
            "stop_count",
            "downtime_share",
            "previous_week_share",
            (F.col("downtime_share") - F.col("previous_week_share")).alias("share_change"),
        )
        .orderBy(F.col("operator").asc_nulls_first(), F.col("week_start").asc_nulls_first())
    )


def operator_error_benchmark(facts: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Each operator's own-error minutes beside those normal for their work.

    Normal for a batch is the mean own-error time of all batches with its
    product and shift (a null product is one of its own); ``expected_minutes``
    adds that up over the operator's batches, and ``error_ratio`` compares the
    two.  Batches are reduced to operator, product and shift first, so a hot
    product is small by the time its mean is joined.
    """
    own_error = factors.where("operator_error = 'Yes'").select("factor_id").distinct()
    minutes = stops.join(own_error, "factor_id", "left_semi").groupBy("batch_id").agg(
        F.sum("downtime_minutes").alias("error_minutes")
    )
    work = (
        facts.join(minutes, "batch_id", "left")
        .groupBy("operator", F.struct("product", "shift").alias("kind"))
        .agg(F.count(F.lit(1)).alias("batch_count"), F.coalesce(F.sum("error_minutes"), F.lit(0.0)).alias("error_minutes"))
    )
    normal = work.groupBy("kind").agg((F.sum("error_minutes") / F.sum("batch_count")).alias("normal_minutes"))
    return (
        work.where("operator is not null")
        .join(normal, "kind")
        .groupBy("operator")
        .agg(
            F.sum("batch_count").alias("batch_count"),
            F.sum("error_minutes").alias("error_minutes"),
            F.sum(F.col("batch_count") * F.col("normal_minutes")).alias("expected_minutes"),
        )
        .withColumn("error_ratio", F.when(F.col("expected_minutes") != 0, F.col("error_minutes") / F.col("expected_minutes")))
    )


def operator_overlaps(details: DataFrame) -> DataFrame:
    """Per operator and day: batches, the most run at once, and minutes with one or several running.

    A batch runs from its start up to its end, the next day if that is earlier.
    Batches without operator, day or readable times are left out.  Starts and
    ends are added up per second first, so a window holds no more rows than two
    days have seconds, however many batches one operator logged.
    """
    start, end = clock_seconds("start_time"), clock_seconds("end_time")
    day = ["operator", "production_date"]
    runs = details.select(*day, start.alias("start"), (end + F.when(end < start, 86_400).otherwise(0)).alias("end")).dropna()
    changes = (
        runs.select(*day, F.inline(F.array(
            F.struct(F.col("start").alias("second"), F.lit(1).alias("change"), F.lit(1).alias("started")),
            F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
        )))
        .groupBy(*day, "second")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
    )
    in_order = Window.partitionBy(*day).orderBy("second")
    spans = changes.select(
        *day,
        "started",
        F.sum("change").over(in_order).alias("running"),
        (F.lead("second").over(in_order) - F.col("second")).alias("seconds"),
    )

    def minutes(least: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("running") >= least, F.col("seconds"))), F.lit(0)) / 60.0

    return spans.groupBy(*day).agg(
        F.sum("started").alias("batch_count"),
        F.max("running").alias("peak_batches"),
        minutes(1).cast("double").alias("busy_minutes"),
        minutes(2).cast("double").alias("overlap_minutes"),
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

DISTINCT_OPERATORS_SQL = f"{BASE} SELECT DISTINCT operator FROM prep"

OPERATOR_ACTIVITY_SQL = f"{BASE} SELECT operator, count(*) AS batch_count FROM prep WHERE operator IS NOT NULL GROUP BY 1"

TOP_OPERATOR_BY_TIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT operator, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes, count(*) AS batch_count FROM prep GROUP BY 1",
        "production_minutes",
        "operator",
    )
)

TOP_OPERATOR_BY_DOWNTIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT b.operator, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN prep b USING (batch_id) GROUP BY 1",
        "downtime_minutes",
        "operator",
    )
)

OPERATOR_SUMMARY_SQL = f"""{BASE},
        a AS (SELECT operator, count(*) AS batch_count, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes FROM prep GROUP BY 1),
        d AS (SELECT b.operator, sum(s.downtime_minutes) AS dm, count(*) AS sc FROM prep b JOIN stops s USING (batch_id) GROUP BY 1)
        SELECT a.operator, a.batch_count, a.production_minutes, coalesce(d.dm, 0.0) AS downtime_minutes,
               CAST(coalesce(d.sc, 0) AS BIGINT) AS stop_count, {compact_pct('coalesce(d.dm, 0.0)', 'a.production_minutes')} AS downtime_pct
        FROM a LEFT JOIN d ON d.operator = a.operator"""

OPERATOR_WEEK_TREND_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm, count(*) AS sc FROM stops GROUP BY 1),
        w AS (SELECT b.operator, CAST(date_trunc('week', b.production_date) AS DATE) AS week_start, count(*) AS batch_count,
                     CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes, coalesce(sum(d.dm), 0.0) AS downtime_minutes,
                     CAST(coalesce(sum(d.sc), 0) AS BIGINT) AS stop_count
              FROM prep b LEFT JOIN d USING (batch_id) GROUP BY 1, 2),
        s AS (SELECT *, downtime_minutes / nullif(production_minutes, 0) AS downtime_share FROM w)
        SELECT s.*, p.downtime_share AS previous_week_share, s.downtime_share - p.downtime_share AS share_change
        FROM s LEFT JOIN s p ON p.operator IS NOT DISTINCT FROM s.operator AND p.week_start = s.week_start - 7
        ORDER BY s.operator NULLS FIRST, s.week_start NULLS FIRST"""

OPERATOR_PERFORMANCE_SQL = f"""{BASE}
        SELECT operator, count(*) AS batch_count, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes,
               min(batch_minutes) AS fastest_minutes, max(batch_minutes) AS slowest_minutes FROM prep GROUP BY 1"""

OPERATOR_FLAVOR_STOPS_SQL = f"""{BASE}
        SELECT b.operator, p.flavor, count(*) AS stop_count
        FROM stops s JOIN prep b USING (batch_id) JOIN pairs p ON p.product = b.product GROUP BY 1, 2"""

OPERATOR_ERROR_BREAKDOWN_SQL = f"""{BASE}
        SELECT b.operator, s.factor_id, f.description, sum(s.downtime_minutes) AS downtime_minutes, count(*) AS stop_count
        FROM stops s JOIN prep b USING (batch_id) JOIN factors f ON f.factor_id = s.factor_id
        WHERE f.operator_error = 'Yes' GROUP BY 1, 2, 3"""

OPERATOR_ERROR_SUMMARY_SQL = f"""{BASE}, t AS (
            SELECT b.operator, sum(s.downtime_minutes) AS downtime_minutes,
                   coalesce(sum(CASE WHEN f.operator_error = 'Yes' THEN s.downtime_minutes END), 0.0) AS error_minutes,
                   count(CASE WHEN f.operator_error = 'Yes' THEN 1 END) AS error_stop_count
            FROM stops s JOIN prep b USING (batch_id) LEFT JOIN factors f ON f.factor_id = s.factor_id GROUP BY 1)
        SELECT *, CASE WHEN downtime_minutes <> 0 THEN error_minutes / downtime_minutes END AS error_share FROM t"""

OPERATOR_ERROR_BENCHMARK_SQL = f"""{BASE},
        e AS (SELECT p.operator, p.product, p.shift, coalesce((
                  SELECT sum(s.downtime_minutes) FROM stops s WHERE s.batch_id = p.batch_id
                  AND s.factor_id IN (SELECT factor_id FROM factors WHERE operator_error = 'Yes')), 0) AS minutes
              FROM prep p),
        x AS (SELECT operator, minutes, avg(minutes) OVER (PARTITION BY product, shift) AS expected FROM e)
        SELECT operator, count(*) AS batch_count, sum(minutes) AS error_minutes, sum(expected) AS expected_minutes,
               sum(minutes) / nullif(sum(expected), 0) AS error_ratio
        FROM x WHERE operator IS NOT NULL GROUP BY operator"""

OPERATOR_OVERLAPS_SQL = f"""WITH {CURRENT},
        r AS (SELECT batch_id, operator, production_date, {START_SECONDS} AS s,
                     {END_SECONDS} + CASE WHEN {END_SECONDS} < {START_SECONDS} THEN 86400 ELSE 0 END AS e
              FROM cur WHERE operator IS NOT NULL AND production_date IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL),
        t AS (SELECT operator, production_date, s AS moment FROM r UNION SELECT operator, production_date, e FROM r),
        g AS (SELECT *, lead(moment) OVER (PARTITION BY operator, production_date ORDER BY moment) - moment AS len FROM t),
        c AS (SELECT g.operator, g.production_date, g.moment, any_value(g.len) AS len, count(r.batch_id) AS running
              FROM g LEFT JOIN r ON r.operator = g.operator AND r.production_date = g.production_date AND r.s <= g.moment AND g.moment < r.e
              GROUP BY 1, 2, 3)
        SELECT operator, production_date,
               (SELECT count(*) FROM r WHERE r.operator = c.operator AND r.production_date = c.production_date) AS batch_count,
               max(running) AS peak_batches, coalesce(sum(len) FILTER (running >= 1), 0) / 60.0 AS busy_minutes,
               coalesce(sum(len) FILTER (running >= 2), 0) / 60.0 AS overlap_minutes
        FROM c GROUP BY operator, production_date"""
