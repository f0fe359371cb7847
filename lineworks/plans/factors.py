"""Reports on downtime causes.

Stops are first reduced to one row per cause (at most one row per factor
column), and only then joined to the cause sheet, so the join is between two
tiny tables whatever the volume of stops.  The weekly trend first dates each
stop by its batch (a join of stops to batch facts on batch_id, where no key
holds more than one batch's stops), then reduces to one row per cause and
week.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.text import relabel_codes
from lineworks.operators.ranking import sort_desc, top_rows
from lineworks.plans.sql_fragments import BASE, ranked_top

# Labels for the chart of the five largest causes, as the line team names them.
DEFAULT_FACTOR_LABELS = {2: "Changeover", 6: "Capper"}


def per_factor(stops: DataFrame) -> DataFrame:
    """Per factor_id with stops: total and longest minutes and number of stops."""
    return stops.groupBy("factor_id").agg(
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.max("downtime_minutes").alias("max_downtime_minutes"),
        F.count(F.lit(1)).alias("stop_count"),
    )


def factor_summary(stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Per cause with stops and a cause row: minutes, stops and operator-error flag."""
    return sort_desc(
        per_factor(stops)
        .join(factors, "factor_id", "inner")
        .select("factor_id", "description", "downtime_minutes", "stop_count", "operator_error"),
        "downtime_minutes",
        ["factor_id"],
    )


def top_factor(stops: DataFrame, factors: DataFrame) -> DataFrame:
    """The cause with the most minutes, chosen before it is looked up.

    An unknown top cause gives no row; the runner-up is never used instead.
    """
    top = top_rows(per_factor(stops).select("factor_id", "downtime_minutes"), "downtime_minutes", ["factor_id"])
    return top.join(factors, "factor_id", "inner").select(
        "factor_id", "description", "downtime_minutes", "operator_error"
    )


def longest_stop_factors(stops: DataFrame, factors: DataFrame, k: int = 2) -> DataFrame:
    """The k known causes with the longest single stop."""
    known = per_factor(stops).join(factors, "factor_id", "inner")
    return top_rows(known, "max_downtime_minutes", ["factor_id"], k).select(
        "factor_id", "description", "max_downtime_minutes"
    )


def top_factors_labelled(
    stops: DataFrame, labels: Mapping[int, str] = DEFAULT_FACTOR_LABELS, k: int = 5
) -> DataFrame:
    """The k causes with the most minutes, named by a caller's label map."""
    top = top_rows(per_factor(stops), "downtime_minutes", ["factor_id"], k)
    return top.select(
        "factor_id",
        relabel_codes("factor_id", labels).alias("label"),
        "downtime_minutes",
    )


def _by_description(stops: DataFrame, factors: DataFrame) -> DataFrame:
    described = per_factor(stops).join(factors.select("factor_id", "description"), "factor_id", "inner")
    return described.groupBy("description").agg(
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.sum("stop_count").cast("bigint").alias("stop_count"),
    )


def factor_frequency(stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Stops per cause description, most frequent first; equal descriptions merge."""
    return sort_desc(_by_description(stops, factors).select("description", "stop_count"), "stop_count", ["description"])


def downtime_by_description(stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Downtime minutes per cause description, largest first."""
    return sort_desc(
        _by_description(stops, factors).select("description", "downtime_minutes"),
        "downtime_minutes",
        ["description"],
    )


def forecast_top_cause(stops: DataFrame, factors: DataFrame) -> DataFrame:
    """The description with the most downtime so far: the likeliest next cause."""
    by_description = _by_description(stops, factors).where(F.col("description").isNotNull())
    return top_rows(by_description, "downtime_minutes", ["description"]).select("description")


def factor_pareto(stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Causes ranked by minutes with their share and cumulative share of all downtime.

    The window runs over one row per cause column (a dozen rows), so a single
    unpartitioned window is bounded by the sheet layout, not by the data.
    """
    ranked_order = Window.orderBy(F.col("downtime_minutes").desc_nulls_last(), F.col("factor_id").asc())
    running = ranked_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    causes = per_factor(stops).join(factors.select("factor_id", "description"), "factor_id", "left")
    total = F.sum("downtime_minutes").over(everything)
    shared = causes.select(
        "factor_id",
        "description",
        "downtime_minutes",
        F.row_number().over(ranked_order).cast("int").alias("factor_rank"),
        (F.col("downtime_minutes") / F.when(total != 0, total)).alias("share"),
    )
    return shared.withColumn("cumulative_share", F.sum("share").over(running)).orderBy("factor_rank")


def factor_week_trend(facts: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Minutes and stops per cause and production week, beside the week before.

    Stops of known batches are dated by their batch's production day, and the
    week is the Monday of that day.  ``previous_week_minutes`` is the cause's
    minutes in the calendar week before: 0 when the line produced that week
    without this cause stopping it, null when nothing was produced that week
    (or the week is unknown).  ``change_minutes`` is this week less that one.
    The week before is read with a window over the already reduced weekly
    table, and only counts when it is exactly seven days earlier, so a gap in
    the calendar is never skipped over.
    """
    week = F.date_trunc("week", "production_date").cast("date")
    dated = stops.join(facts.select("batch_id", week.alias("week_start")), "batch_id", "inner")
    weekly = dated.groupBy("factor_id", "week_start").agg(
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.count(F.lit(1)).alias("stop_count"),
    )
    produced = (
        facts.select(week.alias("_w"))
        .where(F.col("_w").isNotNull())
        .distinct()
        .select(F.date_add("_w", 7).alias("week_start"), F.lit(True).alias("_produced_before"))
    )
    # one row per cause and week: each window partition holds one cause's weeks
    by_week = Window.partitionBy("factor_id").orderBy(F.col("week_start").asc_nulls_first())
    same_cause_last_week = F.when(
        F.lag("week_start").over(by_week) == F.date_sub("week_start", 7), F.lag("downtime_minutes").over(by_week)
    )
    previous = F.when(F.col("_produced_before"), F.coalesce(F.col("_prev"), F.lit(0.0)))
    return (
        weekly.withColumn("_prev", same_cause_last_week)
        .join(produced, "week_start", "left")
        .join(factors.select("factor_id", "description"), "factor_id", "left")
        .select(
            "factor_id",
            "description",
            "week_start",
            "downtime_minutes",
            "stop_count",
            previous.alias("previous_week_minutes"),
            (F.col("downtime_minutes") - previous).alias("change_minutes"),
        )
        .orderBy("factor_id", F.col("week_start").asc_nulls_first())
    )


def cause_pairs(facts: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """Pairs of causes that strike the same batch, with their lift over chance.

    A cause strikes a batch that has a stop of it, zero minutes included.  Per
    pair: the batches that both strike, their minutes of both causes, and
    ``lift``, that number against the one expected if the causes were
    independent over all current batches.  Stops of unknown batches are left out.

    Stops are first reduced to one row per batch and cause, so a batch's pairs
    come from a list as short as the list of causes.
    """
    struck = (
        stops.join(facts.where("stop_count > 0").select("batch_id"), "batch_id", "left_semi")
        .groupBy("batch_id", "factor_id")
        .agg(F.sum("downtime_minutes").alias("minutes"))
    )
    together = struck.groupBy("batch_id").agg(F.collect_list(F.struct("factor_id", "minutes")).alias("causes"))
    pairs = (
        together.select("causes", F.explode("causes").alias("a"))
        .select("a", F.explode(F.filter("causes", lambda b: b["factor_id"] > F.col("a.factor_id"))).alias("b"))
        .groupBy(F.col("a.factor_id").alias("factor_a"), F.col("b.factor_id").alias("factor_b"))
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.sum(F.col("a.minutes") + F.col("b.minutes")).alias("downtime_minutes"),
        )
    )
    single = struck.groupBy("factor_id").agg(F.count(F.lit(1)).alias("struck"))
    causes = single.join(factors.select("factor_id", "description").distinct(), "factor_id", "left")
    for side in ("a", "b"):
        pairs = pairs.join(causes.toDF(f"factor_{side}", f"struck_{side}", f"description_{side}"), f"factor_{side}")
    total = facts.agg(F.count(F.lit(1)).alias("batches"))  # one row
    lift = F.col("batch_count") * F.col("batches") / (F.col("struck_a").cast("double") * F.col("struck_b"))
    return pairs.join(total).select(
        "factor_a", "factor_b", "description_a", "description_b", "batch_count", "downtime_minutes", lift.alias("lift")
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

FACTOR_WEEK_TREND_SQL = f"""{BASE},
        wk AS (SELECT s.factor_id, CAST(date_trunc('week', b.production_date) AS DATE) AS week_start,
                      sum(s.downtime_minutes) AS dm, count(*) AS sc
               FROM stops s JOIN prep b USING (batch_id) GROUP BY 1, 2),
        produced AS (SELECT DISTINCT CAST(date_trunc('week', production_date) AS DATE) AS week_start
                     FROM prep WHERE production_date IS NOT NULL),
        t AS (SELECT w.factor_id, f.description, w.week_start, w.dm AS downtime_minutes, w.sc AS stop_count,
                     CASE WHEN pr.week_start IS NOT NULL THEN coalesce(p.dm, 0.0) END AS previous_week_minutes
              FROM wk w
              LEFT JOIN wk p ON p.factor_id = w.factor_id AND p.week_start = w.week_start - 7
              LEFT JOIN produced pr ON pr.week_start = w.week_start - 7
              LEFT JOIN factors f ON f.factor_id = w.factor_id)
        SELECT *, downtime_minutes - previous_week_minutes AS change_minutes FROM t
        ORDER BY factor_id, week_start NULLS FIRST"""

FACTOR_SUMMARY_SQL = f"""{BASE}
        SELECT s.factor_id, f.description, sum(s.downtime_minutes) AS downtime_minutes, count(*) AS stop_count, f.operator_error
        FROM stops s JOIN factors f ON f.factor_id = s.factor_id GROUP BY s.factor_id, f.description, f.operator_error"""

TOP_FACTOR_SQL = (
    f"""{BASE}, t AS ("""
    + ranked_top("SELECT factor_id, sum(downtime_minutes) AS downtime_minutes FROM stops GROUP BY 1", "downtime_minutes", "factor_id")
    + ") SELECT t.factor_id, f.description, t.downtime_minutes, f.operator_error FROM t JOIN factors f USING (factor_id)"
)

LONGEST_STOP_FACTORS_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT s.factor_id, f.description, max(s.downtime_minutes) AS max_downtime_minutes "
        "FROM stops s JOIN factors f USING (factor_id) GROUP BY 1, 2",
        "max_downtime_minutes",
        "factor_id",
        2,
    )
)

TOP_FACTORS_LABELLED_SQL = (
    f"""{BASE}, t AS ("""
    + ranked_top("SELECT factor_id, sum(downtime_minutes) AS downtime_minutes FROM stops GROUP BY 1", "downtime_minutes", "factor_id", 5)
    + """) SELECT factor_id, CASE factor_id WHEN 2 THEN 'Changeover' WHEN 6 THEN 'Capper'
               ELSE CAST(factor_id AS VARCHAR) END AS label, downtime_minutes FROM t"""
)

FACTOR_FREQUENCY_SQL = f"""{BASE}
        SELECT f.description, count(*) AS stop_count FROM stops s JOIN factors f USING (factor_id) GROUP BY 1"""

DOWNTIME_BY_DESCRIPTION_SQL = f"""{BASE}
        SELECT f.description, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN factors f USING (factor_id) GROUP BY 1"""

FORECAST_TOP_CAUSE_SQL = (
    f"""{BASE}, t AS ("""
    + ranked_top(
        "SELECT f.description, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN factors f USING (factor_id) GROUP BY 1",
        "downtime_minutes",
        "description",
    )
    + ") SELECT description FROM t"
)

FACTOR_PARETO_SQL = f"""{BASE}, t AS (
            SELECT s.factor_id, any_value(f.description) AS description, sum(s.downtime_minutes) AS downtime_minutes
            FROM stops s LEFT JOIN factors f USING (factor_id) GROUP BY s.factor_id),
        r AS (SELECT *, CAST(row_number() OVER (ORDER BY downtime_minutes DESC, factor_id) AS INTEGER) AS factor_rank,
                     sum(downtime_minutes) OVER () AS total FROM t)
        SELECT factor_id, description, downtime_minutes, factor_rank,
               CASE WHEN total <> 0 THEN downtime_minutes / total END AS share,
               CASE WHEN total <> 0 THEN sum(downtime_minutes) OVER (ORDER BY factor_rank) / total END AS cumulative_share
        FROM r"""

CAUSE_PAIRS_SQL = f"""{BASE},
        hit AS (SELECT batch_id, factor_id, sum(downtime_minutes) AS m FROM stops
                WHERE batch_id IN (SELECT batch_id FROM cur) GROUP BY 1, 2),
        n AS (SELECT factor_id, count(*) AS n FROM hit GROUP BY 1)
        SELECT a.factor_id AS factor_a, b.factor_id AS factor_b,
               (SELECT any_value(description) FROM factors f WHERE f.factor_id = a.factor_id) AS description_a,
               (SELECT any_value(description) FROM factors f WHERE f.factor_id = b.factor_id) AS description_b,
               count(*) AS batch_count, sum(a.m + b.m) AS downtime_minutes,
               count(*) * (SELECT count(*) FROM cur)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
        FROM hit a JOIN hit b ON a.batch_id = b.batch_id AND a.factor_id < b.factor_id
             JOIN n na ON na.factor_id = a.factor_id JOIN n nb ON nb.factor_id = b.factor_id
        GROUP BY a.factor_id, b.factor_id"""
