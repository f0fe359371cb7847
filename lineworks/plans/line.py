"""Whole-line, daily and shift reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import MINUTES_PER_DAY, batch_minutes, clock_seconds, elapsed_minutes, half_day_of
from lineworks.functions.text import percent_text
from lineworks.operators.current import current_batches
from lineworks.operators.facts import once_per_stop
from lineworks.operators.ranking import sort_desc, top_rows
from lineworks.plans.sql_fragments import (
    BASE,
    BATCH_MINUTES,
    END_SECONDS,
    START_SECONDS,
    compact_pct,
    ranked_top,
    spaced_pct,
)


def _minutes_sum(c) -> F.Column:
    return F.sum(c).cast("bigint")


def batch_count(batches: DataFrame) -> DataFrame:
    """Number of batches produced: distinct batch numbers."""
    return batches.agg(F.count_distinct("batch_id").cast("bigint").alias("batch_count"))


def batch_clock_figures(batches: DataFrame) -> DataFrame:
    """Per current batch: wrapped whole minutes, unwrapped elapsed minutes, half of day."""
    return current_batches(batches).select(
        "batch_id",
        batch_minutes("start_time", "end_time").alias("batch_minutes"),
        elapsed_minutes("start_time", "end_time").alias("elapsed_minutes"),
        half_day_of("start_time").alias("half_day"),
    )


def line_summary(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Line totals; downtime counts every stop, including those of unknown batches.

    The two sides are stacked and reduced in one global aggregation (partial
    sums per task), so no join is needed.
    """
    production = facts.select(F.col("batch_minutes").cast("bigint").alias("m"), F.lit(None).cast("double").alias("d"))
    downtime = stops.select(F.lit(None).cast("bigint").alias("m"), F.col("downtime_minutes").alias("d"))
    totals = production.unionByName(downtime).agg(
        _minutes_sum("m").alias("production_minutes"),
        F.sum("d").alias("downtime_minutes"),
    )
    return totals.select(
        "production_minutes",
        "downtime_minutes",
        percent_text("downtime_minutes", "production_minutes", "spaced").alias("downtime_pct"),
    )


def daily_summary(facts: DataFrame, once: bool = False) -> DataFrame:
    """Per production day: production and downtime minutes and the spaced percentage.

    By default a batch's minutes count once per stop, as the original report's
    batch-to-stop join did; ``once=True`` counts each batch once.
    """
    weight = F.lit(1) if once else once_per_stop()
    daily = facts.groupBy("production_date").agg(
        _minutes_sum(F.col("batch_minutes") * weight).alias("production_minutes"),
        F.sum("downtime_minutes").alias("downtime_minutes"),
    )
    return daily.select(
        "production_date",
        "production_minutes",
        "downtime_minutes",
        percent_text("downtime_minutes", "production_minutes", "spaced").alias("downtime_pct"),
    ).orderBy(F.col("production_date").asc_nulls_first())


def production_by_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy("production_date").agg(_minutes_sum("batch_minutes").alias("production_minutes"))


def top_production_day(facts: DataFrame) -> DataFrame:
    """The day with the most production minutes."""
    return top_rows(production_by_day(facts), "production_minutes", ["production_date"])


def downtime_by_day(facts: DataFrame) -> DataFrame:
    return (
        facts.where(F.col("stop_count") > 0)
        .groupBy("production_date")
        .agg(F.sum("downtime_minutes").alias("downtime_minutes"))
    )


def top_day_by_downtime(facts: DataFrame) -> DataFrame:
    """The day whose batches lost the most minutes to stops."""
    return top_rows(downtime_by_day(facts), "downtime_minutes", ["production_date"])


def batches_by_day(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("production_date").isNotNull()).groupBy("production_date").agg(
        F.count(F.lit(1)).alias("batch_count")
    )


def busiest_day(facts: DataFrame) -> DataFrame:
    """The day with the most batches (the notebook's "most downtime occurrences")."""
    return top_rows(batches_by_day(facts), "batch_count", ["production_date"])


def busiest_day_by_stops(facts: DataFrame) -> DataFrame:
    """The day with the most stops of its batches."""
    per_day = (
        facts.where((F.col("stop_count") > 0) & F.col("production_date").isNotNull())
        .groupBy("production_date")
        .agg(F.sum("stop_count").cast("bigint").alias("stop_count"))
    )
    return top_rows(per_day, "stop_count", ["production_date"])


def most_active_day(facts: DataFrame) -> DataFrame:
    """The day with the most batches, as yyyy-MM-dd text."""
    top = top_rows(batches_by_day(facts), "batch_count", ["production_date"])
    return top.select(F.date_format("production_date", "yyyy-MM-dd").alias("production_day"))


def _scorecard(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batch_count"),
        _minutes_sum("batch_minutes").alias("production_minutes"),
        F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("downtime_minutes"),
        F.sum("stop_count").cast("bigint").alias("stop_count"),
    )


def line_week_summary(details: DataFrame) -> DataFrame:
    """Scorecard per plant, line and production week, with a compact percentage.

    A workbook lies at ``<plant>/<line>/<week>.xlsx``; the current load of a
    batch names its plant and line, so a batch reloaded into another line's
    workbook moves with it.  The week is the Monday of the production day, so
    a batch that arrived late in a later week's workbook still counts in its
    own week.  Paths without those folders, and batches without a day, group
    under null.  Each batch counts once with all of its stops; stops of
    unknown batches are left out.
    """
    parts = F.split("source_file", "/")
    located = details.select(
        F.try_element_at(parts, F.lit(-3)).alias("plant"),
        F.try_element_at(parts, F.lit(-2)).alias("line"),
        F.date_trunc("week", "production_date").cast("date").alias("week_start"),
        "batch_minutes",
        "downtime_minutes",
        "stop_count",
    )
    keys = ["plant", "line", "week_start"]
    weekly = _scorecard(located, keys)
    return weekly.select(
        *keys,
        "batch_count",
        "production_minutes",
        "downtime_minutes",
        "stop_count",
        percent_text(F.col("downtime_minutes"), F.col("production_minutes"), "compact").alias("downtime_pct"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def line_utilisation(details: DataFrame) -> DataFrame:
    """Production and downtime per plant, line and day against the calendar day.

    The whole day's 1440 minutes count as available, planned or not
    (``equipment_effectiveness`` uses planned time).  Per plant, line (from the workbook path
    of each batch's current load) and production day: batches, production,
    downtime and run minutes (production less downtime), stops, and the
    shares of the calendar day spent producing and running.  A batch past
    midnight counts wholly in its production day, so a share can exceed 1.
    Batches without a day cannot be placed and are left out; each batch
    counts once with all of its stops.
    """
    parts = F.split("source_file", "/")
    located = details.where(F.col("production_date").isNotNull()).select(
        F.try_element_at(parts, F.lit(-3)).alias("plant"),
        F.try_element_at(parts, F.lit(-2)).alias("line"),
        "production_date",
        "batch_minutes",
        "downtime_minutes",
        "stop_count",
    )
    keys = ["plant", "line", "production_date"]
    daily = _scorecard(located, keys)
    run = F.coalesce(F.col("production_minutes"), F.lit(0)) - F.col("downtime_minutes")
    return daily.select(
        *keys,
        "batch_count",
        "production_minutes",
        "downtime_minutes",
        "stop_count",
        run.alias("run_minutes"),
        (F.coalesce(F.col("production_minutes"), F.lit(0)) / MINUTES_PER_DAY).alias("production_share"),
        (run / MINUTES_PER_DAY).alias("run_share"),
    ).orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def changeover_links(details: DataFrame) -> DataFrame:
    """One row per changeover: a batch and the batch before it on its line and day.

    Batches of one plant, line (from the workbook path of the current load,
    as in ``line_week_summary``) and production day are ordered by start
    clock, ties by batch number.  Each batch after the first is one
    changeover: its gap is its start minute less the previous batch's end
    minute (start minute plus its whole-minute duration, so a batch running
    past midnight ends after minute 1440).  A negative gap means the two
    batches overlap.  Each row holds the plant, line, day, the previous and
    the current product and the gap; batches without a day or a readable
    clock cannot be placed and are left out.

    The previous batch is found in two steps, so a line-day holding a large
    share of all batches is never one window task: first within each start
    minute, then, for the first batch of a minute, the last batch of the
    day's previous occupied minute, from a per-minute aggregate of at most
    1440 rows per line-day.  Plant and line travel as one struct key, which
    is never null and compares null fields as equal, so the join back uses
    plain equality on the window's own partitioning and only the per-minute
    side is shuffled for it.
    """
    parts = F.split("source_file", "/")
    day = ["line_key", "production_date"]
    placed = (
        details.select(
            F.struct(
                F.try_element_at(parts, F.lit(-3)).alias("plant"),
                F.try_element_at(parts, F.lit(-2)).alias("line"),
            ).alias("line_key"),
            "production_date",
            "batch_id",
            "product",
            clock_seconds("start_time").alias("start_second"),
            "batch_minutes",
        )
        .where(
            F.col("production_date").isNotNull()
            & F.col("start_second").isNotNull()
            & F.col("batch_minutes").isNotNull()
        )
        .withColumn("start_minute", F.floor(F.col("start_second") / 60).cast("int"))
        .withColumn(
            "previous",
            F.struct((F.col("start_minute") + F.col("batch_minutes")).alias("end_minute"), "product"),
        )
    )
    in_minute = Window.partitionBy(*day, "start_minute").orderBy("start_second", "batch_id")
    ordered = placed.withColumn("before_in_minute", F.lag("previous").over(in_minute))
    # last batch of each occupied minute, reduced map-side before its shuffle,
    # then shifted on by one occupied minute
    last_of_minute = placed.groupBy(*day, "start_minute").agg(
        F.max_by("previous", F.struct("start_second", "batch_id")).alias("last")
    )
    by_minute = Window.partitionBy(*day).orderBy("start_minute")
    minute_before = last_of_minute.select(
        *day, "start_minute", F.lag("last").over(by_minute).alias("before_minute")
    )
    linked = ordered.join(minute_before, day + ["start_minute"])
    before = F.coalesce(F.col("before_in_minute"), F.col("before_minute"))
    return linked.where(before.isNotNull()).select(
        F.col("line_key.plant").alias("plant"),
        F.col("line_key.line").alias("line"),
        "production_date",
        before["product"].alias("from_product"),
        F.col("product").alias("to_product"),
        (F.col("start_minute") - before["end_minute"]).alias("gap_minutes"),
    )


def _gap_figures() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("changeovers"),
        F.sum(F.greatest("gap_minutes", F.lit(0))).cast("bigint").alias("idle_minutes"),
        F.max("gap_minutes").alias("longest_gap_minutes"),
        F.count(F.when(F.col("gap_minutes") < 0, 1)).alias("overlaps"),
    ]


def changeover_gaps(details: DataFrame) -> DataFrame:
    """Idle minutes between consecutive batches of a line on a production day.

    Per plant, line and day, split by whether the product changed: the
    number of changeovers, the idle minutes (positive gaps), the longest gap
    and the number of overlapping batches.  See ``changeover_links``.
    """
    keys = ["plant", "line", "production_date", "product_changed"]
    return (
        changeover_links(details)
        .withColumn("product_changed", ~F.col("to_product").eqNullSafe(F.col("from_product")))
        .groupBy(*keys)
        .agg(*_gap_figures())
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )


def changeover_matrix(details: DataFrame) -> DataFrame:
    """Changeovers per pair of consecutive products, over all lines and days.

    Per from-product and to-product (a null product is its own value): the
    number of changeovers, the idle minutes, the longest gap, the overlaps and
    the mean gap, to see which product sequences cost the most time.  The
    pairs are reduced map-side before their one shuffle, so a pair followed
    a great many times is still one small row per task.
    """
    keys = ["from_product", "to_product"]
    return (
        changeover_links(details)
        .groupBy(*keys)
        .agg(*_gap_figures(), F.avg("gap_minutes").alias("mean_gap_minutes"))
        .orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    )


def shift_summary(facts: DataFrame) -> DataFrame:
    """Per shift: batches, production minutes, downtime minutes and stops."""
    return _scorecard(facts, ["shift"]).orderBy("shift")


def daily_shift_summary(facts: DataFrame) -> DataFrame:
    """Per production day and shift: batches, production, downtime and stops."""
    return _scorecard(facts, ["production_date", "shift"]).orderBy(
        F.col("production_date").asc_nulls_first(), "shift"
    )


def top_shift_by_downtime(facts: DataFrame) -> DataFrame:
    """The shift whose batches lost the most minutes to stops."""
    per_shift = (
        facts.where(F.col("stop_count") > 0)
        .groupBy("shift")
        .agg(F.sum("downtime_minutes").alias("downtime_minutes"))
    )
    return top_rows(per_shift, "downtime_minutes", ["shift"])


def top_batch_by_downtime(facts: DataFrame) -> DataFrame:
    """The batch with the most downtime minutes, with its product."""
    with_stops = facts.where(F.col("stop_count") > 0).select("batch_id", "product", "downtime_minutes")
    return top_rows(with_stops, "downtime_minutes", ["batch_id"])


def daily_factor_downtime(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Downtime minutes and stops per production day and cause (known batches only)."""
    dated = stops.join(facts.select("batch_id", "production_date"), "batch_id", "inner")
    return (
        dated.groupBy("production_date", "factor_id")
        .agg(
            F.sum("downtime_minutes").alias("downtime_minutes"),
            F.count(F.lit(1)).alias("stop_count"),
        )
        .orderBy(F.col("production_date").asc_nulls_first(), "factor_id")
    )


def downtime_by_day_sorted(facts: DataFrame) -> DataFrame:
    return sort_desc(downtime_by_day(facts), "downtime_minutes", ["production_date"])


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

BATCH_CLOCK_FIGURES_SQL = f"""{BASE}
        SELECT batch_id, {BATCH_MINUTES} AS batch_minutes, ({END_SECONDS} - {START_SECONDS}) / 60.0 AS elapsed_minutes,
               CASE WHEN {START_SECONDS} // 3600 < 12 THEN 'Morning' WHEN {START_SECONDS} IS NOT NULL THEN 'Evening' END AS half_day
        FROM cur"""

BATCH_COUNT_SQL = "SELECT CAST(count(DISTINCT batch_id) AS BIGINT) AS batch_count FROM batches"

LINE_SUMMARY_SQL = f"""{BASE}, t AS (
            SELECT (SELECT CAST(sum(batch_minutes) AS BIGINT) FROM prep) AS production_minutes,
                   (SELECT sum(downtime_minutes) FROM stops) AS downtime_minutes)
        SELECT production_minutes, downtime_minutes,
               {spaced_pct('downtime_minutes', 'production_minutes')} AS downtime_pct FROM t"""

DAILY_SUMMARY_SQL = f"""{BASE}, t AS (
            SELECT b.production_date, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes,
                   sum(s.downtime_minutes) AS downtime_minutes
            FROM prep b LEFT JOIN stops s ON s.batch_id = b.batch_id GROUP BY b.production_date)
        SELECT *, {spaced_pct('downtime_minutes', 'production_minutes')} AS downtime_pct FROM t"""

DAILY_SUMMARY_ONCE_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm FROM stops GROUP BY 1),
        t AS (SELECT b.production_date, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes,
                     sum(d.dm) AS downtime_minutes
              FROM prep b LEFT JOIN d ON d.batch_id = b.batch_id GROUP BY b.production_date)
        SELECT *, {spaced_pct('downtime_minutes', 'production_minutes')} AS downtime_pct FROM t"""

TOP_PRODUCTION_DAY_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT production_date, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes FROM prep GROUP BY 1",
        "production_minutes",
        "production_date",
    )
)

TOP_DAY_BY_DOWNTIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT b.production_date, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN prep b USING (batch_id) GROUP BY 1",
        "downtime_minutes",
        "production_date",
    )
)

BUSIEST_DAY_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT production_date, count(*) AS batch_count FROM prep WHERE production_date IS NOT NULL GROUP BY 1",
        "batch_count",
        "production_date",
    )
)

BUSIEST_DAY_BY_STOPS_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT b.production_date, count(*) AS stop_count FROM stops s JOIN prep b USING (batch_id) "
        "WHERE b.production_date IS NOT NULL GROUP BY 1",
        "stop_count",
        "production_date",
    )
)

MOST_ACTIVE_DAY_SQL = (
    f"""{BASE}, t AS ("""
    + ranked_top(
        "SELECT production_date, count(*) AS n FROM prep WHERE production_date IS NOT NULL GROUP BY 1",
        "n",
        "production_date",
    )
    + ") SELECT strftime(production_date, '%Y-%m-%d') AS production_day FROM t"
)

SHIFT_SUMMARY_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm, count(*) AS sc FROM stops GROUP BY 1)
        SELECT shift, count(*) AS batch_count, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes,
               coalesce(sum(dm), 0.0) AS downtime_minutes, CAST(coalesce(sum(sc), 0) AS BIGINT) AS stop_count
        FROM prep b LEFT JOIN d USING (batch_id) GROUP BY shift"""

LINE_WEEK_SUMMARY_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm, count(*) AS sc FROM stops GROUP BY 1),
        lw AS (SELECT batch_id, list_extract(string_split(source_file, '/'), -3) AS plant,
                      list_extract(string_split(source_file, '/'), -2) AS "line",
                      CAST(date_trunc('week', production_date) AS DATE) AS week_start,
                      {BATCH_MINUTES} AS batch_minutes FROM cur),
        w AS (SELECT plant, "line", week_start, count(*) AS batch_count, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes,
                     coalesce(sum(dm), 0.0) AS downtime_minutes, CAST(coalesce(sum(sc), 0) AS BIGINT) AS stop_count
              FROM lw LEFT JOIN d USING (batch_id) GROUP BY 1, 2, 3)
        SELECT plant, "line", week_start, batch_count, production_minutes, downtime_minutes, stop_count,
               {compact_pct('downtime_minutes', 'production_minutes')} AS downtime_pct
        FROM w ORDER BY plant NULLS FIRST, "line" NULLS FIRST, week_start NULLS FIRST"""

DAILY_SHIFT_SUMMARY_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm, count(*) AS sc FROM stops GROUP BY 1)
        SELECT production_date, shift, count(*) AS batch_count, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes,
               coalesce(sum(dm), 0.0) AS downtime_minutes, CAST(coalesce(sum(sc), 0) AS BIGINT) AS stop_count
        FROM prep b LEFT JOIN d USING (batch_id) GROUP BY production_date, shift"""

TOP_SHIFT_BY_DOWNTIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT b.shift, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN prep b USING (batch_id) GROUP BY 1",
        "downtime_minutes",
        "shift",
    )
)

TOP_BATCH_BY_DOWNTIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT b.batch_id, b.product, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN prep b USING (batch_id) GROUP BY 1, 2",
        "downtime_minutes",
        "batch_id",
    )
)

DAILY_FACTOR_DOWNTIME_SQL = f"""{BASE}
        SELECT b.production_date, s.factor_id, sum(s.downtime_minutes) AS downtime_minutes, count(*) AS stop_count
        FROM stops s JOIN prep b USING (batch_id) GROUP BY 1, 2"""

CHANGEOVER_GAPS_SQL = f"""{BASE},
        placed AS (SELECT list_extract(string_split(source_file, '/'), -3) AS plant,
                          list_extract(string_split(source_file, '/'), -2) AS "line",
                          production_date, batch_id, product, {START_SECONDS} AS start_second,
                          {BATCH_MINUTES} AS batch_minutes FROM cur),
        seq AS (SELECT *, start_second // 60 AS start_minute,
                       lag(product) OVER w AS prev_product,
                       lag(start_second // 60 + batch_minutes) OVER w AS prev_end
                FROM placed WHERE production_date IS NOT NULL AND start_second IS NOT NULL
                                  AND batch_minutes IS NOT NULL
                WINDOW w AS (PARTITION BY plant, "line", production_date ORDER BY start_second, batch_id))
        SELECT plant, "line", production_date, product IS DISTINCT FROM prev_product AS product_changed,
               count(*) AS changeovers, CAST(sum(greatest(start_minute - prev_end, 0)) AS BIGINT) AS idle_minutes,
               CAST(max(start_minute - prev_end) AS INTEGER) AS longest_gap_minutes,
               count(*) FILTER (WHERE start_minute - prev_end < 0) AS overlaps
        FROM seq WHERE prev_end IS NOT NULL GROUP BY ALL"""

LINE_UTILISATION_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm, count(*) AS sc FROM stops GROUP BY 1),
        lu AS (SELECT batch_id, list_extract(string_split(source_file, '/'), -3) AS plant,
                      list_extract(string_split(source_file, '/'), -2) AS "line", production_date,
                      {BATCH_MINUTES} AS batch_minutes FROM cur WHERE production_date IS NOT NULL),
        u AS (SELECT plant, "line", production_date, count(*) AS batch_count,
                     CAST(sum(batch_minutes) AS BIGINT) AS production_minutes,
                     coalesce(sum(dm), 0.0) AS downtime_minutes, CAST(coalesce(sum(sc), 0) AS BIGINT) AS stop_count
              FROM lu LEFT JOIN d USING (batch_id) GROUP BY 1, 2, 3)
        SELECT plant, "line", production_date, batch_count, production_minutes, downtime_minutes, stop_count,
               coalesce(production_minutes, 0) - downtime_minutes AS run_minutes,
               coalesce(production_minutes, 0) / 1440 AS production_share,
               (coalesce(production_minutes, 0) - downtime_minutes) / 1440 AS run_share
        FROM u"""

CHANGEOVER_MATRIX_SQL = f"""{BASE},
        placed AS (SELECT list_extract(string_split(source_file, '/'), -3) AS plant,
                          list_extract(string_split(source_file, '/'), -2) AS "line",
                          production_date, batch_id, product, {START_SECONDS} AS start_second,
                          {BATCH_MINUTES} AS batch_minutes FROM cur),
        seq AS (SELECT *, start_second // 60 AS start_minute,
                       lag(product) OVER w AS prev_product,
                       lag(start_second // 60 + batch_minutes) OVER w AS prev_end
                FROM placed WHERE production_date IS NOT NULL AND start_second IS NOT NULL
                                  AND batch_minutes IS NOT NULL
                WINDOW w AS (PARTITION BY plant, "line", production_date ORDER BY start_second, batch_id))
        SELECT prev_product AS from_product, product AS to_product,
               count(*) AS changeovers, CAST(sum(greatest(start_minute - prev_end, 0)) AS BIGINT) AS idle_minutes,
               CAST(max(start_minute - prev_end) AS INTEGER) AS longest_gap_minutes,
               count(*) FILTER (WHERE start_minute - prev_end < 0) AS overlaps,
               avg(start_minute - prev_end) AS mean_gap_minutes
        FROM seq WHERE prev_end IS NOT NULL GROUP BY ALL"""
