"""Next-day forecasts from daily and per-batch averages.

Every forecast reduces to one row per day or per batch first (partial
aggregates run map-side), then averages those in one global aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of, once_per_stop
from lineworks.operators.ranking import top_rows
from lineworks.plans.sql_fragments import BASE, ranked_top


def _daily(facts: DataFrame) -> DataFrame:
    """Per non-null production day: batches, stops and downtime (0 if none)."""
    return (
        facts.where(F.col("production_date").isNotNull())
        .groupBy("production_date")
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.sum("stop_count").alias("stop_count"),
            F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("downtime_minutes"),
        )
    )


def forecast_batches(facts: DataFrame) -> DataFrame:
    """Mean batches per observed production day, and that mean rounded half to even."""
    mean = _daily(facts).agg(F.avg("batch_count").alias("mean_daily_batches"))
    return mean.select(
        "mean_daily_batches",
        F.bround("mean_daily_batches", 0).cast("bigint").alias("predicted_batches"),
    )


def _per_batch_stops(stops: DataFrame) -> DataFrame:
    return stops.groupBy("batch_id").agg(
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.count(F.lit(1)).alias("stop_count"),
    )


def forecast_downtime(stops: DataFrame) -> DataFrame:
    """Mean total stop minutes per batch number that had stops (the notebook's figure)."""
    return _per_batch_stops(stops).agg(F.avg("downtime_minutes").alias("predicted_downtime_minutes"))


def forecast_stops(stops: DataFrame) -> DataFrame:
    """Mean stops per batch number that had stops, rounded half to even."""
    return _per_batch_stops(stops).agg(F.bround(F.avg("stop_count"), 0).cast("bigint").alias("predicted_stops"))


def forecast_downtime_daily(facts: DataFrame) -> DataFrame:
    """Mean daily downtime minutes over production days; a day without stops is 0."""
    return _daily(facts).agg(F.avg("downtime_minutes").alias("predicted_downtime_minutes"))


def forecast_stops_daily(facts: DataFrame) -> DataFrame:
    """Mean daily number of stops over production days, rounded half to even."""
    return _daily(facts).agg(F.bround(F.avg("stop_count"), 0).cast("bigint").alias("predicted_stops"))


def forecast_batches_adjusted(facts: DataFrame, once: bool = False) -> DataFrame:
    """Next-day batches: the daily average scaled by the uptime share t / (t + d).

    ``t`` counts each batch's minutes once per stop as the original script did,
    or once with ``once=True``; ``d`` is the downtime of known batches.  The two
    averages truncate (integer division); the prediction rounds half away from
    zero and is null without downtime.
    """
    weight = F.lit(1) if once else once_per_stop()
    per_day = facts.groupBy("production_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("batch_minutes").cast("bigint") * weight).alias("t"),
        F.sum("downtime_minutes").alias("d"),
    )
    totals = per_day.agg(
        F.sum("n").alias("n"),
        F.count("production_date").alias("days"),
        F.sum("t").alias("t"),
        F.sum("d").alias("d"),
    )
    n, days, t, d = (F.col(c) for c in ("n", "days", "t", "d"))
    daily_avg = F.when(days > 0, F.floor(n / days))
    uptime = t / F.when(t + d != 0, t + d)
    return totals.select(
        daily_avg.cast("bigint").alias("avg_daily_batches"),
        F.when(n > 0, F.floor(t / n)).cast("bigint").alias("avg_batch_minutes"),
        F.round(uptime * daily_avg, 0).cast("bigint").alias("predicted_batches"),
    )


def next_day_forecast(facts: DataFrame, stops: DataFrame, factors: DataFrame) -> DataFrame:
    """The four next-day forecasts in one row.

    Each part is a one-row aggregate; they are stacked and folded with ``max``
    over four rows instead of being joined.
    """
    from lineworks.plans.factors import forecast_top_cause

    schema = "predicted_batches bigint, predicted_downtime_minutes double, predicted_stops bigint, top_cause string"
    blank = {c.split()[0]: F.lit(None).cast(c.split()[1]) for c in schema.split(", ")}

    def part(df: DataFrame, **cols) -> DataFrame:
        return df.select(*[cols.get(name, blank[name]).alias(name) for name in blank])

    per_batch = _per_batch_stops(stops)
    parts = [
        part(forecast_batches(facts), predicted_batches=F.col("predicted_batches")),
        part(per_batch.agg(F.avg("downtime_minutes").alias("v")), predicted_downtime_minutes=F.col("v")),
        part(per_batch.agg(F.bround(F.avg("stop_count"), 0).cast("bigint").alias("v")), predicted_stops=F.col("v")),
        part(forecast_top_cause(stops, factors), top_cause=F.col("description")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(name).alias(name) for name in blank])


def downtime_smoothed_forecast(facts: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily downtime over production days in date order.

    s(first) = x(first); s(day) = alpha * x(day) + (1 - alpha) * s(previous).
    Unrolled, s(day_i) = sum over j <= i of w(i, j) * x(j) with
    w = alpha * (1 - alpha)^(i - j) for j > 0 and (1 - alpha)^i for j = 0, which
    is a running sum over a date-ordered window of x(j) * (1 - alpha)^(-j),
    scaled by (1 - alpha)^i.  Days are one row per date, so the single ordered
    window is bounded by the calendar, not by the batches.  To stay finite over
    long histories the running sum is computed in log-free chunks of 200 days.
    """
    daily = _daily(facts).select("production_date", "downtime_minutes")
    by_date = Window.orderBy("production_date")
    idx = daily.withColumn("_i", F.row_number().over(by_date) - 1)
    return _smooth(idx, alpha).orderBy("production_date")


def _smooth(idx: DataFrame, alpha: float) -> DataFrame:
    # Chunked closed form: within a chunk of C days the recursion is a weighted
    # running sum; across chunks the carried smoothed value decays geometrically.
    chunk = 200
    beta = 1.0 - alpha
    x, i = F.col("downtime_minutes"), F.col("_i")
    c = F.floor(i / chunk)
    k = i - c * chunk  # position inside the chunk
    in_chunk = Window.partitionBy(c).orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_weight = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    local = idx.withColumn("_c", c).withColumn("_k", k).withColumn(
        "_local",
        F.sum(first_weight * x * F.pow(F.lit(beta), -F.col("_k"))).over(in_chunk) * F.pow(F.lit(beta), F.col("_k")),
    )
    # value at each chunk's last day, then carry across chunks in order
    ends = local.groupBy("_c").agg(F.max_by("_local", "_k").alias("_end"), F.max("_k").alias("_len"))
    carry_order = Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    # carried(c) = sum over earlier chunks e of end(e) * beta^(days between end(e) and start of c) ...
    # folded iteratively over the (few) chunks with an aggregate over an ordered array.
    folded = ends.withColumn(
        "_prev",
        F.aggregate(
            F.collect_list(F.struct("_end", "_len")).over(carry_order),
            F.lit(0.0),
            lambda acc, e: acc * F.pow(F.lit(beta), e["_len"] + 1) + e["_end"],
        ),
    )
    return local.join(folded.select("_c", "_prev"), "_c", "left").select(
        "production_date",
        "downtime_minutes",
        (F.col("_local") + F.coalesce(F.col("_prev"), F.lit(0.0)) * F.pow(F.lit(beta), F.col("_k") + 1)).alias(
            "smoothed_minutes"
        ),
    )


def past_forecasts(details: DataFrame) -> DataFrame:
    """Per line, measure and production day: the actual figure and what was forecast for it.

    Measures are 'batches', 'stops' and 'downtime_minutes'.  ``forecast`` is the
    mean of the line's earlier days and ``naive_forecast`` the figure of the day
    before; a line's first day has neither.  Windows hold one row per day.
    """
    daily = (
        details.where("production_date is not null")
        .groupBy(line_of().alias("line"), "production_date")
        .agg(
            F.count(F.lit(1)).cast("double").alias("batches"),
            F.sum("stop_count").cast("double").alias("stops"),
            F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("downtime_minutes"),
        )
        .unpivot(["line", "production_date"], ["batches", "stops", "downtime_minutes"], "measure", "actual")
    )
    by_day = Window.partitionBy("line", "measure").orderBy("production_date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumn("forecast", F.avg("actual").over(earlier)).withColumn("naive_forecast", F.lag("actual").over(by_day))


def forecast_errors(days: DataFrame) -> DataFrame:
    """Mean absolute error of both forecasts per line and measure (see ``past_forecasts``)."""
    return days.where("forecast is not null").groupBy("line", "measure").agg(
        F.count(F.lit(1)).alias("forecast_days"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("naive_forecast") - F.col("actual"))).alias("naive_absolute_error"),
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

FORECAST_BATCHES_SQL = f"""{BASE}, d AS (SELECT production_date, count(DISTINCT batch_id) AS n FROM prep
                                     WHERE production_date IS NOT NULL GROUP BY 1)
        SELECT avg(n) AS mean_daily_batches, CAST(round_even(avg(n), 0) AS BIGINT) AS predicted_batches FROM d"""

FORECAST_DOWNTIME_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS m FROM stops GROUP BY 1)
        SELECT avg(m) AS predicted_downtime_minutes FROM d"""

FORECAST_STOPS_SQL = f"""{BASE}, d AS (SELECT batch_id, count(*) AS n FROM stops GROUP BY 1)
        SELECT CAST(round_even(avg(n), 0) AS BIGINT) AS predicted_stops FROM d"""

FORECAST_DOWNTIME_DAILY_SQL = f"""{BASE}, d AS (
            SELECT b.production_date, coalesce(sum(s.downtime_minutes), 0.0) AS m
            FROM prep b LEFT JOIN stops s USING (batch_id) WHERE b.production_date IS NOT NULL GROUP BY 1)
        SELECT avg(m) AS predicted_downtime_minutes FROM d"""

FORECAST_STOPS_DAILY_SQL = f"""{BASE}, d AS (
            SELECT b.production_date, count(s.batch_id) AS n
            FROM prep b LEFT JOIN stops s USING (batch_id) WHERE b.production_date IS NOT NULL GROUP BY 1)
        SELECT CAST(round_even(avg(n), 0) AS BIGINT) AS predicted_stops FROM d"""

FORECAST_BATCHES_ADJUSTED_SQL = f"""{BASE},
        j AS (SELECT b.batch_id, b.production_date, b.batch_minutes, s.downtime_minutes FROM prep b LEFT JOIN stops s USING (batch_id)),
        v AS (SELECT (SELECT count(*) FROM prep) AS n, (SELECT count(DISTINCT production_date) FROM prep) AS days,
                     (SELECT sum(batch_minutes) FROM j) AS t, (SELECT sum(downtime_minutes) FROM j) AS d)
        SELECT CAST(n // days AS BIGINT) AS avg_daily_batches, CAST(t // n AS BIGINT) AS avg_batch_minutes,
               CAST(round(CAST(t AS DOUBLE) / nullif(t + d, 0) * (n // days)) AS BIGINT) AS predicted_batches FROM v"""

FORECAST_BATCHES_ADJUSTED_ONCE_SQL = f"""{BASE},
        v AS (SELECT (SELECT count(*) FROM prep) AS n, (SELECT count(DISTINCT production_date) FROM prep) AS days,
                     (SELECT sum(batch_minutes) FROM prep) AS t,
                     (SELECT sum(s.downtime_minutes) FROM stops s JOIN prep USING (batch_id)) AS d)
        SELECT CAST(n // days AS BIGINT) AS avg_daily_batches, CAST(t // n AS BIGINT) AS avg_batch_minutes,
               CAST(round(CAST(t AS DOUBLE) / nullif(t + d, 0) * (n // days)) AS BIGINT) AS predicted_batches FROM v"""

NEXT_DAY_FORECAST_SQL = (
    f"""{BASE},
        d AS (SELECT production_date, count(DISTINCT batch_id) AS n FROM prep WHERE production_date IS NOT NULL GROUP BY 1),
        pb AS (SELECT batch_id, sum(downtime_minutes) AS m, count(*) AS c FROM stops GROUP BY 1),
        tc AS ("""
    + ranked_top(
        "SELECT f.description, sum(s.downtime_minutes) AS dm FROM stops s JOIN factors f USING (factor_id) GROUP BY 1",
        "dm",
        "description",
    )
    + """)
        SELECT (SELECT CAST(round_even(avg(n), 0) AS BIGINT) FROM d) AS predicted_batches,
               (SELECT avg(m) FROM pb) AS predicted_downtime_minutes,
               (SELECT CAST(round_even(avg(c), 0) AS BIGINT) FROM pb) AS predicted_stops,
               (SELECT description FROM tc) AS top_cause"""
)

FORECAST_BACKTEST_SQL = f"""{BASE},
        b AS (SELECT regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS line, production_date, batch_id
              FROM cur WHERE production_date IS NOT NULL),
        s AS (SELECT batch_id, count(*) AS n, sum(downtime_minutes) AS m FROM stops GROUP BY 1),
        d AS (SELECT line, production_date, count(*) AS b, coalesce(sum(n), 0) AS s, coalesce(sum(m), 0) AS m
              FROM b LEFT JOIN s USING (batch_id) GROUP BY 1, 2),
        x AS (SELECT line, production_date, 'batches' AS measure, b::DOUBLE AS v FROM d
              UNION ALL SELECT line, production_date, 'stops', s::DOUBLE FROM d
              UNION ALL SELECT line, production_date, 'downtime_minutes', m::DOUBLE FROM d),
        f AS (SELECT a.line, a.measure, a.production_date, any_value(a.v) AS v, avg(e.v) AS mean, arg_max(e.v, e.production_date) AS last
              FROM x a JOIN x e ON e.line = a.line AND e.measure = a.measure AND e.production_date < a.production_date
              GROUP BY 1, 2, 3)
        SELECT line, measure, count(*) AS forecast_days, avg(abs(mean - v)) AS mean_absolute_error,
               avg(abs(last - v)) AS naive_absolute_error
        FROM f GROUP BY line, measure"""
