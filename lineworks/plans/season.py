"""Each line's coming week from its trend and weekly pattern.

A line's daily batches, stops and downtime are modelled as a level, a slope per day
and an amount per weekday, fitted by least squares.  Within a weekday all days share
one amount, so the slope comes from how days and values move together inside the
weekdays, and each amount from its weekday's means.  That needs a few sums per line
and weekday and no iteration, so all lines are fitted in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of
from lineworks.plans.sql_fragments import BASE

MEASURES = ["batches", "stops", "downtime_minutes"]
#: Days at the end of a line's history on which its forecasts are tried.
TRIAL_DAYS = 28
#: Lines with a shorter history get no forecast.
LEAST_DAYS = 56


def daily_series(details: DataFrame) -> DataFrame:
    """Per line, measure and calendar day from the line's first to its last: ``value``, 0 on days without batches."""
    dated = details.where("production_date is not null").withColumn("line", line_of())
    daily = dated.groupBy("line", F.col("production_date").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("batches"),
        F.sum("stop_count").cast("double").alias("stops"),
        F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("downtime_minutes"),
    )
    spans = daily.groupBy("line").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    calendar = spans.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    filled = calendar.join(daily, ["line", "day"], "left").fillna(0.0, MEASURES)
    return filled.unpivot(["line", "first_day", "last_day", "day"], MEASURES, "measure", "value")


def line_season_forecast(details: DataFrame) -> DataFrame:
    """Per line and measure, a forecast for each of the seven days after the line's last.

    ``model_error`` and ``mean_error`` are the mean absolute errors over the line's last
    28 days when forecast from the days before, by the model and by their mean.
    """
    number = F.datediff("day", "first_day").cast("double")
    recent = F.datediff("last_day", "day") < TRIAL_DAYS
    series = daily_series(details).where(F.datediff("last_day", "first_day") + 1 >= LEAST_DAYS)
    series = series.select("line", "measure", "first_day", "last_day", F.weekday("day").alias("weekday"), number.alias("x"), F.col("value").alias("y"), recent.alias("recent"))

    def sums(name: str, used: Column) -> list[Column]:
        x, y = F.when(used, F.col("x")), F.when(used, F.col("y"))
        return [
            F.count(x).alias(f"{name}_n"), F.avg(x).alias(f"{name}_x"), F.avg(y).alias(f"{name}_y"),
            (F.count(x) * F.covar_pop(x, y)).alias(f"{name}_xy"), (F.count(x) * F.var_pop(x)).alias(f"{name}_xx"),
        ]

    tried = F.collect_list(F.when(F.col("recent"), F.struct("x", "y"))).alias("tried")  # four days per weekday
    weekdays = series.groupBy("line", "measure", "first_day", "last_day", "weekday").agg(*sums("all", F.lit(True)), *sums("past", ~F.col("recent")), tried)
    of_line = Window.partitionBy("line", "measure")

    def forecast(name: str, x: Column) -> Column:
        return F.greatest(F.lit(0.0), F.col(f"{name}_y") + F.col(f"{name}_slope") * (x - F.col(f"{name}_x")))

    def error(forecast_of) -> Column:
        misses = F.aggregate("tried", F.lit(0.0), lambda total, day: total + F.abs(forecast_of(day["x"]) - day["y"]))
        return F.sum(misses).over(of_line) / TRIAL_DAYS

    fitted = weekdays.withColumns({f"{n}_slope": F.sum(f"{n}_xy").over(of_line) / F.sum(f"{n}_xx").over(of_line) for n in ("all", "past")})
    fitted = fitted.withColumn("past_mean", F.sum(F.col("past_n") * F.col("past_y")).over(of_line) / F.sum("past_n").over(of_line))
    ahead = F.pmod(F.col("weekday") - F.weekday("last_day") - 1, F.lit(7)) + 1
    dated = fitted.withColumn("forecast_date", F.date_add("last_day", ahead))
    return dated.select(
        "line", "measure", "forecast_date",
        forecast("all", F.datediff("forecast_date", "first_day")).alias("forecast"),
        error(lambda x: forecast("past", x)).alias("model_error"),
        error(lambda x: F.col("past_mean")).alias("mean_error"),
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the query of this module returns; tests compare the Spark results
# with it.  It is written independently of the Spark plans above.

LINE_SEASON_FORECAST_SQL = f"""{BASE},
        b AS (SELECT regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS line, production_date AS day, batch_id FROM cur WHERE production_date IS NOT NULL),
        s AS (SELECT batch_id, count(*) AS n, sum(downtime_minutes) AS m FROM stops GROUP BY 1),
        d AS (SELECT line, day, count(*) AS b, coalesce(sum(n), 0) AS s, coalesce(sum(m), 0) AS m FROM b LEFT JOIN s USING (batch_id) GROUP BY 1, 2),
        c AS (SELECT line, f, l, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day
              FROM (SELECT line, min(day) AS f, max(day) AS l FROM b GROUP BY 1) WHERE l - f >= 55),
        y AS (SELECT c.*, day - f AS t, isodow(day) AS w, u.measure,
                     coalesce(CASE u.measure WHEN 'batches' THEN d.b WHEN 'stops' THEN d.s ELSE d.m END, 0) AS v
              FROM c LEFT JOIN d USING (line, day) CROSS JOIN (VALUES ('batches'), ('stops'), ('downtime_minutes')) u(measure)),
        k AS (SELECT y.*, p.past, avg(v) OVER (PARTITION BY line, u_m, past, w) AS mv, avg(t) OVER (PARTITION BY line, u_m, past, w) AS mt
              FROM (SELECT *, measure AS u_m FROM y) y CROSS JOIN (VALUES (0), (28)) p(past) WHERE day <= l - past),
        g AS (SELECT line, measure, past, sum((t - mt) * (v - mv)) / sum((t - mt) * (t - mt)) AS slope, avg(v) AS mean FROM k GROUP BY 1, 2, 3),
        a AS (SELECT DISTINCT line, measure, past, w, mv, mt FROM k),
        e AS (SELECT y.line, y.measure, avg(abs(greatest(0, mv + slope * (t - mt)) - v)) AS model_error, avg(abs(mean - v)) AS mean_error
              FROM y JOIN a ON a.line = y.line AND a.measure = y.measure AND a.w = y.w AND a.past = 28
                     JOIN g ON g.line = y.line AND g.measure = y.measure AND g.past = 28 WHERE y.day > y.l - 28 GROUP BY 1, 2),
        n AS (SELECT DISTINCT line, f, CAST(l + h.h AS DATE) AS day FROM c CROSS JOIN (VALUES (1), (2), (3), (4), (5), (6), (7)) h(h))
        SELECT n.line, a.measure, n.day AS forecast_date, greatest(0, mv + slope * (n.day - n.f - mt)) AS forecast, model_error, mean_error
        FROM n JOIN a ON a.line = n.line AND a.w = isodow(n.day) AND a.past = 0 JOIN g ON g.line = n.line AND g.measure = a.measure AND g.past = 0
               JOIN e ON e.line = n.line AND e.measure = a.measure"""
