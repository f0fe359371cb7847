"""Weeks in which a line's downtime per batch changed for good.

A line's weeks are split into the periods that leave the least squared deviation from
the periods' means, at a price per period that follows the line's own week-to-week
noise.  The best split is found exactly by dynamic programming; a start that can
no longer begin the best last period is dropped, so the work stays near the number of
weeks.  Lines are searched in parallel, each from one row of its weekly values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of

#: Price of a period, in units of the noise times the logarithm of the number of weeks.
PERIOD_PRICE = 3.0


def best_periods(values: list[float]) -> list[int]:
    """Where the periods of the best split start, the first at 0; of equal splits the one with the fewest."""
    n = len(values)
    changes = [(b - a) ** 2 for a, b in zip(values, values[1:], strict=False)]
    price = PERIOD_PRICE * math.log(n) * (sum(changes) / len(changes) / 2 if changes else 0.0)
    centre = math.fsum(values) / n  # keeps the sums of squares small, and so exact
    total, squares = [0.0], [0.0]
    for v in values:
        total.append(total[-1] + v - centre)
        squares.append(squares[-1] + (v - centre) ** 2)
    equal = 1e-9 * (squares[-1] + price)

    def deviation(start: int, end: int) -> float:
        return max(squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start), 0.0)

    best, starts = [(0.0, 0, 0)], [0]  # cost, periods and start of the last one, for the first k weeks
    for end in range(1, n + 1):
        costs = [best[start][0] + deviation(start, end) for start in starts]
        least = min(costs)
        ties = [start for start, cost in zip(starts, costs, strict=True) if cost <= least + equal]
        chosen = min(ties, key=lambda start: (best[start][1], start))
        best.append((least + price, best[chosen][1] + 1, chosen))
        starts = [start for start, cost in zip(starts, costs, strict=True) if cost <= least + price + equal] + [end]
    found, end = [], n
    while end:
        end = best[end][2]
        found.append(end)
    return found[::-1]


def _number_periods(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["starts"] = [best_periods([float(v) for v in values]) for values in frame["values"]]
        yield frame[["line", "starts"]]


def weekly_downtime(details: DataFrame) -> DataFrame:
    """Per line and week with batches, ``minutes_per_batch`` of downtime; weeks start on Mondays."""
    week = F.date_trunc("week", "production_date").cast("date").alias("week")
    weekly = details.where("production_date is not null").groupBy(line_of().alias("line"), week)
    return weekly.agg((F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)) / F.count(F.lit(1))).alias("minutes_per_batch"))


def downtime_shift_points(details: DataFrame) -> DataFrame:
    """One row per line and period of steady downtime, with the change from the period before."""
    lines = weekly_downtime(details).groupBy("line").agg(F.sort_array(F.collect_list(F.struct("week", "minutes_per_batch"))).alias("weeks"))
    values = lines.select("line", F.col("weeks.minutes_per_batch").alias("values"))
    starts = values.mapInPandas(_number_periods, "line string, starts array<int>")
    ends = F.transform("starts", lambda start, k: F.struct(start.alias("start"), F.coalesce(F.get("starts", k + 1), F.size("weeks")).alias("end")))
    periods = lines.join(starts, "line").select("line", "weeks", F.explode(ends).alias("period"))
    periods = periods.select("line", F.slice("weeks", F.col("period.start") + 1, F.col("period.end") - F.col("period.start")).alias("weeks"))
    count = F.size("weeks").cast("long")
    mean = F.aggregate("weeks", F.lit(0.0), lambda total, w: total + w["minutes_per_batch"]) / count
    first, last = F.get("weeks", F.lit(0))["week"], F.element_at("weeks", -1)["week"]
    named = periods.select("line", first.alias("first_week"), last.alias("last_week"), count.alias("week_count"), mean.alias("minutes_per_batch"))
    before = F.lag("minutes_per_batch").over(Window.partitionBy("line").orderBy("first_week"))
    return named.withColumn("change_minutes", F.col("minutes_per_batch") - before)
