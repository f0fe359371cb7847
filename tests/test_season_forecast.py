"""Forecasts on made-up lines with a known trend and weekly pattern."""

import datetime as dt

import numpy as np

from lineworks.plans.forecast import forecast_errors, past_forecasts
from lineworks.plans.season import line_season_forecast

START = dt.date(2025, 1, 1)
WEEK = [9, 7, 5, 7, 9, 2, 1]


def details(spark, days: dict[str, list[int]]):
    rows = [
        (f"{line}/2025.xlsx", START + dt.timedelta(k), 2, 10.0 + k)
        for line, counts in days.items() for k, count in enumerate(counts) for _ in range(count)
    ]
    return spark.createDataFrame(rows, "source_file string, production_date date, stop_count long, downtime_minutes double")


def test_equals_a_dense_least_squares_fit(spark):
    pick = np.random.default_rng(3)
    counts = {f"p/{n}": [1, *pick.integers(0, 9, n - 2).tolist(), 1] for n in (56, 57, 100, 200)} | {"p/short": [1] * 55}
    got = line_season_forecast(details(spark, counts)).where("measure = 'batches'").collect()
    assert {r.line for r in got} == set(counts) - {"p/short"}

    def fit(values, at):
        x = np.array([[k, *(int(k % 7 == w) for w in range(7))] for k in range(max(at) + 1)], float)
        return np.maximum(x[at] @ np.linalg.lstsq(x[: len(values)], np.array(values, float), rcond=None)[0], 0)

    for r in got:
        values = counts[r.line]
        n, past = len(values), values[:-28]
        k = (r.forecast_date - START).days
        assert n <= k < n + 7
        assert np.isclose(r.forecast, fit(values, [k])[0])
        assert np.isclose(r.model_error, np.abs(fit(past, list(range(n - 28, n))) - values[-28:]).mean())
        assert np.isclose(r.mean_error, np.abs(np.mean(past) - values[-28:]).mean())


def test_beats_the_plain_forecasts_on_a_weekly_pattern(spark):
    pick = np.random.default_rng(4)
    table = details(spark, {"p/weekly": [int(WEEK[k % 7] + pick.integers(0, 2)) for k in range(140)]})
    plain = {r.measure: min(r.mean_absolute_error, r.naive_absolute_error) for r in forecast_errors(past_forecasts(table)).collect()}
    for r in line_season_forecast(table).where("measure != 'downtime_minutes'").collect():
        assert r.model_error < plain[r.measure] / 2
