"""Period searches against all splits, on made-up weekly values."""

import itertools
import math
import random

import pytest

from lineworks import jobs
from lineworks.plans.shift_points import best_periods, weekly_downtime


def cost(values: list[float], starts: tuple[int, ...]) -> float:
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:], strict=False)) / max(len(values) - 1, 1) / 2
    total = 3 * noise * math.log(len(values)) * len(starts)
    for start, end in zip(starts, [*starts[1:], len(values)], strict=True):
        mean = sum(values[start:end]) / (end - start)
        total += sum((v - mean) ** 2 for v in values[start:end])
    return total


def test_equals_the_best_of_all_splits():
    pick = random.Random(1)
    for _ in range(300):
        values = [pick.choice([0.0, 1.5, 8.0]) + pick.random() * pick.choice([0, 1]) for _ in range(pick.randint(1, 11))]
        splits = [(0, *s) for k in range(len(values)) for s in itertools.combinations(range(1, len(values)), k)]
        found = tuple(best_periods(values))
        least = min(cost(values, s) for s in splits)
        assert math.isclose(cost(values, found), least, abs_tol=1e-9)
        assert len(found) == min(len(s) for s in splits if math.isclose(cost(values, s), least, abs_tol=1e-9))


def test_steady_and_changed_lines():
    assert best_periods([0.1] * 300) == [0]
    pick = random.Random(2)
    level = [10.0] * 40 + [25.0] * 30 + [12.0] * 30
    assert best_periods([v + pick.random() for v in level]) == [0, 40, 70]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_cover_each_line_once(spark, data_dir, folder):
    weeks = weekly_downtime(jobs.LineInputs(spark, f"{data_dir}/{folder}").details).orderBy("line", "week").collect()
    values = {line: list(rows) for line, rows in itertools.groupby(weeks, lambda r: r.line)}
    got = jobs.downtime_shift_points(spark, f"{data_dir}/{folder}").orderBy("line", "first_week").collect()
    assert {r.line for r in got} == set(values)
    for line, periods in itertools.groupby(got, lambda r: r.line):
        at, before = 0, None
        for r in periods:
            mine = values[line][at : at + r.week_count]
            assert (r.first_week, r.last_week) == (mine[0].week, mine[-1].week)
            assert math.isclose(r.minutes_per_batch, sum(w.minutes_per_batch for w in mine) / len(mine), abs_tol=1e-9)
            assert r.change_minutes is None if before is None else math.isclose(r.change_minutes, r.minutes_per_batch - before, abs_tol=1e-9)
            at, before = at + r.week_count, r.minutes_per_batch
        assert at == len(values[line])
