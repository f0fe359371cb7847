"""Effects against a dense solution, on made-up batches."""

import numpy as np
import pytest

from lineworks.plans.effects import DIMENSIONS, duration_effects

SCHEMA = "product string, operator string, shift string, source_file string, batch_minutes int"


def dense_solution(rows: list[tuple]) -> dict:
    keys = sorted({(d, r[k]) for r in rows for k, d in enumerate(DIMENSIONS)}, key=str)
    at = {key: k + 1 for k, key in enumerate(keys)}
    x = np.zeros((len(rows), len(keys) + 1))
    x[:, 0] = 1
    for i, r in enumerate(rows):
        for k, d in enumerate(DIMENSIONS):
            x[i, at[d, r[k]]] = 1
    penalty = 10 * np.eye(len(keys) + 1)
    penalty[0, 0] = 0
    w = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[4] for r in rows], float))
    return {key: w[0] + w[k] for key, k in at.items()}


@pytest.fixture(scope="module")
def rows():
    pick = np.random.default_rng(8)
    effect = {f"P{k}": 5 * k for k in range(6)} | {None: 3} | {f"OP-{k}": k % 9 for k in range(40)} | {"Night Shift": 12, "Morning Shift": 0}
    out = []
    for _ in range(3000):
        line = int(pick.integers(0, 5))
        operator = f"OP-{line * 8 + int(pick.integers(0, 8))}"  # operators stay on their line
        product, shift = [*effect][int(pick.integers(0, 7))], ["Night Shift", "Morning Shift"][int(pick.integers(0, 2))]
        minutes = 80 + effect[product] + effect[operator] + effect[shift] + 7 * line + pick.normal(0, 3)
        out.append((product, operator, shift, f"p/{line}", int(round(minutes))))
    return out


def test_equals_the_dense_solution(spark, rows):
    table = spark.createDataFrame([(*r[:3], f"{r[3]}/week.xlsx", r[4]) for r in rows] + [("new", "new", "new", "new/new/x", None)], SCHEMA)
    got = {(r.dimension, r.value): r for r in duration_effects(table).collect()}
    want = dense_solution(rows)
    assert set(got) == set(want)
    for key, minutes in want.items():
        assert got[key].adjusted_minutes == pytest.approx(minutes, rel=1e-5), key
        mine = [r[4] for r in rows if r[DIMENSIONS.index(key[0])] == key[1]]
        assert (got[key].batch_count, got[key].raw_minutes) == (len(mine), pytest.approx(np.mean(mine)))
    nights = got["shift", "Night Shift"].adjusted_minutes - got["shift", "Morning Shift"].adjusted_minutes
    assert nights == pytest.approx(12, abs=0.5)


def test_many_values_are_solved_iteratively(spark, rows):
    more = rows + [("P1", f"OP-{k}", "Night Shift", "p/0", 100 + k % 50) for k in range(100, 4300)]
    got = {(r.dimension, r.value): r.adjusted_minutes for r in duration_effects(spark.createDataFrame([(*r[:3], f"{r[3]}/x", r[4]) for r in more], SCHEMA)).collect()}
    for key, minutes in dense_solution(more).items():
        assert got[key] == pytest.approx(minutes, rel=1e-3), key


def test_no_timed_batches(spark):
    assert duration_effects(spark.createDataFrame([], SCHEMA)).collect() == []
    constant = duration_effects(spark.createDataFrame([("a", "b", "c", "d/e/f", 60)] * 3, SCHEMA)).collect()
    assert [r.adjusted_minutes for r in constant] == pytest.approx([60] * 4)
