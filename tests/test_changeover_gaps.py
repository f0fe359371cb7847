"""Changeover gaps on hand-built loads with odd rows, against a brute-force count."""

import datetime as dt
import random
from collections import defaultdict

from lineworks import schemas
from lineworks.operators.facts import batch_details
from lineworks.plans.line import changeover_gaps, changeover_matrix

T1 = dt.datetime(2024, 1, 8, 6, 0)
T2 = dt.datetime(2024, 1, 20, 6, 0)
DAY = dt.date(2024, 1, 3)
L1 = "p1/l1/2024-W01.xlsx"


def _details(batches):
    return batch_details(batches, batches.sparkSession.createDataFrame([], schemas.DOWNTIME_WIDE))


def _rows(df):
    # the query orders its rows by plant, line, day and product change, nulls first
    return [tuple(r) for r in df.collect()]


def test_changeover_gaps_on_odd_rows(spark):
    batches = spark.createDataFrame(
        [
            (1, DAY, "A", "op1", "06:00:00", "07:00:00", L1, T1),
            # reloaded with a later end: the current load counts
            (2, DAY, "A", "op1", "07:10:00", "08:00:00", L1, T1),
            (2, DAY, "A", "op1", "07:10:00", "08:30:00", L1, T2),
            # same start minute as batch 4, ordered by the second, then by batch number
            (3, DAY, "B", "op1", "09:00:40", "09:30:00", L1, T1),
            (4, DAY, "B", "op1", "09:00:10", "09:20:00", L1, T1),
            (5, DAY, "B", "op1", "09:00:10", "09:10:00", L1, T1),
            # an exact repeat that overlaps the batch before it
            (6, DAY, "C", "op1", "09:25:00", "10:00:00", L1, T1),
            (6, DAY, "C", "op1", "09:25:00", "10:00:00", L1, T1),
            # runs past midnight, and a null product after it
            (7, DAY, "C", "op1", "23:00:00", "00:30:00", L1, T1),
            (8, DAY, None, "op1", "23:50:00", "23:55:00", L1, T1),
            # cannot be placed: no day, an unreadable clock
            (9, None, "A", "op1", "12:00:00", "12:30:00", L1, T1),
            (10, DAY, "A", "op1", "25:00:00", "12:30:00", L1, T1),
            # the only batch of its line-day gives no changeover
            (11, DAY, "A", "op1", "08:00:00", "09:00:00", "p1/l2/2024-W01.xlsx", T1),
            # a path without plant and line folders groups under null
            (12, DAY, "A", None, "08:00:00", "09:00:00", "loose.xlsx", T1),
            (13, DAY, "A", None, "09:30:00", "10:00:00", "other.xlsx", T1),
        ],
        schemas.BATCHES,
    )
    got = _rows(changeover_gaps(_details(batches)))
    # line l1 order: 1 (06:00-07:00), 2 (07:10-08:30), 4, 5 (09:00:10), 3 (09:00:40), 6, 7, 8
    # gaps: 2: 10; 4: 30 changed; 5: 540-560=-20; 3: 540-550=-10; 6: 565-570=-5 changed;
    #       7: 1380-600=780; 8: 1430-(1380+90)=-40 changed
    assert got == [
        (None, None, DAY, False, 1, 30, 30, 0),
        ("p1", "l1", DAY, False, 4, 790, 780, 2),
        ("p1", "l1", DAY, True, 3, 30, 30, 2),
    ]


def _brute_force(rows):
    days = defaultdict(list)
    for batch_id, product, plant, line, start, minutes in rows:
        days[(plant, line)].append((start, batch_id, product, minutes))
    out = defaultdict(lambda: [0, 0, None, 0])
    for (plant, line), items in days.items():
        items.sort()
        for (s0, _, p0, m0), (s1, _, p1, _) in zip(items, items[1:]):
            gap = s1 // 60 - (s0 // 60 + m0)
            acc = out[(plant, line, DAY, p0 != p1)]
            acc[0] += 1
            acc[1] += max(gap, 0)
            acc[2] = gap if acc[2] is None else max(acc[2], gap)
            acc[3] += gap < 0
    return sorted(k + tuple(v) for k, v in out.items())


def _crowded_rows():
    # many batches share a few start minutes, so most links cross minute boundaries
    rng = random.Random(7)
    rows, made = [], []
    for batch_id in range(400):
        line = f"l{rng.randrange(3)}"
        start = rng.choice([8, 9, 9, 10, 23]) * 3600 + rng.randrange(3) * 60 + rng.randrange(60)
        length = rng.randrange(0, 90)
        end = (start + length * 60) % 86400
        product = rng.choice(["A", "B", None])
        clock = lambda s: f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}"
        rows.append((batch_id, DAY, product, "op", clock(start), clock(end), f"p1/{line}/w.xlsx", T1))
        minutes = end // 60 - start // 60 + (1440 if end < start else 0)
        made.append((batch_id, product, "p1", line, start, minutes))
    return rows, made


def test_changeover_gaps_match_brute_force_on_crowded_minutes(spark):
    rows, made = _crowded_rows()
    got = _rows(changeover_gaps(_details(spark.createDataFrame(rows, schemas.BATCHES))))
    assert got == _brute_force(made)


def test_changeover_matrix_matches_brute_force(spark):
    rows, made = _crowded_rows()
    lines = defaultdict(list)
    for batch_id, product, plant, line, start, minutes in made:
        lines[line].append((start, batch_id, product, minutes))
    pairs = defaultdict(list)
    for items in lines.values():
        items.sort()
        for (s0, _, p0, m0), (s1, _, p1, _) in zip(items, items[1:]):
            pairs[(p0, p1)].append(s1 // 60 - (s0 // 60 + m0))
    want = {
        k: (len(g), sum(max(x, 0) for x in g), max(g), sum(x < 0 for x in g), sum(g) / len(g))
        for k, g in pairs.items()
    }
    got = {
        (r.from_product, r.to_product): (
            r.changeovers, r.idle_minutes, r.longest_gap_minutes, r.overlaps, r.mean_gap_minutes
        )
        for r in changeover_matrix(_details(spark.createDataFrame(rows, schemas.BATCHES))).collect()
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:4] == v[:4] and abs(got[k][4] - v[4]) < 1e-9
