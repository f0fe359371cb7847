"""Line utilisation against the calendar day on hand-built loads with odd rows."""

import datetime as dt

from lineworks import schemas
from lineworks.operators.facts import batch_details
from lineworks.plans.line import line_utilisation

T1 = dt.datetime(2024, 1, 8, 6, 0)
T2 = dt.datetime(2024, 1, 20, 6, 0)
DAY = dt.date(2024, 1, 3)
L1 = "p1/l1/2024-W01.xlsx"


def _wide(batch_id, cells, source_file, loaded_at):
    return (batch_id,) + tuple(cells.get(i) for i in range(1, 13)) + (source_file, loaded_at)


def test_line_utilisation_counts_current_batches_against_the_day(spark):
    batches = spark.createDataFrame(
        [
            # reloaded with a longer run: the current load counts
            (1, DAY, "A", "op1", "06:00:00", "07:00:00", L1, T1),
            (1, DAY, "A", "op1", "06:00:00", "08:00:00", L1, T2),
            # runs past midnight, counted wholly in its production day
            (2, DAY, "A", "op1", "22:00:00", "02:00:00", L1, T1),
            # unreadable clock: a batch without minutes
            (3, DAY, "B", "op1", "xx", "09:00:00", L1, T1),
            # no production day: left out
            (4, None, "B", "op1", "10:00:00", "11:00:00", L1, T1),
            # a path without plant and line folders, no stops
            (5, DAY, "B", None, "10:00:00", "10:30:00", "loose.xlsx", T1),
        ],
        schemas.BATCHES,
    )
    downtime = spark.createDataFrame(
        [
            _wide(1, {1: 5.0}, L1, T1),
            _wide(1, {1: 10.0, 2: 2.5}, L1, T2),
            # an exact repeat of the latest row
            _wide(2, {3: 20.0}, L1, T1),
            _wide(2, {3: 20.0}, L1, T1),
            # stops of a batch that is in no batch row
            _wide(99, {1: 50.0}, L1, T1),
        ],
        schemas.DOWNTIME_WIDE,
    )
    got = [tuple(r) for r in line_utilisation(batch_details(batches, downtime)).collect()]
    assert got == [
        (None, None, DAY, 1, 30, 0.0, 0, 30.0, 30 / 1440, 30 / 1440),
        ("p1", "l1", DAY, 3, 360, 32.5, 3, 327.5, 360 / 1440, 327.5 / 1440),
    ]
