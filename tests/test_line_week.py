"""The plant, line and week scorecard on hand-built loads with odd rows."""

import datetime as dt

from lineworks import schemas
from lineworks.operators.facts import batch_details
from lineworks.plans.line import line_week_summary

T1 = dt.datetime(2024, 1, 8, 6, 0)
T2 = dt.datetime(2024, 1, 20, 6, 0)
MONDAY1, MONDAY2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)


def _wide(batch_id, cells, source_file, loaded_at):
    return (batch_id,) + tuple(cells.get(i) for i in range(1, 13)) + (source_file, loaded_at)


def test_line_week_summary_follows_current_loads(spark):
    batches = spark.createDataFrame(
        [
            # batch 10 is reloaded later from another line's workbook, with a corrected end
            (10, dt.date(2024, 1, 3), "A", "op1", "08:00:00", "09:00:00", "p1/l1/2024-W01.xlsx", T1),
            (10, dt.date(2024, 1, 3), "A", "op1", "08:00:00", "09:30:00", "p1/l2/2024-W02.xlsx", T2),
            # an exact repeat, running past midnight on a Sunday
            (11, dt.date(2024, 1, 7), "A", "op2", "23:00:00", "01:00:00", "p1/l1/2024-W01.xlsx", T1),
            (11, dt.date(2024, 1, 7), "A", "op2", "23:00:00", "01:00:00", "p1/l1/2024-W01.xlsx", T1),
            # no production day
            (12, None, "B", "op2", "10:00:00", "10:30:00", "p1/l1/2024-W01.xlsx", T1),
            # a path without plant and line folders, and a clock without its leading zero
            (13, dt.date(2024, 1, 8), "B", None, "7:05:00", "08:05:00", "loose.xlsx", T1),
            # arrived late in a later week's workbook, with no start time
            (14, dt.date(2024, 1, 2), "B", "op3", None, "09:00:00", "p1/l1/2024-W05.xlsx", T2),
        ],
        schemas.BATCHES,
    )
    downtime = spark.createDataFrame(
        [
            _wide(10, {1: 5.0}, "p1/l1/2024-W01.xlsx", T1),
            _wide(10, {1: 7.0, 2: 3.0}, "p1/l2/2024-W02.xlsx", T2),
            _wide(11, {3: 4.0}, "p1/l1/2024-W01.xlsx", T1),
            _wide(11, {3: 4.0}, "p1/l1/2024-W01.xlsx", T1),
            _wide(12, {}, "p1/l1/2024-W01.xlsx", T1),
            _wide(13, {4: 0.0}, "loose.xlsx", T1),
            _wide(99, {1: 50.0}, "p1/l1/2024-W01.xlsx", T1),
            _wide(None, {1: 8.0}, "p1/l1/2024-W01.xlsx", T1),
        ],
        schemas.DOWNTIME_WIDE,
    )
    got = [tuple(r) for r in line_week_summary(batch_details(batches, downtime)).collect()]
    assert got == [
        (None, None, MONDAY2, 1, 60, 0.0, 1, "0.00%"),
        ("p1", "l1", None, 1, 30, 0.0, 0, "0.00%"),
        ("p1", "l1", MONDAY1, 2, 120, 4.0, 1, "3.33%"),
        ("p1", "l2", MONDAY1, 1, 90, 10.0, 2, "11.11%"),
    ]
