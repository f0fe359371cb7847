"""Edits between a workbook's first and latest load, on hand-built loads."""

import datetime as dt

from lineworks import schemas
from lineworks.plans.quality import reload_edit_summary

T1, T2, T3 = dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 12)
D = dt.date(2024, 1, 3)
BOOK, ONCE = "p1/l1/2024-W01.xlsx", "p1/l1/2024-W02.xlsx"


def test_reload_edit_summary(spark):
    rows = [
        # batch 1: unchanged across three loads, with an exact repeat in the first
        (1, D, "A", "op1", "08:00:00", "09:00:00", BOOK, T1),
        (1, D, "A", "op1", "08:00:00", "09:00:00", BOOK, T1),
        (1, D, "A", "op1", "08:00:00", "09:00:00", BOOK, T2),
        (1, D, "A", "op1", "08:00:00", "09:00:00", BOOK, T3),
        # batch 2: a missing operator filled in and a later end
        (2, D, "A", None, "10:00:00", "11:00:00", BOOK, T1),
        (2, D, "A", "op2", "10:00:00", "11:30:00", BOOK, T3),
        # batch 3 only in the first load, batch 4 only in the latest
        (3, D, "B", "op1", "12:00:00", "13:00:00", BOOK, T1),
        (4, D, "B", "op1", "14:00:00", "15:00:00", BOOK, T3),
        # batch 5 appears only in the middle load: neither first nor latest
        (5, D, "B", "op3", "16:00:00", "17:00:00", BOOK, T2),
        # a workbook loaded once is not a reload
        (6, D, "A", "op1", "08:00:00", "09:00:00", ONCE, T1),
    ]
    got = [tuple(r) for r in reload_edit_summary(spark.createDataFrame(rows, schemas.BATCHES)).collect()]
    # batch_count, changed, then changes of date, product, operator, start, end, then added, dropped
    assert got == [(BOOK, 3, T1, T3, 3, 1, 0, 0, 1, 0, 1, 1, 1)]
