"""The weekly cause trend pairs each week with the calendar week before."""

import datetime as dt

from lineworks.plans.factors import factor_week_trend


def test_previous_week_is_the_calendar_week_before(spark):
    d = dt.date
    facts = spark.createDataFrame(
        [(1, d(2024, 1, 2)), (2, d(2024, 1, 9)), (3, d(2024, 1, 23)), (4, None), (5, d(2024, 1, 10)), (6, d(2024, 1, 16))],
        "batch_id bigint, production_date date",
    )
    stops = spark.createDataFrame(
        # batch 99 is in no batch row, so its stop is left out
        [(1, 1, 10.0), (1, 2, 5.0), (2, 1, 4.0), (2, 2, 2.0), (3, 1, 7.0), (4, 2, 3.0), (6, 2, 1.0), (99, 1, 100.0)],
        "batch_id bigint, factor_id int, downtime_minutes double",
    )
    factors = spark.createDataFrame([(1, "Jam", "No"), (2, "Label", "Yes")], "factor_id int, description string, operator_error string")
    got = [tuple(r) for r in factor_week_trend(facts, stops, factors).collect()]
    assert got == [
        (1, "Jam", d(2024, 1, 1), 10.0, 1, None, None),  # nothing produced the week before
        (1, "Jam", d(2024, 1, 8), 4.0, 1, 10.0, -6.0),
        (1, "Jam", d(2024, 1, 22), 7.0, 1, 0.0, 7.0),  # produced the week before, without this cause
        (2, "Label", None, 3.0, 1, None, None),
        (2, "Label", d(2024, 1, 1), 5.0, 1, None, None),
        (2, "Label", d(2024, 1, 8), 2.0, 1, 5.0, -3.0),
        (2, "Label", d(2024, 1, 15), 1.0, 1, 2.0, -1.0),
    ]
