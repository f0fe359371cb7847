import pytest
from pyspark.sql import functions as F

from lineworks.functions import batch_minutes, elapsed_minutes, half_day_of, percent_text, relabel_codes, shift_of


def _eval(spark, rows, schema, *cols):
    return [tuple(r) for r in spark.createDataFrame(rows, schema).select(*cols).collect()]


@pytest.mark.parametrize(
    "start,end,minutes,elapsed",
    [
        ("22:30:00", "01:05:00", 155, -1285.0),
        ("13:59:50", "14:59:10", 60, 59.333333333333336),
        ("10:00:30", "10:00:10", 1440, -1 / 3),
        ("06:00:00", "06:00:00", 0, 0.0),
        ("01:05:00", "02:05:00", 60, 60.0),
        ("02:15:00", "03:25:00", 70, 70.0),
        ("7:05:00", "09:10:00", 125, 125.0),
        (None, "09:10:00", None, None),
        ("24:00:00", "09:10:00", None, None),
        ("12:61:00", "13:00:00", None, None),
    ],
)
def test_batch_minutes_and_elapsed(spark, start, end, minutes, elapsed):
    [(m, e)] = _eval(
        spark, [(start, end)], "s string, e string", batch_minutes("s", "e"), elapsed_minutes("s", "e")
    )
    assert m == minutes
    assert e == pytest.approx(elapsed) if elapsed is not None else e is None


@pytest.mark.parametrize(
    "start,shift,half",
    [
        ("05:59:00", "Night Shift", "Morning"),
        ("06:00:00", "Morning Shift", "Morning"),
        ("12:00:00", "Morning Shift", "Evening"),
        ("13:59:50", "Morning Shift", "Evening"),
        ("14:00:00", "Afternoon Shift", "Evening"),
        ("21:59:00", "Afternoon Shift", "Evening"),
        ("22:00:00", "Night Shift", "Evening"),
        (None, "Night Shift", None),
    ],
)
def test_shift_and_half_day(spark, start, shift, half):
    assert _eval(spark, [(start,)], "s string", shift_of("s"), half_day_of("s")) == [(shift, half)]


@pytest.mark.parametrize(
    "part,whole,spaced,compact",
    [
        (182.0, 627, "29.03 %", "29.03%"),
        (23.0, 4000, "0.58 %", "0.58%"),
        (1.0, 8, "12.50 %", "12.50%"),
        (1.0, 800, "0.13 %", "0.13%"),
        (-1.0, 800, "-0.13 %", "-0.13%"),
        (None, 100, " %", "0.00%"),
        (5.0, 0, " %", "0%"),
        (5.0, None, " %", "%"),
        (5000.0, 100, "5000.00 %", "5000.00%"),
        (0.5, 3, "16.67 %", "16.67%"),
    ],
)
def test_percent_text(spark, part, whole, spaced, compact):
    got = _eval(
        spark,
        [(part, whole)],
        "p double, w bigint",
        percent_text("p", "w", "spaced"),
        percent_text("p", "w", "compact"),
    )
    assert got == [(spaced, compact)]


def test_relabel_codes(spark):
    got = _eval(spark, [(2,), (6,), (12,)], "f int", relabel_codes("f", {2: "Changeover", 6: "Capper"}))
    assert got == [("Changeover",), ("Capper",), ("12",)]


def test_percent_exact_on_many_halves(spark):
    # every part/whole pair whose percentage lands on an exact half-hundredth
    df = spark.range(1, 2001).select(F.col("id").cast("double").alias("p"), F.lit(8000).cast("bigint").alias("w"))
    got = {r[0]: r[1] for r in df.select("p", percent_text("p", "w", "compact")).collect()}
    for p, text in got.items():
        exact = p * 10000 / 8000  # hundredths, exact in binary for these inputs
        expected = int(exact) + (1 if exact - int(exact) >= 0.5 else 0)
        assert text == f"{expected // 100}.{expected % 100:02d}%"
