"""A seven-batch line made up for the tests, with hand-computed answers.

Times cover a midnight pass, a 10-second boundary case and a zero-minute
stop; factor 12 is the only stop of batch 6.
"""

import datetime as dt

LOADED = dt.datetime(2024, 3, 4, 6, 0, 0)
FILE = "plant01/line001/2024-W09.xlsx"

BATCHES = [
    (1, dt.date(2024, 3, 1), "A-500", "op_a", "06:00:00", "07:30:00"),
    (2, dt.date(2024, 3, 1), "A-500", "op_a", "13:59:50", "14:59:10"),
    (3, dt.date(2024, 3, 1), "B-500", "op_b", "14:00:00", "15:50:00"),
    (4, dt.date(2024, 3, 1), "A-2000", "op_b", "22:30:00", "01:05:00"),
    (5, dt.date(2024, 3, 2), "B-500", "op_a", "05:59:00", "07:24:00"),
    (6, dt.date(2024, 3, 2), "A-500", "op_a", "21:59:00", "23:11:00"),
    (7, dt.date(2024, 3, 3), "A-500", "op_c", "09:00:00", "09:55:00"),
]
STOPS = {1: {1: 10.0, 2: 15.0, 3: 5.0}, 3: {2: 20.0, 4: 30.0}, 4: {6: 65.0}, 5: {2: 25.0, 5: 0.0}, 6: {12: 12.0}}
PRODUCTS = [("A-500", "Apple", 60.0), ("A-2000", "Apple", 90.0), ("B-500", "Berry", 60.0), ("C-500", "Citrus", 60.0)]
FACTORS = [(i, f"f{i}", "Yes" if i in (2, 3, 5) else "No") for i in range(1, 13)]


def write_golden(spark, folder: str) -> None:
    from lineworks import schemas

    batches = [b + (FILE, LOADED) for b in BATCHES]
    wide = [
        (bid,) + tuple(STOPS.get(bid, {}).get(i) for i in range(1, 13)) + (FILE, LOADED)
        for bid, *_ in BATCHES
    ]
    for name, rows, schema in [
        ("batches", batches, schemas.BATCHES),
        ("downtime_wide", wide, schemas.DOWNTIME_WIDE),
        ("products", PRODUCTS, schemas.PRODUCTS),
        ("factors", FACTORS, schemas.FACTORS),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)

# (query, expected rows, whether row order matters)
EXPECTED = [
    ("product_flavors", [("Apple", "A-500"), ("Apple", "A-2000"), ("Berry", "B-500"), ("Citrus", "C-500")], False),
    ("distinct_operators", [("op_a",), ("op_b",), ("op_c",)], True),
    ("batch_count", [(7,)], True),
    ("flavor_production", [("Apple", 5, 432), ("Berry", 2, 195)], True),
    ("line_summary", [(627, 182.0, "29.03 %")], True),
    ("line_week_summary", [("plant01", "line001", dt.date(2024, 2, 26), 7, 627, 182.0, 9, "29.03%")], True),
    ("factor_week_trend", [(1, "f1", dt.date(2024, 2, 26), 10.0, 1, None, None), (2, "f2", dt.date(2024, 2, 26), 60.0, 3, None, None), (3, "f3", dt.date(2024, 2, 26), 5.0, 1, None, None), (4, "f4", dt.date(2024, 2, 26), 30.0, 1, None, None), (5, "f5", dt.date(2024, 2, 26), 0.0, 1, None, None), (6, "f6", dt.date(2024, 2, 26), 65.0, 1, None, None), (12, "f12", dt.date(2024, 2, 26), 12.0, 1, None, None)], True),
    (
        "operator_week_trend",
        [("op_a", dt.date(2024, 2, 26), 4, 307, 67.0, 6, 67.0 / 307, None, None),
         ("op_b", dt.date(2024, 2, 26), 2, 265, 115.0, 3, 115.0 / 265, None, None),
         ("op_c", dt.date(2024, 2, 26), 1, 55, 0.0, 0, 0.0, None, None)],
        True,
    ),
    ("daily_summary", [(D1, 705, 145.0, "20.57 %"), (D2, 242, 37.0, "15.29 %"), (D3, 55, None, " %")], True),
    ("daily_summary_once", [(D1, 415, 145.0, "34.94 %"), (D2, 157, 37.0, "23.57 %"), (D3, 55, None, " %")], True),
    ("top_production_day", [(D1, 415)], True),
    (
        "factor_summary",
        [(6, "f6", 65.0, 1, "No"), (2, "f2", 60.0, 3, "Yes"), (4, "f4", 30.0, 1, "No"), (12, "f12", 12.0, 1, "No"),
         (1, "f1", 10.0, 1, "No"), (3, "f3", 5.0, 1, "Yes"), (5, "f5", 0.0, 1, "Yes")],
        True,
    ),
    ("top_factor", [(6, "f6", 65.0, "No")], True),
    ("longest_stop_factors", [(6, "f6", 65.0), (4, "f4", 30.0)], True),
    ("top_operator_by_time", [("op_a", 307, 4)], True),
    ("top_operator_by_downtime", [("op_b", 115.0)], True),
    (
        "operator_summary",
        [("op_a", 4, 307, 67.0, 6, "21.82%"), ("op_b", 2, 265, 115.0, 3, "43.40%"), ("op_c", 1, 55, 0.0, 0, "0.00%")],
        True,
    ),
    ("operator_flavor_stops", [("op_a", "Apple", 4), ("op_a", "Berry", 2), ("op_b", "Apple", 1), ("op_b", "Berry", 2)], True),
    ("operator_performance", [("op_a", 4, 307, 60, 90), ("op_b", 2, 265, 110, 155), ("op_c", 1, 55, 55, 55)], False),
    ("top_product_by_time", [("A-500", 4, 277)], True),
    ("top_flavor_by_time", [("Apple", 497)], True),
    # only batches with stops count: 1, 4 and 6 are the Apple batches with stops
    ("top_flavor_by_time_once", [("Apple", 317)], True),
    ("top_product_by_downtime", [("B-500", 75.0)], True),
    (
        "product_summary",
        [("A-2000", 1, 155, 65.0, "41.94%"), ("A-500", 6, 457, 42.0, "9.19%"), ("B-500", 4, 390, 75.0, "19.23%")],
        True,
    ),
    (
        "product_summary_once",
        [("A-2000", 1, 155, 65.0, "41.94%"), ("A-500", 4, 277, 42.0, "15.16%"), ("B-500", 2, 195, 75.0, "38.46%")],
        True,
    ),
    ("flavor_summary", [("Apple", 7, 612, 107.0, 5, "17.48%"), ("Berry", 4, 390, 75.0, 4, "19.23%")], True),
    ("flavor_summary_once", [("Apple", 5, 432, 107.0, 5, "24.77%"), ("Berry", 2, 195, 75.0, 4, "38.46%")], True),
    (
        "batch_efficiency",
        [(1, "A-500", "op_a", 90, 60.0, 30.0, "Delayed"), (2, "A-500", "op_a", 60, 60.0, 0.0, "On Time"),
         (3, "B-500", "op_b", 110, 60.0, 50.0, "Delayed"), (4, "A-2000", "op_b", 155, 90.0, 65.0, "Delayed"),
         (5, "B-500", "op_a", 85, 60.0, 25.0, "Delayed"), (6, "A-500", "op_a", 72, 60.0, 12.0, "Delayed"),
         (7, "A-500", "op_c", 55, 60.0, -5.0, "Faster")],
        False,
    ),
    ("top_shift_by_downtime", [("Night Shift", 90.0)], True),
    ("top_batch_by_downtime", [(4, "A-2000", 65.0)], True),
    ("top_day_by_downtime", [(D1, 145.0)], True),
    ("forecast_batches_adjusted", [(2, 143, 2)], True),
    ("forecast_batches_adjusted_once", [(2, 89, 2)], True),
    ("busiest_day", [(D1, 4)], True),
    ("busiest_day_by_stops", [(D1, 6)], True),
    ("downtime_by_flavor", [("Apple", 107.0), ("Berry", 75.0)], True),
    ("downtime_by_product", [("B-500", 75.0), ("A-2000", 65.0), ("A-500", 42.0)], True),
    ("factor_frequency", [("f2", 3), ("f1", 1), ("f12", 1), ("f3", 1), ("f4", 1), ("f5", 1), ("f6", 1)], True),
    ("top_flavor_by_downtime", [("Apple", 107.0)], True),
    (
        "downtime_by_description",
        [("f6", 65.0), ("f2", 60.0), ("f4", 30.0), ("f12", 12.0), ("f1", 10.0), ("f3", 5.0), ("f5", 0.0)],
        True,
    ),
    ("most_produced_product", [("A-500",)], True),
    ("most_active_day", [("2024-03-01",)], True),
    ("most_produced_flavor", [("Apple",)], True),
    ("operator_activity", [("op_a", 4), ("op_b", 2), ("op_c", 1)], True),
    ("forecast_batches", [(7 / 3, 2)], True),
    ("forecast_downtime", [(36.4,)], True),
    ("forecast_downtime_daily", [(182 / 3,)], True),
    ("forecast_stops", [(2,)], True),
    ("forecast_stops_daily", [(3,)], True),
    ("forecast_top_cause", [("f6",)], True),
    ("next_day_forecast", [(2, 36.4, 2, "f6")], True),
    (
        "operator_error_breakdown",
        [("op_a", 2, "f2", 40.0, 2), ("op_a", 3, "f3", 5.0, 1), ("op_a", 5, "f5", 0.0, 1), ("op_b", 2, "f2", 20.0, 1)],
        True,
    ),
    ("shift_summary", [("Afternoon Shift", 2, 182, 62.0, 3), ("Morning Shift", 3, 205, 30.0, 3), ("Night Shift", 2, 240, 90.0, 3)], True),
]
