"""Declared schemas of the line tables as loaded from the workbooks."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Number of downtime-cause columns in the downtime sheet: factor_1 ... factor_12.
FACTOR_COUNT = 12
FACTOR_COLUMNS = [f"factor_{i}" for i in range(1, FACTOR_COUNT + 1)]

BATCHES = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("production_date", DateType()),
        StructField("product", StringType()),
        StructField("operator", StringType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

DOWNTIME_WIDE = StructType(
    [StructField("batch_id", LongType())]
    + [StructField(c, DoubleType()) for c in FACTOR_COLUMNS]
    + [StructField("source_file", StringType()), StructField("loaded_at", TimestampType())]
)

PRODUCTS = StructType(
    [
        StructField("product", StringType()),
        StructField("flavor", StringType()),
        StructField("min_batch_minutes", DoubleType()),
    ]
)

FACTORS = StructType(
    [
        StructField("factor_id", IntegerType()),
        StructField("description", StringType()),
        StructField("operator_error", StringType()),
    ]
)

STOPS = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("factor_id", IntegerType()),
        StructField("downtime_minutes", DoubleType()),
    ]
)

LINE_TABLES = {
    "batches": BATCHES,
    "downtime_wide": DOWNTIME_WIDE,
    "products": PRODUCTS,
    "factors": FACTORS,
}

BATCH_OUTPUT = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("good_units", LongType()),
        StructField("rejected_units", LongType()),
    ]
)

LINE_CALENDAR = StructType(
    [
        StructField("plan_id", LongType()),
        StructField("line", StringType()),
        StructField("production_date", DateType()),
        StructField("scheduled_minutes", IntegerType()),
    ]
)

PRODUCT_SPEEDS = StructType([StructField("product", StringType()), StructField("units_per_minute", DoubleType())])

# Bottle counts, scheduled time and rated speeds, kept beside the workbooks' tables.
OUTPUT_TABLES = {
    "batch_output": BATCH_OUTPUT,
    "line_calendar": LINE_CALENDAR,
    "product_speeds": PRODUCT_SPEEDS,
}
