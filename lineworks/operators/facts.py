"""Prepared batch table and ``batch_facts``, the base of all line reports.

``batch_facts`` reduces stops to one row per batch *before* joining them to
the batches, so every report by day, operator, product, flavor or shift is a
single aggregation over one row per batch.  Reports that the original scripts
computed on a batch-to-stop join ("counted once per stop") are reproduced with
a weight instead of a fan-out join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.clock import clock_seconds, minutes_between, shift_at
from lineworks.operators.current import current_batches, latest_downtime_rows, parts_for
from lineworks.schemas import FACTOR_COLUMNS
from lineworks.plans.sql_fragments import BASE

PREPARED_COLUMNS = [
    "batch_id",
    "production_date",
    "product",
    "operator",
    "start_time",
    "end_time",
]


def prepare_batches(batches: DataFrame, *more: str, parts: int | None = None) -> DataFrame:
    """Current batches with ``batch_minutes`` and ``shift`` added, after any further columns named.

    Both read the clock times as seconds from a step of their own, so each text is parsed once.
    """
    clock = [clock_seconds(c).alias(f"_{c}") for c in ("start_time", "end_time")]
    return current_batches(batches, parts).select(*PREPARED_COLUMNS, *more, *clock).select(
        *PREPARED_COLUMNS,
        *more,
        minutes_between("_start_time", "_end_time").alias("batch_minutes"),
        shift_at("_start_time").alias("shift"),
    )


def stops_per_batch(stops: DataFrame) -> DataFrame:
    """Per batch_id with stops: ``stop_count`` and ``downtime_minutes``."""
    return stops.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.sum("downtime_minutes").alias("downtime_minutes"),
    )


def stops_per_batch_wide(downtime_rows: DataFrame, factor_columns: list[str] = FACTOR_COLUMNS) -> DataFrame:
    """Per batch_id: ``stop_count`` and ``downtime_minutes`` straight from wide rows.

    Counts and sums the filled cells of each row, then adds up the (normally
    single) current rows of a batch.  Unlike an unpivot followed by a
    grouping, this keeps the batch_id partitioning of the current-version
    window, so no shuffle is added.  Batches whose rows have no filled cell get
    no row, as they have no stops.
    """
    cells = [F.col(c) for c in factor_columns]
    filled = sum((c.isNotNull().cast("int") for c in cells), F.lit(0))
    minutes = sum((F.coalesce(c, F.lit(0.0)) for c in cells), F.lit(0.0))
    per_row = downtime_rows.select("batch_id", filled.alias("_n"), minutes.alias("_m"))
    return (
        per_row.groupBy("batch_id")
        .agg(F.sum("_n").cast("bigint").alias("stop_count"), F.sum("_m").alias("downtime_minutes"))
        .where(F.col("stop_count") > 0)
    )


FACT_COLUMNS = [
    "batch_id",
    "production_date",
    "product",
    "operator",
    "batch_minutes",
    "shift",
    "stop_count",
    "downtime_minutes",
]


def batch_details(batches: DataFrame, downtime_wide: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """One row per current batch: workbook and clock times beside the columns of ``batch_facts``.

    ``stop_count`` is 0 and ``downtime_minutes`` null for a batch without stops.
    Stops of batch numbers that have no batch row are left out.  Both sides
    come out of their current-version windows partitioned on batch_id, so the
    left join needs no further shuffle.  A stored ``stops`` table may be given
    instead of deriving the stops from ``downtime_wide``.
    """
    parts = parts_for(batches, downtime_wide)
    if stops is None:
        per_batch = stops_per_batch_wide(latest_downtime_rows(downtime_wide, parts))
    else:
        per_batch = stops_per_batch(stops)
    return prepare_batches(batches, "source_file", parts=parts).join(per_batch, "batch_id", "left").withColumn(
        "stop_count", F.coalesce(F.col("stop_count"), F.lit(0)).cast("bigint")
    )


def batch_facts(batches: DataFrame, downtime_wide: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """One row per current batch with duration, shift, stop count and downtime (see ``batch_details``)."""
    return batch_details(batches, downtime_wide, stops).select(*FACT_COLUMNS)


def line_of(source_file: str = "source_file") -> F.Column:
    """Plant and line of a workbook path: what comes before its second slash."""
    return F.substring_index(source_file, "/", 2)


def flavor_pairs(products: DataFrame) -> DataFrame:
    """Distinct (product, flavor) pairs of the product sheet."""
    return products.select("product", "flavor").distinct()


def once_per_stop(weighted: str = "stop_count") -> F.Column:
    """Weight that counts a batch once per stop, or once when it has none."""
    return F.greatest(F.col(weighted), F.lit(1))


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

PREPARE_BATCHES_SQL = f"{BASE} SELECT * FROM prep"

BATCH_FACTS_SQL = f"""{BASE}
        SELECT b.batch_id, b.production_date, b.product, b.operator, b.batch_minutes, b.shift,
               CAST(count(s.batch_id) AS BIGINT) AS stop_count, sum(s.downtime_minutes) AS downtime_minutes
        FROM prep b LEFT JOIN stops s ON s.batch_id = b.batch_id
        GROUP BY ALL"""
