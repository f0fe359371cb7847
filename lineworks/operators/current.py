"""Current versions of reloaded rows, and the long stops table.

Workbooks are sometimes loaded again with edits, and batches can arrive weeks
late in another week's workbook.  The current version of a batch is its row
from the latest load.  Both selections shuffle the rows once on ``batch_id``,
into parts of a bounded size, before anything sorts or collects them.  So the
memory of a task depends neither on the size of the tables nor on how many rows
an input file holds in one piece.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.schemas import FACTOR_COLUMNS
from lineworks.plans.sql_fragments import BASE


#: Loaded rows that a task gets on average after the shuffle on ``batch_id``.
ROWS_A_PART = 200_000


def parts_for(*tables: DataFrame) -> int:
    """In how many parts to shuffle the largest of some tables."""
    return max(1, *(math.ceil(t.count() / ROWS_A_PART) for t in tables))


def current_batches(batches: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per batch_id: its row with the latest ``loaded_at``.

    Rows of one batch with the same ``loaded_at`` are equal copies, so taking
    any one of them is deterministic.  Tables shuffled into equally many
    ``parts`` are joined on batch_id without another shuffle.
    """
    latest_first = Window.partitionBy("batch_id").orderBy(F.col("loaded_at").desc())
    return (
        batches.repartition(parts or parts_for(batches), "batch_id")
        .withColumn("_load_rank", F.row_number().over(latest_first))
        .where(F.col("_load_rank") == 1)
        .drop("_load_rank")
    )


def latest_downtime_rows(downtime_wide: DataFrame, parts: int | None = None) -> DataFrame:
    """Distinct downtime rows holding their batch_id's latest ``loaded_at``.

    Rows with a null batch_id belong to no batch and are dropped.  Exact
    copies are collapsed before the rank, which keeps every distinct row tied
    at the latest load: a group of copies, however large, is one row of a hash
    table and never reaches the window.  ``parts`` is as in ``current_batches``.
    """
    latest_first = Window.partitionBy("batch_id").orderBy(F.col("loaded_at").desc())
    return (
        downtime_wide.where(F.col("batch_id").isNotNull())
        .repartition(parts or parts_for(downtime_wide), "batch_id")
        .distinct()
        .withColumn("_load_rank", F.rank().over(latest_first))
        .where(F.col("_load_rank") == 1)
        .drop("_load_rank")
    )


def unpivot_stops(downtime_rows: DataFrame, factor_columns: list[str] = FACTOR_COLUMNS) -> DataFrame:
    """Wide downtime rows to one row per filled cell: batch_id, factor_id, minutes.

    Null cells give no row; zero and negative minutes are kept as recorded.
    The cause id is the number in the column name (``factor_7`` is cause 7).
    This is a shuffle-free ``Expand``.
    """
    long = downtime_rows.select("batch_id", *factor_columns).unpivot(
        ids=["batch_id"],
        values=factor_columns,
        variableColumnName="_factor_column",
        valueColumnName="downtime_minutes",
    )
    return long.where(F.col("downtime_minutes").isNotNull()).select(
        "batch_id",
        F.regexp_extract("_factor_column", r"(\d+)$", 1).cast("int").alias("factor_id"),
        F.col("downtime_minutes").cast("double").alias("downtime_minutes"),
    )


def stops_of(downtime_wide: DataFrame) -> DataFrame:
    """The stops table: every filled cell of the current downtime rows."""
    return unpivot_stops(latest_downtime_rows(downtime_wide))


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

PREPARE_STOPS_SQL = f"{BASE} SELECT * FROM stops"
