"""The prepared batch table, kept current as workbooks are loaded.

Loads form runs, one per UTC date.  A refresh takes every load that is newer than
what the table holds, however many runs that is, in one pass: new batches are
added, reloaded ones replaced, and each run is logged.  A load that is already in
the table changes nothing, so a refresh can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import batch_minutes, shift_of, utc_date
from lineworks.plans.quality import VERSION_COLUMNS
from lineworks.streaming.snapshots import committed_versions, read_version, write_version

_COUNTS = ["new_batches", "changed_batches", "unchanged_batches"]


def newer_versions(held: DataFrame | None, batches: DataFrame) -> DataFrame:
    """Each batch's last row of every run, and the held row, with the row ``before`` it.

    ``run_date`` is null for rows that the table holds already.  Loads no newer
    than the held row are left out.
    """
    row = F.struct(*VERSION_COLUMNS).alias("row")
    runs = batches.groupBy("batch_id", utc_date("loaded_at").alias("run_date")).agg(
        F.max_by(row, "loaded_at").alias("row"), F.max("loaded_at").alias("loaded_at")
    )
    if held is not None:
        runs = runs.unionByName(held.select("batch_id", F.lit(None).cast("date").alias("run_date"), row, "loaded_at"))
    batch = Window.partitionBy("batch_id")
    held_at = F.max(F.when(F.col("run_date").isNull(), F.col("loaded_at"))).over(batch)
    newer = runs.withColumn("held_at", held_at).where("run_date is null or held_at is null or loaded_at > held_at")
    return newer.drop("held_at").withColumn("before", F.lag("row").over(batch.orderBy("loaded_at")))


def run_log(versions: DataFrame, log: DataFrame | None) -> DataFrame:
    """Per run the new, changed and unchanged batches, and all held after it.

    A date that is loaded in several goes adds up to one run.
    """
    known = F.col("before").isNotNull()
    same = F.col("row") == F.col("before")  # compares null fields as equal
    runs = versions.where("run_date is not null").groupBy("run_date").agg(
        F.count_if(~known).alias("new_batches"),
        F.count_if(known & ~same).alias("changed_batches"),
        F.count_if(known & same).alias("unchanged_batches"),
    )
    if log is not None:
        runs = runs.unionByName(log.select("run_date", *_COUNTS)).groupBy("run_date").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    # one row per day with loads
    return runs.withColumn("total_batches", F.sum("new_batches").over(Window.orderBy("run_date")))


def current_table(versions: DataFrame) -> DataFrame:
    """The newest row of each batch with its duration and shift, and when it was loaded."""
    newest = versions.groupBy("batch_id").agg(F.max_by("row", "loaded_at").alias("row"), F.max("loaded_at").alias("loaded_at"))
    return newest.select(
        "batch_id", "row.*", batch_minutes("row.start_time", "row.end_time").alias("batch_minutes"),
        shift_of("row.start_time").alias("shift"), "loaded_at",
    )


def prepared_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """The prepared batch table under ``root`` after its last complete refresh."""
    done = committed_versions(spark, f"{root}/log")
    held = read_version(spark, f"{root}/batches", before=done[-1] + 1) if done else None
    return held.drop("loaded_at") if held is not None else None


def refresh_prepared_batches(spark: SparkSession, batches: DataFrame, root: str, rebuild: bool = False) -> DataFrame:
    """Bring the table under ``root`` up to date with ``batches``; return the log of all runs.

    The log is written last and under the table's version number, so a refresh
    that broke off is taken up again from the version before it.  ``rebuild``
    starts from an empty table and log.
    """
    done = committed_versions(spark, f"{root}/log")
    # versions of refreshes that broke off count here, so that their numbers are not used again
    tried = committed_versions(spark, f"{root}/batches")
    version = max([*done, *tried], default=-1) + 1
    held = log = None
    if done and not rebuild:
        held = read_version(spark, f"{root}/batches", before=done[-1] + 1)
        log = read_version(spark, f"{root}/log")
    versions = newer_versions(held, batches)
    write_version(current_table(versions), f"{root}/batches", version)
    write_version(run_log(versions, log), f"{root}/log", version)
    return read_version(spark, f"{root}/log")


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the log of a table refreshed from nothing holds.

REFRESH_PREPARED_BATCHES_SQL = """
        WITH r AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS run_date FROM batches
                   QUALIFY row_number() OVER (PARTITION BY batch_id, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) ORDER BY loaded_at DESC) = 1),
        v AS (SELECT run_date, concat_ws('|', coalesce(production_date::VARCHAR, '~'), coalesce(product, '~'), coalesce(operator, '~'),
                                         coalesce(start_time, '~'), coalesce(end_time, '~')) AS v,
                     lag(v) OVER (PARTITION BY batch_id ORDER BY run_date) AS before FROM r),
        c AS (SELECT run_date, count(*) FILTER (before IS NULL) AS new_batches, count(*) FILTER (before <> v) AS changed_batches,
                     count(*) FILTER (before = v) AS unchanged_batches FROM v GROUP BY 1)
        SELECT *, CAST(sum(new_batches) OVER (ORDER BY run_date) AS BIGINT) AS total_batches FROM c"""
