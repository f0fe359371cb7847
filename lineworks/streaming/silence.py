"""Lines that have sent no workbook for too long, from the stream of loads.

The state is one row per line and load, small beside the loads themselves.  After every
micro-batch the silences are derived from it anew, so an open silence is reported as soon
as it passes the limit, gets its end when the next load arrives, and goes away when a late
load falls into it.  Arrival order, stops and restarts don't change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks import schemas
from lineworks.operators.facts import line_of
from lineworks.streaming.merge import DEFAULT_FILES_PER_TRIGGER, _read_loads, _run, compact
from lineworks.streaming.snapshots import read_version, write_version

_LOADS = "line string, loaded_at timestamp"
_SILENCES = "line string, silent_from timestamp, silent_to timestamp, silent_days double"


def silences(loads: DataFrame, max_silence_days: float) -> DataFrame:
    """Gaps of more than ``max_silence_days`` after a line's loads; the last one is open, up to the latest load of all."""
    following = F.lead("loaded_at").over(Window.partitionBy("line").orderBy("loaded_at"))
    latest = F.broadcast(loads.agg(F.max("loaded_at").alias("latest")))  # one row
    gaps = loads.select("line", F.col("loaded_at").alias("silent_from"), following.alias("silent_to")).crossJoin(latest)
    days = (F.unix_micros(F.coalesce("silent_to", "latest")) - F.unix_micros("silent_from")) / F.lit(86_400_000_000)
    return gaps.withColumn("silent_days", days).where(F.col("silent_days") > max_silence_days).drop("latest")


def silent_lines(
    spark: SparkSession, source: str, root: str, max_silence_days: float = 10, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the batch sheet's loads and keep the silences of each line current under ``root/silences``."""
    derived = [("silences", lambda loads: silences(loads, max_silence_days))]

    def process(batch: DataFrame, epoch: int) -> None:
        loads = batch.select(line_of().alias("line"), "loaded_at").distinct()
        write_version(loads, f"{root}/deltas", epoch)
        compact(batch.sparkSession, root, _LOADS, DataFrame.distinct, derived)

    _run(_read_loads(spark, source, schemas.BATCHES, files_per_trigger), root, process, "silent_lines")
    compact(spark, root, _LOADS, DataFrame.distinct, derived)  # after a stop between a delta and its result
    result = read_version(spark, f"{root}/silences")
    return result if result is not None else spark.createDataFrame([], _SILENCES)


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what is reported once all loads have streamed.

SILENT_LINES_SQL = """
        WITH l AS (SELECT DISTINCT regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS line, loaded_at FROM batches),
        n AS (SELECT line, loaded_at, lead(loaded_at) OVER (PARTITION BY line ORDER BY loaded_at) AS nxt, (SELECT max(loaded_at) FROM l) AS latest FROM l),
        d AS (SELECT line, loaded_at AS silent_from, nxt AS silent_to, (epoch_us(coalesce(nxt, latest)) - epoch_us(loaded_at)) / 86400e6 AS silent_days FROM n)
        SELECT * FROM d WHERE silent_days > 10"""
