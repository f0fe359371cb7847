"""Streaming merges of workbook loads.

Loads are read with ``readStream`` and a declared schema.  Each micro-batch
writes only its own rows, reduced to the latest load per batch_id, as a delta
numbered by its epoch; a replayed epoch rewrites the same delta.  A compaction
folds the committed deltas into the current table: the newest committed
snapshot and the newer deltas are reduced once more (one shuffle on batch_id)
and written as the next snapshot, followed by the tables derived from it.  It
runs when a run has drained its input, and every ``compact_every`` epochs if
that is set, so a micro-batch costs work in proportion to its own rows rather
than to the whole table.

Because a later load wins by ``loaded_at`` and not by arrival, and reducing
is idempotent, the result is the same whatever the arrival order, however
often the stream is stopped and restarted, and equal to processing the whole
table at once.  Progress lives in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks import schemas
from lineworks.functions.clock import batch_minutes, utc_date
from lineworks.operators.current import current_batches, latest_downtime_rows, unpivot_stops
from lineworks.streaming.snapshots import _fs, committed_paths, read_version, write_version

# Files per micro-batch when reading a folder of loads.
DEFAULT_FILES_PER_TRIGGER = 64

# Workbooks can arrive long after newer ones; a file counts whatever its age.
MAX_FILE_AGE = "36500d"

Reducer = Callable[[DataFrame], DataFrame]
Derived = Sequence[tuple[str, Reducer]]


def _read_loads(spark: SparkSession, path: str, schema, files_per_trigger: int) -> DataFrame:
    """Stream a table's files; a table stored as one file streams from its folder."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", MAX_FILE_AGE)
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def source_root(spark: SparkSession, source: str, root: str) -> str:
    """Where to merge ``source``: ``root``, or for a single file a folder per version of it.

    A folder of loads only gains files.  A table stored as one file is replaced
    as a whole, which a stream that has read the old file would not notice.
    """
    path, fs = _fs(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        status = fs.getFileStatus(path)
        return f"{root}/file-{status.getLen()}-{status.getModificationTime()}"
    return root


def _run(stream: DataFrame, root: str, process, name: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.queryName(f"{name}_{abs(hash(root)) % 10**8}").start()
    if available_now:
        query.awaitTermination()
    return query


def compact(
    spark: SparkSession, root: str, schema, reduce: Reducer, derived: Derived = ()
) -> DataFrame | None:
    """Fold committed deltas into the current table under ``root``; return it.

    The new snapshot takes the number of the newest delta it holds, so
    deltas at or below a snapshot's number are already inside it.  Derived
    tables (name, function of the current table) are written under the same
    number from the stored snapshot, and a snapshot whose derived tables are
    missing, say after a crash, gets them on the next call.
    """
    current = f"{root}/current"
    snapshots = committed_paths(spark, current)
    base = max(snapshots) if snapshots else None
    deltas = committed_paths(spark, f"{root}/deltas")
    fresh = sorted(d for d in deltas if base is None or d > base)
    if fresh:
        paths = ([snapshots[base]] if base is not None else []) + [deltas[d] for d in fresh]
        write_version(reduce(spark.read.schema(schema).parquet(*paths)), current, fresh[-1])
        base = fresh[-1]
    if base is None:
        return None
    table = read_version(spark, current, schema=schema)
    for name, build in derived:
        if base not in committed_paths(spark, f"{root}/{name}"):
            write_version(build(table), f"{root}/{name}", base)
    return table


def _merge_stream(
    spark: SparkSession,
    source: str,
    root: str,
    name: str,
    schema,
    reduce: Reducer,
    files_per_trigger: int,
    compact_every: int | None,
    incoming: Callable[[DataFrame, int], DataFrame] = lambda batch, epoch: batch,
    derived: Derived = (),
) -> DataFrame | None:
    """Run the delta-writing stream over ``source``, then compact."""

    def process(batch: DataFrame, epoch: int) -> None:
        write_version(reduce(incoming(batch, epoch)), f"{root}/deltas", epoch)
        if compact_every and epoch % compact_every == compact_every - 1:
            compact(batch.sparkSession, root, schema, reduce, derived)

    _run(_read_loads(spark, source, schema, files_per_trigger), root, process, name)
    return compact(spark, root, schema, reduce, derived)


def merge_batch_loads(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    compact_every: int | None = None,
) -> DataFrame:
    """Upsert streamed batch-sheet loads into the current batch table under ``root``."""
    schema = schemas.BATCHES
    table = _merge_stream(
        spark, source, root, "merge_batch_loads", schema, current_batches, files_per_trigger, compact_every
    )
    return table if table is not None else spark.createDataFrame([], schema)


def merge_downtime_loads(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    compact_every: int | None = None,
) -> DataFrame:
    """Upsert streamed downtime-sheet loads into the current downtime table.

    Rows without a batch_id cannot be merged and go to ``root/quarantine``.
    """
    schema = schemas.DOWNTIME_WIDE

    def incoming(batch: DataFrame, epoch: int) -> DataFrame:
        write_version(batch.where(F.col("batch_id").isNull()), f"{root}/quarantine", epoch)
        return batch.where(F.col("batch_id").isNotNull())

    table = _merge_stream(
        spark, source, root, "merge_downtime_loads", schema, latest_downtime_rows, files_per_trigger,
        compact_every, incoming,
    )
    return table if table is not None else spark.createDataFrame([], schema)


def stream_daily_production(
    spark: SparkSession,
    source: str,
    root: str,
    max_lag_days: int = 14,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    compact_every: int | None = None,
) -> DataFrame:
    """Daily batch counts and production minutes kept current as loads stream in.

    Rows loaded more than ``max_lag_days`` after their production day (or
    without a day) are dropped and counted per micro-batch under ``root/late``.
    A reloaded batch replaces its earlier on-time version in the totals.
    """
    schema = schemas.BATCHES

    def on_time_rows(batch: DataFrame, epoch: int) -> DataFrame:
        lag = F.date_diff(utc_date("loaded_at"), F.col("production_date"))
        on_time = F.coalesce(lag <= max_lag_days, F.lit(False))
        late = batch.where(~on_time).agg(F.count(F.lit(1)).alias("late_rows"))
        write_version(late.withColumn("epoch", F.lit(epoch)), f"{root}/late", epoch)
        return batch.where(on_time)

    def daily(current: DataFrame) -> DataFrame:
        return current.groupBy("production_date").agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.sum(batch_minutes("start_time", "end_time")).cast("bigint").alias("production_minutes"),
        )

    _merge_stream(
        spark, source, root, "stream_daily_production", schema, current_batches, files_per_trigger,
        compact_every, on_time_rows, [("daily", daily)],
    )
    out_schema = "production_date date, batch_count bigint, production_minutes bigint"
    result = read_version(spark, f"{root}/daily")
    return result if result is not None else spark.createDataFrame([], out_schema)


def stream_factor_downtime(
    spark: SparkSession,
    source: str,
    root: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    compact_every: int | None = None,
) -> DataFrame:
    """Downtime minutes and stops per cause, kept current as downtime loads stream in.

    A reload of a batch replaces its earlier stops in the totals.
    """
    schema = schemas.DOWNTIME_WIDE

    def totals(current: DataFrame) -> DataFrame:
        return unpivot_stops(current).groupBy("factor_id").agg(
            F.sum("downtime_minutes").alias("downtime_minutes"),
            F.count(F.lit(1)).alias("stop_count"),
        )

    _merge_stream(
        spark, source, root, "stream_factor_downtime", schema, latest_downtime_rows, files_per_trigger,
        compact_every, lambda batch, epoch: batch.where(F.col("batch_id").isNotNull()), [("totals", totals)],
    )
    result = read_version(spark, f"{root}/totals")
    return result if result is not None else spark.createDataFrame([], "factor_id int, downtime_minutes double, stop_count bigint")
