"""Streaming merges give the batch answer whatever the arrival order or restarts."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from lineworks.functions.clock import batch_minutes, utc_date
from lineworks.operators.current import current_batches, latest_downtime_rows, stops_of
from lineworks.streaming import merge
from tests.compare import compare


def _split(spark, source, target, parts):
    spark.read.parquet(source).repartition(parts, "source_file").write.mode("overwrite").parquet(target)
    return sorted(glob.glob(f"{target}/*.parquet"))


def _feed(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def _rows(df):
    return df.collect(), df.columns


@pytest.fixture(scope="module")
def parts(spark, data_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("parts")
    return {
        table: _split(spark, f"{data_dir}/sf0.001/{table}.parquet", str(base / table), 6)
        for table in ("batches", "downtime_wide")
    }


@pytest.mark.parametrize("order", ["forward", "reversed"])
def test_merge_batch_loads_restarts(spark, parts, tmp_path, order):
    files = parts["batches"] if order == "forward" else parts["batches"][::-1]
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(files[:2], src)
    merge.merge_batch_loads(spark, src, root, files_per_trigger=1)
    _feed(files[2:], src)
    merge.merge_batch_loads(spark, src, root, files_per_trigger=1)
    result = merge.merge_batch_loads(spark, src, root, files_per_trigger=1)  # nothing new: same table
    expected = current_batches(spark.read.parquet(*parts["batches"]))
    assert compare(*_rows(result), *_rows(expected.select(*result.columns))) is None


def test_merge_downtime_loads_restarts(spark, parts, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    files = parts["downtime_wide"]
    _feed(files[3:], src)
    merge.merge_downtime_loads(spark, src, root, files_per_trigger=2)
    _feed(files[:3], src)
    result = merge.merge_downtime_loads(spark, src, root, files_per_trigger=2)
    expected = latest_downtime_rows(spark.read.parquet(*files))
    assert compare(*_rows(result), *_rows(expected.select(*result.columns))) is None
    quarantined = spark.read.parquet(f"{root}/quarantine/*").count()
    assert quarantined == spark.read.parquet(*files).where(F.col("batch_id").isNull()).count()


def test_stream_daily_production(spark, parts, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    files = parts["batches"]
    _feed(files[::2], src)
    merge.stream_daily_production(spark, src, root, files_per_trigger=1)
    _feed(files[1::2], src)
    result = merge.stream_daily_production(spark, src, root, files_per_trigger=1)
    rows = spark.read.parquet(*files)
    on_time = rows.where(F.date_diff(utc_date("loaded_at"), F.col("production_date")) <= 14)
    expected = current_batches(on_time).groupBy("production_date").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.sum(batch_minutes("start_time", "end_time")).cast("bigint").alias("production_minutes"),
    )
    assert compare(*_rows(result), *_rows(expected)) is None
    late = spark.read.parquet(f"{root}/late/*").agg(F.sum("late_rows")).first()[0]
    assert late == rows.count() - on_time.count()


def test_stream_factor_downtime(spark, parts, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    files = parts["downtime_wide"]
    _feed(files[::-1][:4], src)
    merge.stream_factor_downtime(spark, src, root, files_per_trigger=1)
    _feed(files, src)
    result = merge.stream_factor_downtime(spark, src, root, files_per_trigger=1)
    expected = stops_of(spark.read.parquet(*files)).groupBy("factor_id").agg(
        F.sum("downtime_minutes").alias("downtime_minutes"), F.count(F.lit(1)).alias("stop_count")
    )
    assert compare(*_rows(result), *_rows(expected)) is None


def test_periodic_compaction_gives_the_same_table(spark, parts, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(parts["batches"], src)
    result = merge.merge_batch_loads(spark, src, root, files_per_trigger=1, compact_every=2)
    expected = current_batches(spark.read.parquet(*parts["batches"]))
    assert compare(*_rows(result), *_rows(expected.select(*result.columns))) is None
    # each micro-batch wrote only its own rows, reduced to one per batch_id
    for delta in glob.glob(f"{root}/deltas/v=*"):
        rows = spark.read.parquet(delta)
        assert rows.count() == rows.select("batch_id").distinct().count()


def test_missing_derived_table_is_rebuilt(spark, parts, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    _feed(parts["batches"], src)
    first = merge.stream_daily_production(spark, src, root, files_per_trigger=2).collect()
    # as if the run had stopped after the snapshot but before the daily totals
    for marker in glob.glob(f"{root}/daily/v=*/_SUCCESS"):
        os.remove(marker)
    again = merge.stream_daily_production(spark, src, root, files_per_trigger=2)
    assert compare(*_rows(again), first, again.columns) is None
