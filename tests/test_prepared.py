"""Prepared tables: complete copies only, replaced on a rerun; streams read old and replaced files."""

import os
import time

from pyspark.sql import functions as F

from lineworks import jobs
from lineworks.functions.clock import is_clock_text
from lineworks.sources import prepared
from lineworks.streaming.merge import merge_batch_loads, source_root
from lineworks.streaming.snapshots import read_version


def test_a_broken_off_write_is_not_read(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(3).write.parquet(f"{path}/v=000000000000-brokenoff")
    os.remove(f"{path}/v=000000000000-brokenoff/_SUCCESS")
    assert prepared.materialize(spark, lambda: spark.range(100).toDF("id"), path).count() == 100
    assert prepared.materialize(spark, lambda: spark.range(5).toDF("id"), path).count() == 100


def test_a_rerun_replaces_the_table(spark, tmp_path):
    root = f"{tmp_path}/table"
    prepared.replace_table(spark, spark.range(3).toDF("id"), root)
    assert prepared.replace_table(spark, spark.range(7).toDF("id"), root).count() == 7
    assert read_version(spark, root).count() == 7


def test_fingerprint_follows_files_and_derivation(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/input"
    spark.range(3).withColumn("x", F.lit(1)).write.partitionBy("id").parquet(path)
    first = prepared.input_fingerprint(spark, [path])
    assert prepared.input_fingerprint(spark, [path]) == first
    monkeypatch.setattr(prepared, "DERIVATION", prepared.DERIVATION + 1)
    assert prepared.input_fingerprint(spark, [path]) != first
    monkeypatch.undo()
    spark.range(1).withColumn("x", F.lit(2)).write.mode("append").partitionBy("id").parquet(path)
    assert prepared.input_fingerprint(spark, [path]) != first


def _loads(spark, data_dir, keep):
    return spark.read.parquet(f"{data_dir}/sf0.001/batches.parquet").where(F.col("batch_id") % 3 == keep).limit(20).coalesce(1)


def test_old_files_that_arrive_late_are_merged(spark, data_dir, tmp_path):
    source, root = f"{tmp_path}/loads", f"{tmp_path}/merged"
    _loads(spark, data_dir, 0).write.parquet(source)
    before = merge_batch_loads(spark, source, root).count()
    known = set(os.listdir(source))
    _loads(spark, data_dir, 1).write.mode("append").parquet(source)
    old = time.time() - 10 * 86400
    for name in set(os.listdir(source)) - known:
        os.utime(f"{source}/{name}", (old, old))
    ids = {r.batch_id % 3 for r in merge_batch_loads(spark, source, root).select("batch_id").collect()}
    assert before > 0
    assert ids == {0, 1}


def test_a_replaced_single_file_starts_a_new_merge(spark, tmp_path):
    path = f"{tmp_path}/table.parquet"
    with open(path, "w") as f:
        f.write("a")
    first = source_root(spark, path, "root")
    with open(path, "w") as f:
        f.write("ab")
    assert source_root(spark, path, "root") != first
    assert source_root(spark, str(tmp_path), "root") == "root"


def test_clock_text_ends_with_the_seconds(spark):
    rows = spark.createDataFrame([("10:00:00",), ("10:00:00\n",)], "t string").select(is_clock_text("t").alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False]


def test_prepare_batches_twice_gives_one_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert jobs.prepare_batches(spark, folder).count() == jobs.prepare_batches(spark, folder).count()
