"""Epoch-versioned snapshots of a table maintained by a streaming query.

Each write of version ``n`` goes to a new attempt folder ``v=<n>-<id>``; it
counts once its ``_SUCCESS`` marker exists.  A micro-batch replayed after a
failure writes a fresh attempt beside the abandoned one, and because a replay
sees the same input it holds the same rows, so readers may take any committed
attempt of a version.  Nothing is overwritten or deleted: a restart neither
loses nor repeats loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Version -> folder of one committed attempt, for every committed version under ``root``."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return {}
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    found: dict[int, str] = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(VERSION_PREFIX) or not fs.exists(hadoop_path(status.getPath(), "_SUCCESS")):
            continue
        version = int(name[len(VERSION_PREFIX):].split("-")[0])
        candidate = status.getPath().toString()
        if version not in found or candidate < found[version]:
            found[version] = candidate
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` with a committed attempt, ascending."""
    return sorted(committed_paths(spark, root))


def read_version(spark: SparkSession, root: str, before: int | None = None, schema=None) -> DataFrame | None:
    """The newest committed version (below ``before`` if given), or None."""
    paths = committed_paths(spark, root)
    versions = sorted(v for v in paths if before is None or v < before)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(paths[versions[-1]])


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as a new attempt of ``version`` under ``root``."""
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{VERSION_PREFIX}{version:012d}-{uuid.uuid4().hex[:12]}")
