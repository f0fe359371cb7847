"""Prepared tables written once per version of the input and reused.

Deriving current versions and stops from the raw loads costs a shuffle of the
largest tables.  Reports therefore read ``stops`` and ``batch_details`` from
the shared folder, written the first time they are needed for a given input.
The folder name carries a fingerprint of the input files (path, size and
modification time) and of the derivation, so changed inputs or rules get fresh
tables and stale ones are never read.  Each write is an attempt in a folder of
its own and counts once it is complete, so a broken-off write is never read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lineworks.streaming.snapshots import committed_versions, read_version, write_version

# Raise this when the rules that derive prepared tables change.
DERIVATION = 3

FILE_STATUS = re.compile(r"path=(.*?); isDirectory=(true|false);(?: length=(\d+);)?.*?modification_time=(\d+)")


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash of every file under ``paths``: its path, length and modification time.

    Each folder is listed in one call, however many files it holds.
    """
    digest, waiting = hashlib.sha1(f"derivation {DERIVATION}".encode()), sorted(paths, reverse=True)
    while waiting:
        path = waiting.pop()
        jvm, p, fs = _hadoop(spark, path)
        if not fs.exists(p):
            digest.update(f"missing:{path}".encode())
            continue
        for entry in sorted(FILE_STATUS.findall(jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(p)))):
            if entry[1] == "true":
                waiting.append(entry[0])
            else:
                digest.update("|".join(entry).encode())
    return digest.hexdigest()[:16]


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """The table at ``path``, writing ``build()`` there first if no complete copy exists."""
    stored = read_version(spark, path)
    if stored is None:
        write_version(build(), path, 0)
        stored = read_version(spark, path)
    return stored


def replace_table(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``root`` and return the stored table.

    ``streaming.snapshots.read_version(spark, root)`` reads the newest version.
    """
    versions = committed_versions(spark, root)
    write_version(df, root, versions[-1] + 1 if versions else 0)
    return read_version(spark, root)
