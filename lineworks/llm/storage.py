"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lineworks.sources.tables import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses, under the session's checkpoint folder."""
    base = shared_folder(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by driver and executors")
    return f"{base.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new shared table and read it back.

    The stored table cuts the lineage: a lost executor costs a read of the
    table, not a second run of the steps before it.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
