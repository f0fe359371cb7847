"""Scans and sinks for the line tables.

Tables are read from Parquet with their declared schema, so a wrong column type
fails at the scan rather than deep inside a report.  Written tables never
replace existing data: each run of a job writes into a new folder of its own
(``run_folder``), so a rerun neither appends duplicates nor removes an earlier
run's output.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lineworks import schemas


@dataclass(frozen=True)
class LineTables:
    """The four raw line tables: batch, downtime, product and cause sheets."""

    batches: DataFrame
    downtime_wide: DataFrame
    products: DataFrame
    factors: DataFrame


def scan_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read one stored table; with a schema, columns are selected and typed by it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_line_tables(spark: SparkSession, folder: str) -> LineTables:
    """Read batches, downtime_wide, products and factors from ``folder``."""
    return LineTables(
        **{
            name: scan_table(spark, table_path(folder, name), schema)
            for name, schema in schemas.LINE_TABLES.items()
        }
    )


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The line tables with the columns and types they are stored with, for checks."""
    return {name: scan_table(spark, table_path(folder, name)) for name in schemas.LINE_TABLES}


def output_root(spark: SparkSession, folder: str, job: str) -> str:
    """Shared output folder for a job run over the tables in ``folder``.

    Lives under the cluster's ``spark.checkpoint.dir`` so every executor can
    reach it; one sub-folder per input folder and job keeps runs apart.
    """
    base = shared_folder(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    location = folder if "://" in folder else os.path.abspath(folder)
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/lineworks/{tag}/{job}"


def run_folder(spark: SparkSession, folder: str, job: str) -> str:
    """A new folder for one run of ``job``: its output root plus the run's time and id."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark, folder, job)}/run={stamp}-{uuid.uuid4().hex[:8]}"


def shared_folder(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from the session settings.

    On a cluster, ``spark.checkpoint.dir`` must name a folder that every
    executor reaches; it is only ever read here.  A session in local mode that
    names none runs on this one machine, so a new folder on it is shared by
    all of its executors; that folder becomes the session's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    try:
        context = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None
    base = context.getCheckpointDir()
    if not base and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="lineworks-"))
        base = context.getCheckpointDir()
    return base


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Write a table as Parquet.

    By default an existing table at ``path`` is an error rather than being
    replaced; ``append`` adds rows, and ``overwrite`` must be asked for.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the stored table, cutting lineage."""
    write_table(df, path)
    return spark.read.parquet(path)
