"""Current batches with their stops, stored by month and kept current as workbooks are loaded.

A refresh reads only loads newer than those it has seen and writes only the months
that they touch.  Each refresh puts its months into a new folder; an index names, per
month, the folder that holds it, and is written last.  So the files of other months stay
as they are, a batch whose production day moves to another month leaves its old one, and
a refresh that broke off has changed nothing.  A refresh without new loads writes nothing.

Loads form runs, one per UTC date, and must arrive in the order of ``loaded_at``.  Any
number of runs is taken in one pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.clock import utc_date
from lineworks.operators.current import parts_for
from lineworks.schemas import FACTOR_COLUMNS
from lineworks.streaming.snapshots import committed_versions, read_version, write_version

#: Stored parts beside the months: batches without a production day, and downtime that waits for its batch.
UNDATED, WAITING = "undated", "waiting"

_ROW = ["production_date", "product", "operator", "start_time", "end_time", "source_file"]
_FIGURES = ["batch_count", "stop_count", "downtime_minutes"]
_STORED = (
    "batch_id long, row struct<production_date: date, product: string, operator: string, start_time: string, end_time: string, source_file: string>, "
    "stops array<struct<factor_id: int, downtime_minutes: double>>, stop_count long, downtime_minutes double, refresh string, part string"
)


def _filled_cells() -> Column:
    cells = [F.struct(F.lit(k).alias("factor_id"), F.col(c).cast("double").alias("downtime_minutes")) for k, c in enumerate(FACTOR_COLUMNS, 1)]
    return F.filter(F.array(*cells), lambda c: c["downtime_minutes"].isNotNull())


def _loads_by_run(batches: DataFrame, downtime_wide: DataFrame) -> DataFrame:
    """Per batch and run, what the run's last load says: its ``row``, its ``stops``, or both."""
    run = utc_date("loaded_at").alias("run_date")
    # shuffled once before anything sorts or collects rows, so that a task's memory is bounded
    batches, downtime_wide = (t.repartition(parts_for(t), "batch_id") for t in (batches, downtime_wide.where("batch_id is not null")))
    rows = batches.groupBy("batch_id", run).agg(F.max_by(F.struct(*_ROW), "loaded_at").alias("row"))
    loads = downtime_wide.distinct().groupBy("batch_id", run, "loaded_at")
    stops = loads.agg(F.flatten(F.collect_list(_filled_cells())).alias("stops")).groupBy("batch_id", "run_date").agg(F.max_by("stops", "loaded_at").alias("stops"))
    return rows.unionByName(stops, allowMissingColumns=True)


def batch_states(held: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Each batch after every run that loaded it, and where it was ``before``; held batches have no ``run_date``."""
    seen = loads if held is None else loads.unionByName(held.select("batch_id", F.lit(None).cast("date").alias("run_date"), "row", "stops"))
    seen = seen.repartition("batch_id").groupBy("batch_id", "run_date").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("row", "stops")))
    in_order = Window.partitionBy("batch_id").orderBy("run_date")
    states = seen.withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in ("row", "stops")})
    month = F.date_format(F.trunc("row.production_date", "month"), "yyyy-MM-dd")
    minutes = F.aggregate("stops", F.lit(0.0), lambda total, s: total + s["downtime_minutes"])
    states = states.withColumns({
        "part": F.when(F.col("row").isNull(), WAITING).otherwise(F.coalesce(month, F.lit(UNDATED))),
        "stop_count": F.coalesce(F.size("stops"), F.lit(0)).cast("long"),
        "downtime_minutes": F.coalesce(minutes, F.lit(0.0)),
    })
    return states.withColumns({
        "before": F.lag(F.struct("part", "stop_count", "downtime_minutes")).over(in_order),
        "is_last": F.lead("part").over(in_order).isNull(),
    })


def run_log(states: DataFrame, index: DataFrame | None) -> DataFrame:
    """Per run and touched part, the part's figures after the run."""
    def change(sign: int, at: str) -> Column:
        return F.struct(
            F.col(f"{at}part").alias("part"), F.lit(sign).cast("long").alias("batch_count"),
            (sign * F.col(f"{at}stop_count")).alias("stop_count"), (sign * F.col(f"{at}downtime_minutes")).alias("downtime_minutes"),
        )

    changes = states.where("run_date is not null").select("run_date", F.explode(F.array(change(1, ""), change(-1, "before."))).alias("change"))
    changes = changes.select("run_date", "change.*").where(F.col("part") != WAITING).groupBy("run_date", "part").agg(*(F.sum(c).alias(c) for c in _FIGURES))
    if index is not None:
        changes = changes.unionByName(index.select(F.lit(None).cast("date").alias("run_date"), "part", *_FIGURES))
    so_far = Window.partitionBy("part").orderBy("run_date")  # a row per run with loads of the month
    return changes.withColumns({c: F.sum(c).over(so_far) for c in _FIGURES}).where("run_date is not null")


def month_index(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per stored part: the refresh that wrote it, its figures, and up to which load it is current."""
    return read_version(spark, f"{root}/index")


def read_parts(spark: SparkSession, root: str, parts: list[str] | None = None) -> DataFrame | None:
    """The stored batches of some parts, or of all; None if there are none."""
    index = month_index(spark, root)
    if index is None:
        return None
    stored = (index if parts is None else index.where(F.col("part").isin(parts))).collect()  # one row per month
    if not stored:
        return None
    paths = [f"{root}/months/refresh={r.refresh}/part={r.part}" for r in stored]
    return spark.read.schema(_STORED).option("basePath", f"{root}/months").parquet(*paths).drop("refresh")


def batches_by_month(spark: SparkSession, root: str) -> DataFrame | None:
    """All current batches with their ``stops``; ``part`` is the first day of their month."""
    stored = read_parts(spark, root)
    return stored if stored is None else stored.where(F.col("part") != WAITING).select("batch_id", "row.*", "stops", "part")


def _write_months(spark: SparkSession, states: DataFrame, root: str, version: int) -> DataFrame:
    """Write the parts that ``states`` touch, with their other batches; return their new index rows."""
    touched = states.select("part").union(states.select("before.part")).where("part is not null").distinct()
    touched = [r.part for r in touched.collect()]  # at most one per month
    rows = states.where("is_last").select("batch_id", "row", "stops", "stop_count", "downtime_minutes", "part")
    others = read_parts(spark, root, touched)
    if others is not None:
        rows = rows.unionByName(others.join(states.select("batch_id"), "batch_id", "left_anti"))
    refresh = f"{version:012d}-{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/months/refresh={refresh}")
    written = spark.read.schema(_STORED).option("basePath", f"{root}/months").parquet(f"{root}/months/refresh={refresh}")
    figures = [F.count("*").alias("batch_count"), *(F.sum(c).alias(c) for c in _FIGURES[1:])]
    new = written.groupBy("part", "refresh").agg(*figures)
    index = month_index(spark, root)
    return new if index is None else new.unionByName(index.drop("loaded_until").where(~F.col("part").isin(touched)))


def refresh_months(spark: SparkSession, batches: DataFrame, downtime_wide: DataFrame, root: str) -> DataFrame:
    """Bring the months under ``root`` up to date; return the log of all runs.

    The log has one row per run and touched month, null for batches without a
    production day, with the month's figures after the run.  A date that is loaded in
    several goes keeps the months that any of them touched.
    """
    done = committed_versions(spark, f"{root}/index")
    tried = [v for name in ("changes", "log") for v in committed_versions(spark, f"{root}/{name}")]
    version = max([*done, *tried], default=-1) + 1
    index = month_index(spark, root)
    log = read_version(spark, f"{root}/log", before=done[-1] + 1) if done else None
    seen = index.agg(F.max("loaded_until")).first()[0] if done else None
    latest = [df.agg(F.max(F.unix_micros("loaded_at"))).first()[0] for df in (batches, downtime_wide)]
    loaded_until = max((t for t in latest if t is not None), default=None)
    if not done or (loaded_until is not None and (seen is None or loaded_until > seen)):
        newer = F.lit(True) if seen is None else F.col("loaded_at") > F.timestamp_micros(F.lit(seen))
        loads = _loads_by_run(batches.where(newer), downtime_wide.where(newer))
        held = read_parts(spark, root)
        if held is not None:
            held = held.join(loads.select("batch_id").distinct(), "batch_id", "left_semi")
        write_version(batch_states(held, loads), f"{root}/changes", version)
        states = read_version(spark, f"{root}/changes")
        runs = run_log(states, index)
        if log is not None:
            runs = runs.unionByName(log.join(runs.select("run_date", "part"), ["run_date", "part"], "left_anti"))
        parts = _write_months(spark, states, root, version)
        write_version(runs, f"{root}/log", version)
        write_version(parts.withColumn("loaded_until", F.lit(loaded_until).cast("long")), f"{root}/index", version)
        log = read_version(spark, f"{root}/log")
    month = F.when(F.col("part") != UNDATED, F.col("part")).cast("date")
    return log.select("run_date", month.alias("month"), *_FIGURES)


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the log of months refreshed from nothing holds.

REFRESH_BY_MONTH_SQL = f"""
        WITH b AS (SELECT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS run FROM batches),
        d AS (SELECT DISTINCT *, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS run FROM downtime_wide WHERE batch_id IS NOT NULL),
        bl AS (SELECT batch_id, run, coalesce(CAST(date_trunc('month', arg_max_null(production_date, loaded_at)) AS DATE), DATE '1900-01-01') AS month FROM b GROUP BY 1, 2),
        dl AS (SELECT batch_id, run, sum({' + '.join(f'(factor_{k} IS NOT NULL)::INT' for k in range(1, 13))}) AS n,
                      sum({' + '.join(f'coalesce(factor_{k}, 0)' for k in range(1, 13))}) AS m
               FROM (SELECT * FROM d QUALIFY rank() OVER (PARTITION BY batch_id, run ORDER BY loaded_at DESC) = 1) GROUP BY 1, 2),
        e AS (SELECT batch_id, run, last_value(month IGNORE NULLS) OVER w AS month, coalesce(last_value(n IGNORE NULLS) OVER w, 0) AS n,
                     coalesce(last_value(m IGNORE NULLS) OVER w, 0) AS m
              FROM bl FULL JOIN dl USING (batch_id, run) WINDOW w AS (PARTITION BY batch_id ORDER BY run ROWS UNBOUNDED PRECEDING)),
        p AS (SELECT *, lag(month) OVER w AS month0, lag(n) OVER w AS n0, lag(m) OVER w AS m0 FROM e WINDOW w AS (PARTITION BY batch_id ORDER BY run)),
        c AS (SELECT run, month, 1 AS b, n, m FROM p WHERE month IS NOT NULL
              UNION ALL SELECT run, month0, -1, -n0, -m0 FROM p WHERE month0 IS NOT NULL),
        g AS (SELECT run, month, sum(b) AS b, sum(n) AS n, sum(m) AS m FROM c GROUP BY 1, 2)
        SELECT run AS run_date, nullif(month, DATE '1900-01-01') AS month, CAST(sum(b) OVER w AS BIGINT) AS batch_count,
               CAST(sum(n) OVER w AS BIGINT) AS stop_count, CAST(sum(m) OVER w AS DOUBLE) AS downtime_minutes
        FROM g WINDOW w AS (PARTITION BY month ORDER BY run ROWS UNBOUNDED PRECEDING)"""
