"""Data-quality checks on the raw line tables.

All checks run as aggregations over the whole tables, repeats included; none
collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineworks import schemas
from lineworks.functions.clock import batch_minutes, is_clock_text, utc_date
from lineworks.operators.current import current_batches
from lineworks.plans.sql_fragments import BASE, BATCH_MINUTES, CLOCK_PATTERN, FACTOR_COLUMNS

# Longest product code the product sheet accepts.
MAX_PRODUCT_LENGTH = 50

VERSION_COLUMNS = ["production_date", "product", "operator", "start_time", "end_time"]


def null_audit(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: 'Yes' if any listed column holds a null, else 'No'."""
    rows = None
    for name, (df, columns) in tables.items():
        flagged = df.agg(
            F.coalesce(F.max(F.when(_or_null(columns), 1)), F.lit(0)).alias("_flag")
        ).select(
            F.lit(name).alias("table_name"),
            F.when(F.col("_flag") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("has_nulls"),
        )
        rows = flagged if rows is None else rows.unionByName(flagged)
    return rows


def _or_null(columns: Sequence[str]) -> F.Column:
    test = F.col(columns[0]).isNull()
    for c in columns[1:]:
        test = test | F.col(c).isNull()
    return test


def audit_nulls(batches: DataFrame, downtime_wide: DataFrame, factors: DataFrame, products: DataFrame) -> DataFrame:
    """Null audit of the line tables as the preparation script reports it.

    ``batches`` is checked on operator, batch_id and batch minutes; ``stops`` on
    every filled cell of every downtime row; the sheets on all their columns.
    """
    checked_batches = batches.select("operator", "batch_id", batch_minutes("start_time", "end_time").alias("batch_minutes"))
    # a stop is a filled cell, so only its batch_id can be missing
    with_stops = downtime_wide.where(F.coalesce(*[F.col(c) for c in schemas.FACTOR_COLUMNS]).isNotNull())
    return null_audit(
        {
            "batches": (checked_batches, ["operator", "batch_id", "batch_minutes"]),
            "stops": (with_stops, ["batch_id"]),
            "factors": (factors, factors.columns),
            "products": (products, products.columns),
        }
    )


@dataclass(frozen=True)
class ColumnContract:
    """A key column's declared type, non-null rule and optional length limit."""

    table_name: str
    column_name: str
    data_type: str
    max_length: int | None = None


DEFAULT_CONTRACTS = (
    ColumnContract("products", "product", "string", MAX_PRODUCT_LENGTH),
    ColumnContract("factors", "factor_id", "int"),
    ColumnContract("batches", "batch_id", "bigint"),
)

_INTEGER_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def column_contract(df: DataFrame, contract: ColumnContract) -> DataFrame:
    """Rows that would break one column contract: nulls, uncastable values, too long."""
    c = F.col(contract.column_name)
    source_type = df.schema[contract.column_name].dataType
    if contract.data_type in _INTEGER_RANGES:
        low, high = _INTEGER_RANGES[contract.data_type]
        if isinstance(source_type, T.IntegralType):
            as_number = c.cast("decimal(38,0)")
        else:
            as_number = c.cast("string").try_cast("decimal(38,10)")
        castable = as_number.isNotNull() & (as_number == F.floor(as_number)) & as_number.between(low, high)
        uncastable = F.count_if(c.isNotNull() & ~F.coalesce(castable, F.lit(False)))
    else:
        uncastable = F.lit(0).cast("bigint")
    if contract.max_length is not None:
        too_long = F.count_if(F.char_length(c.cast("string")) > contract.max_length)
    else:
        too_long = F.lit(0).cast("bigint")
    return df.agg(
        F.count_if(c.isNull()).alias("null_rows"),
        uncastable.alias("uncastable_rows"),
        too_long.alias("too_long_rows"),
    ).select(
        F.lit(contract.table_name).alias("table_name"),
        F.lit(contract.column_name).alias("column_name"),
        "null_rows",
        "uncastable_rows",
        "too_long_rows",
    )


def check_column_contracts(tables: dict[str, DataFrame], contracts=DEFAULT_CONTRACTS) -> DataFrame:
    """Violation counts for each declared key column."""
    out = None
    for contract in contracts:
        part = column_contract(tables[contract.table_name], contract)
        out = part if out is None else out.unionByName(part)
    return out


def primary_key_check(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are null or held by several rows, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    offending = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return offending.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
    )


def check_primary_keys(products: DataFrame, factors: DataFrame, batches: DataFrame) -> DataFrame:
    """Offending primary-key values of the product, cause and batch tables."""
    return (
        primary_key_check(products, "product", "products")
        .unionByName(primary_key_check(factors, "factor_id", "factors"))
        .unionByName(primary_key_check(batches, "batch_id", "batches"))
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Each column's type and non-null count beside the table's row count.

    One aggregation counts every column at once; ``unpivot`` turns the single
    result row into one row per column.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_null_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.col("_rows").alias("row_count"), F.inline(F.array(*per_column))).select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "non_null_count", "row_count"
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = profile_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def preview_rows(batches: DataFrame, n: int = 5) -> DataFrame:
    """The first n batch rows in load order (loaded_at, then batch_id)."""
    return batches.orderBy("loaded_at", "batch_id").limit(n)


def conflicting_batch_versions(batches: DataFrame) -> DataFrame:
    """Batches whose loads disagree: two or more distinct versions of their row.

    Copies of a row are dropped before the first shuffle, so a batch that was
    loaded very often is a few rows per task.
    """
    loads = batches.select("batch_id", *VERSION_COLUMNS, "loaded_at").distinct()
    per_batch = loads.groupBy("batch_id").agg(
        F.size(F.collect_set(F.struct(*VERSION_COLUMNS))).cast("bigint").alias("version_count"),
        F.count(F.lit(1)).alias("load_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_batch.where(F.col("version_count") >= 2)


def late_arrivals(batches: DataFrame, max_lag_days: int = 14) -> DataFrame:
    """Batches first loaded more than ``max_lag_days`` after their production day."""
    first = batches.groupBy("batch_id").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.min_by("production_date", "loaded_at").alias("production_date"),
    )
    lag = F.date_diff(utc_date("first_loaded_at"), F.col("production_date"))
    return (
        first.where(F.col("production_date").isNotNull())
        .select("batch_id", "production_date", "first_loaded_at", lag.cast("int").alias("days_late"))
        .where(F.col("days_late") > max_lag_days)
    )


def orphan_downtime(stops: DataFrame, batches: DataFrame) -> DataFrame:
    """Downtime of batch numbers that appear in no batch row."""
    known = batches.select("batch_id").distinct()
    per_batch = stops.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.sum("downtime_minutes").alias("downtime_minutes"),
    )
    return per_batch.join(known, "batch_id", "left_anti")


def canonical_operator(c: F.Column) -> F.Column:
    """An operator code without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def operator_spelling_variants(batches: DataFrame) -> DataFrame:
    """Operator codes written several ways, with the batch count of each spelling."""
    per_spelling = (
        current_batches(batches)
        .where(F.col("operator").isNotNull())
        .groupBy("operator")
        .agg(F.count(F.lit(1)).alias("batch_count"))
        .withColumn("operator_key", canonical_operator(F.col("operator")))
    )
    spellings = Window.partitionBy("operator_key")
    return (
        per_spelling.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
        .where(F.col("_spellings") >= 2)
        .select("operator_key", "operator", "batch_count")
        .orderBy("operator_key", "operator")
    )


QUARANTINE_RULES = ("null_operator", "null_time", "long_product")


def with_quarantine_reasons(batches: DataFrame) -> DataFrame:
    """Distinct batch rows with ``reasons``: the names of the rules each breaks.

    Rules in order: 'null_operator' (no operator), 'null_time' (a start or end
    that is null or not clock text) and 'long_product' (a product code longer
    than the product sheet allows).
    """
    bad_time = ~F.coalesce(is_clock_text("start_time") & is_clock_text("end_time"), F.lit(False))
    checks = [
        F.when(F.col("operator").isNull(), F.lit("null_operator")),
        F.when(bad_time, F.lit("null_time")),
        F.when(F.char_length("product") > MAX_PRODUCT_LENGTH, F.lit("long_product")),
    ]
    return batches.distinct().withColumn("reasons", F.filter(F.array(*checks), lambda r: r.isNotNull()))


def quarantine_batch_rows(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct batch rows into (clean rows, quarantined rows with reasons)."""
    checked = with_quarantine_reasons(batches)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0)
    return clean, quarantined


def workbook_reconciliation(batches: DataFrame, downtime_wide: DataFrame) -> DataFrame:
    """Per workbook load: batch and downtime ids, unmatched ids, null ids and repeats.

    Each side is reduced to one row per (load, batch_id) first; the per-load
    figures from both sides are stacked and summed, so the only join is the
    anti-join of downtime ids against the same load's batch ids.
    """
    load = ["source_file", "loaded_at"]
    zero = F.lit(0).cast("bigint")
    # rows of one batch in one load are copies, so distinct rows = distinct ids
    b_ids = batches.groupBy(*load, "batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    b_load = b_ids.groupBy(*load).agg(
        F.count(F.lit(1)).alias("batch_ids"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    d_rows = downtime_wide.groupBy(*downtime_wide.columns).agg(F.count(F.lit(1)).alias("_rows"))
    d_load = d_rows.groupBy(*load).agg(
        F.count_distinct("batch_id").alias("downtime_ids"),
        F.sum(F.when(F.col("batch_id").isNull(), F.col("_rows")).otherwise(0)).alias("null_id_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    d_ids = d_rows.where(F.col("batch_id").isNotNull()).select(*load, "batch_id").distinct()
    unmatched = (
        d_ids.join(b_ids.select(*load, "batch_id"), [*load, "batch_id"], "left_anti")
        .groupBy(*load)
        .agg(F.count(F.lit(1)).alias("unmatched_ids"))
    )
    metrics = ["batch_ids", "downtime_ids", "unmatched_ids", "null_id_rows", "repeated_rows"]

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(*load, *[(F.col(m) if m in df.columns else zero).cast("bigint").alias(m) for m in metrics])

    stacked = shaped(b_load).unionByName(shaped(d_load)).unionByName(shaped(unmatched))
    return stacked.groupBy(*load).agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics]).orderBy(*load)


EDITABLE_COLUMNS = ("production_date", "product", "operator", "start_time", "end_time")


def reload_edit_summary(batches: DataFrame) -> DataFrame:
    """Per workbook loaded more than once: what changed between its first and latest load.

    For every batch in both loads, each column of ``EDITABLE_COLUMNS`` that
    differs (nulls compared as values) counts once under ``<column>_changes``,
    and ``changed_batches`` counts batches with any change.  ``added_batches``
    are in the latest load only, ``dropped_batches`` in the first only, and
    ``batch_count`` is the size of the latest load.

    Rows are first reduced to one per workbook and batch, keeping the
    batch's first and last version as the least and greatest
    (loaded_at, columns) struct, so no window holds a whole workbook.  Only
    that table is joined to the per-workbook load figures.
    """
    version = F.struct("loaded_at", *EDITABLE_COLUMNS)
    loads = (
        batches.groupBy("source_file")
        .agg(
            F.count_distinct("loaded_at").alias("load_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("load_count") >= 2)
    )
    per_batch = batches.groupBy("source_file", "batch_id").agg(
        F.min(version).alias("_first"), F.max(version).alias("_last")
    )
    paired = per_batch.join(loads, "source_file", "inner")
    in_first = F.col("_first.loaded_at") == F.col("first_loaded_at")
    in_last = F.col("_last.loaded_at") == F.col("last_loaded_at")
    both = in_first & in_last
    changed = {c: both & ~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")) for c in EDITABLE_COLUMNS}
    any_change = both & ~F.col("_first").dropFields("loaded_at").eqNullSafe(F.col("_last").dropFields("loaded_at"))
    return (
        paired.groupBy("source_file", "load_count", "first_loaded_at", "last_loaded_at")
        .agg(
            F.count_if(in_last).alias("batch_count"),
            F.count_if(any_change).alias("changed_batches"),
            *[F.count_if(cond).alias(f"{c}_changes") for c, cond in changed.items()],
            F.count_if(in_last & ~in_first).alias("added_batches"),
            F.count_if(in_first & ~in_last).alias("dropped_batches"),
        )
        .orderBy("source_file")
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

RELOAD_EDIT_SUMMARY_SQL = """WITH loads AS (
            SELECT source_file, count(DISTINCT loaded_at) AS load_count, min(loaded_at) AS first_loaded_at,
                   max(loaded_at) AS last_loaded_at
            FROM batches GROUP BY 1 HAVING count(DISTINCT loaded_at) >= 2),
        fr AS (SELECT DISTINCT b.source_file, b.batch_id, b.production_date, b.product, b.operator, b.start_time, b.end_time
               FROM batches b JOIN loads l ON b.source_file = l.source_file AND b.loaded_at = l.first_loaded_at),
        lr AS (SELECT DISTINCT b.source_file, b.batch_id, b.production_date, b.product, b.operator, b.start_time, b.end_time
               FROM batches b JOIN loads l ON b.source_file = l.source_file AND b.loaded_at = l.last_loaded_at),
        p AS (SELECT coalesce(fr.source_file, lr.source_file) AS source_file, fr.batch_id AS fb, lr.batch_id AS lb,
                      fr.production_date IS DISTINCT FROM lr.production_date AS dc,
                      fr.product IS DISTINCT FROM lr.product AS pc,
                      fr.operator IS DISTINCT FROM lr.operator AS oc,
                      fr.start_time IS DISTINCT FROM lr.start_time AS sc,
                      fr.end_time IS DISTINCT FROM lr.end_time AS ec
              FROM fr FULL JOIN lr ON fr.source_file = lr.source_file AND fr.batch_id = lr.batch_id)
        SELECT l.source_file, l.load_count, l.first_loaded_at, l.last_loaded_at,
               count(p.lb) AS batch_count,
               count(*) FILTER (WHERE p.fb IS NOT NULL AND p.lb IS NOT NULL AND (p.dc OR p.pc OR p.oc OR p.sc OR p.ec)) AS changed_batches,
               count(*) FILTER (WHERE p.fb IS NOT NULL AND p.lb IS NOT NULL AND p.dc) AS production_date_changes,
               count(*) FILTER (WHERE p.fb IS NOT NULL AND p.lb IS NOT NULL AND p.pc) AS product_changes,
               count(*) FILTER (WHERE p.fb IS NOT NULL AND p.lb IS NOT NULL AND p.oc) AS operator_changes,
               count(*) FILTER (WHERE p.fb IS NOT NULL AND p.lb IS NOT NULL AND p.sc) AS start_time_changes,
               count(*) FILTER (WHERE p.fb IS NOT NULL AND p.lb IS NOT NULL AND p.ec) AS end_time_changes,
               count(*) FILTER (WHERE p.fb IS NULL) AS added_batches,
               count(*) FILTER (WHERE p.lb IS NULL) AS dropped_batches
        FROM loads l JOIN p USING (source_file)
        GROUP BY 1, 2, 3, 4 ORDER BY 1"""

AUDIT_NULLS_SQL = f"""
        WITH bm AS (SELECT operator, batch_id, {BATCH_MINUTES} AS batch_minutes FROM batches),
        cells AS (SELECT batch_id, CAST(substr(fcol, 8) AS INTEGER) AS factor_id, v FROM
                  (UNPIVOT (SELECT batch_id, {FACTOR_COLUMNS} FROM downtime_wide) ON {FACTOR_COLUMNS} INTO NAME fcol VALUE v)
                  WHERE v IS NOT NULL)
        SELECT 'batches' AS table_name, CASE WHEN EXISTS (SELECT 1 FROM bm WHERE operator IS NULL OR batch_id IS NULL OR batch_minutes IS NULL) THEN 'Yes' ELSE 'No' END AS has_nulls
        UNION ALL SELECT 'stops', CASE WHEN EXISTS (SELECT 1 FROM cells WHERE batch_id IS NULL OR factor_id IS NULL OR v IS NULL) THEN 'Yes' ELSE 'No' END
        UNION ALL SELECT 'factors', CASE WHEN EXISTS (SELECT 1 FROM factors WHERE factor_id IS NULL OR description IS NULL OR operator_error IS NULL) THEN 'Yes' ELSE 'No' END
        UNION ALL SELECT 'products', CASE WHEN EXISTS (SELECT 1 FROM products WHERE product IS NULL OR flavor IS NULL OR min_batch_minutes IS NULL) THEN 'Yes' ELSE 'No' END"""

CHECK_COLUMN_CONTRACTS_SQL = """
        SELECT 'products' AS table_name, 'product' AS column_name, count(*) FILTER (WHERE product IS NULL) AS null_rows,
               CAST(0 AS BIGINT) AS uncastable_rows, count(*) FILTER (WHERE length(product) > 50) AS too_long_rows FROM products
        UNION ALL SELECT 'factors', 'factor_id', count(*) FILTER (WHERE factor_id IS NULL), 0, 0 FROM factors
        UNION ALL SELECT 'batches', 'batch_id', count(*) FILTER (WHERE batch_id IS NULL), 0, 0 FROM batches"""

CHECK_PRIMARY_KEYS_SQL = """
        SELECT 'products' AS table_name, product AS key_value, count(*) AS row_count FROM products GROUP BY product
            HAVING product IS NULL OR count(*) > 1
        UNION ALL SELECT 'factors', CAST(factor_id AS VARCHAR), count(*) FROM factors GROUP BY factor_id
            HAVING factor_id IS NULL OR count(*) > 1
        UNION ALL SELECT 'batches', CAST(batch_id AS VARCHAR), count(*) FROM batches GROUP BY batch_id
            HAVING batch_id IS NULL OR count(*) > 1"""

PREVIEW_ROWS_SQL = "SELECT * FROM batches ORDER BY loaded_at, batch_id LIMIT 5"

CONFLICTING_BATCH_VERSIONS_SQL = """
        SELECT batch_id, count(DISTINCT (production_date, product, operator, start_time, end_time)) AS version_count,
               count(DISTINCT loaded_at) AS load_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
        FROM batches GROUP BY batch_id
        HAVING count(DISTINCT (production_date, product, operator, start_time, end_time)) >= 2"""

LATE_ARRIVALS_SQL = """
        WITH f AS (SELECT batch_id, min(loaded_at) AS first_loaded_at, arg_min(production_date, loaded_at) AS production_date
                   FROM batches GROUP BY batch_id)
        SELECT batch_id, production_date, first_loaded_at,
               CAST(CAST(timezone('UTC', first_loaded_at) AS DATE) - production_date AS INTEGER) AS days_late
        FROM f WHERE production_date IS NOT NULL
          AND CAST(timezone('UTC', first_loaded_at) AS DATE) - production_date > 14"""

ORPHAN_DOWNTIME_SQL = f"""{BASE}
        SELECT batch_id, count(*) AS stop_count, sum(downtime_minutes) AS downtime_minutes FROM stops
        WHERE batch_id NOT IN (SELECT batch_id FROM batches) GROUP BY 1"""

OPERATOR_SPELLING_VARIANTS_SQL = f"""{BASE},
        o AS (SELECT operator, lower(regexp_replace(operator, '^\\s+|\\s+$', '', 'g')) AS operator_key, count(*) AS batch_count
              FROM prep WHERE operator IS NOT NULL GROUP BY 1)
        SELECT operator_key, operator, batch_count FROM o
        WHERE operator_key IN (SELECT operator_key FROM o GROUP BY 1 HAVING count(*) >= 2)"""

QUARANTINE_BATCH_ROWS_SQL = f"""
        WITH d AS (SELECT DISTINCT * FROM batches),
        r AS (SELECT *, list_filter([
                 CASE WHEN operator IS NULL THEN 'null_operator' END,
                 CASE WHEN NOT coalesce(regexp_matches(start_time, {CLOCK_PATTERN}) AND regexp_matches(end_time, {CLOCK_PATTERN}), false)
                      THEN 'null_time' END,
                 CASE WHEN length(product) > 50 THEN 'long_product' END], lambda x: x IS NOT NULL) AS reasons FROM d)
        SELECT * FROM r WHERE len(reasons) > 0"""

WORKBOOK_RECONCILIATION_SQL = """
        WITH loads AS (SELECT source_file, loaded_at FROM batches UNION SELECT source_file, loaded_at FROM downtime_wide),
        b AS (SELECT source_file, loaded_at, count(DISTINCT batch_id) AS batch_ids, count(*) AS n FROM batches GROUP BY 1, 2),
        bd AS (SELECT source_file, loaded_at, count(*) AS nd FROM (SELECT DISTINCT * FROM batches) GROUP BY 1, 2),
        d AS (SELECT source_file, loaded_at, count(DISTINCT batch_id) AS downtime_ids,
                     count(*) FILTER (WHERE batch_id IS NULL) AS null_id_rows, count(*) AS n FROM downtime_wide GROUP BY 1, 2),
        dd AS (SELECT source_file, loaded_at, count(*) AS nd FROM (SELECT DISTINCT * FROM downtime_wide) GROUP BY 1, 2),
        u AS (SELECT source_file, loaded_at, count(DISTINCT batch_id) AS unmatched_ids FROM downtime_wide w
              WHERE batch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM batches x WHERE x.source_file = w.source_file
                    AND x.loaded_at = w.loaded_at AND x.batch_id = w.batch_id) GROUP BY 1, 2)
        SELECT l.source_file, l.loaded_at, coalesce(b.batch_ids, 0) AS batch_ids, coalesce(d.downtime_ids, 0) AS downtime_ids,
               coalesce(u.unmatched_ids, 0) AS unmatched_ids, coalesce(d.null_id_rows, 0) AS null_id_rows,
               CAST(coalesce(b.n, 0) - coalesce(bd.nd, 0) + coalesce(d.n, 0) - coalesce(dd.nd, 0) AS BIGINT) AS repeated_rows
        FROM loads l LEFT JOIN b USING (source_file, loaded_at) LEFT JOIN bd USING (source_file, loaded_at)
             LEFT JOIN d USING (source_file, loaded_at) LEFT JOIN dd USING (source_file, loaded_at)
             LEFT JOIN u USING (source_file, loaded_at)"""
