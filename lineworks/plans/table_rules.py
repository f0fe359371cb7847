"""Key rules of the line tables: which rows may be published, and why others may not.

A table's key must be there (``null_key``), fit its length limit (``long_key``)
and belong to one row (``repeated_key``).  Exact copies and superseded loads are
no breach, so the rules look at current rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.current import current_batches, latest_downtime_rows
from lineworks.plans.quality import MAX_PRODUCT_LENGTH
from lineworks.plans.sql_fragments import CURRENT, LATEST_DOWNTIME
from lineworks.sources.tables import LineTables

KEYS = {"products": "product", "factors": "factor_id", "batches": "batch_id", "downtime_wide": "batch_id"}
#: Longest keys allowed, in characters.
KEY_LENGTHS = {"products": MAX_PRODUCT_LENGTH}


def checked_rows(tables: LineTables) -> dict[str, DataFrame]:
    """The rows that the rules apply to: current batch and downtime rows, distinct sheet rows."""
    downtime = tables.downtime_wide
    return {
        "products": tables.products.distinct(),
        "factors": tables.factors.distinct(),
        "batches": current_batches(tables.batches),
        "downtime_wide": latest_downtime_rows(downtime).unionByName(downtime.where("batch_id is null").distinct()),
    }


def broken_keys(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per table and key that breaks a rule: the rules, and the rows with that key."""

    def of(name: str, df: DataFrame) -> DataFrame:
        key = F.col(KEYS[name]).cast("string")
        rules = [F.when(F.col("key_value").isNull(), F.lit("null_key"))]
        if name in KEY_LENGTHS:
            rules.append(F.when(F.char_length("key_value") > KEY_LENGTHS[name], F.lit("long_key")))
        rules.append(F.when(F.col("key_value").isNotNull() & (F.col("row_count") > 1), F.lit("repeated_key")))
        counts = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.select(F.lit(name).alias("table_name"), "key_value", F.array_compact(F.array(*rules)).alias("reasons"), "row_count")

    return reduce(DataFrame.unionByName, (of(name, df) for name, df in checked.items())).where(F.size("reasons") > 0)


def require_no_broken_keys(broken: DataFrame) -> None:
    """Raise ``ValueError`` naming each table with broken keys and their number."""
    found = {r["table_name"]: r["count"] for r in broken.groupBy("table_name").count().collect()}
    if found:
        raise ValueError("keys that break a rule: " + ", ".join(f"{found[t]} in {t}" for t in sorted(found)))


def split_rows(df: DataFrame, table: str, broken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table's sound rows, unchanged, and its withheld rows with their ``reasons``.

    Rows without a key are told apart by a filter, so they never meet in one join task.
    """
    key = F.col(KEYS[table])
    found = broken.where((F.col("table_name") == table) & F.col("key_value").isNotNull()).select("key_value", "reasons")
    named = df.where(key.isNotNull())
    same = key.cast("string") == F.col("key_value")
    nameless = df.where(key.isNull()).withColumn("reasons", F.array(F.lit("null_key")))
    return named.join(found, same, "left_anti"), named.join(found, same).drop("key_value").unionByName(nameless)


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the rules find; tests compare the Spark results with it.

ENFORCE_TABLE_RULES_SQL = f"""WITH {CURRENT}, {LATEST_DOWNTIME},
        k AS (SELECT 'products' AS t, product AS k FROM (SELECT DISTINCT * FROM products)
              UNION ALL SELECT 'factors', factor_id::VARCHAR FROM (SELECT DISTINCT * FROM factors)
              UNION ALL SELECT 'batches', batch_id::VARCHAR FROM cur
              UNION ALL SELECT 'downtime_wide', batch_id::VARCHAR FROM dl
              UNION ALL SELECT 'downtime_wide', NULL FROM (SELECT DISTINCT * FROM downtime_wide WHERE batch_id IS NULL)),
        c AS (SELECT t AS table_name, k AS key_value, count(*) AS n FROM k GROUP BY 1, 2)
        SELECT table_name, key_value,
               list_filter([CASE WHEN key_value IS NULL THEN 'null_key' END,
                            CASE WHEN table_name = 'products' AND length(key_value) > {MAX_PRODUCT_LENGTH} THEN 'long_key' END,
                            CASE WHEN key_value IS NOT NULL AND n > 1 THEN 'repeated_key' END], lambda x: x IS NOT NULL) AS reasons,
               n AS row_count
        FROM c WHERE len(reasons) > 0"""
