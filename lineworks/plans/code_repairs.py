"""Repair of product codes that are not in the product list.

Two codes are at most ``k`` edits apart only if deleting up to ``k`` characters from
each can give the same text.  Listed and unknown codes are therefore joined on what is
left after such deletions, an index that needs no comparison of all pairs, and only
the pairs it finds are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineworks.operators.current import current_batches

MAX_DISTANCE = 2


def _compared(code: str) -> Column:
    return F.upper(F.trim(code))


def _deletions(text: Column, most: int) -> Column:
    """All texts left after deleting up to ``most`` characters."""
    left = found = F.array(text)
    for _ in range(most):
        shorter = F.transform(left, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda k: F.concat(F.substring(t, 1, k - 1), F.substr(t, k + 1))))
        left = F.array_distinct(F.flatten(shorter))
        found = F.concat(found, left)
    return F.array_distinct(found)


def code_repairs(batches: DataFrame, products: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per unlisted product code, the listed codes nearest to it within ``max_distance`` edits.

    Case and outer spaces don't count.  ``repaired_product`` is set where one code is nearest.
    """
    listed = products.select("product").distinct()
    counts = current_batches(batches).where("product is not null").groupBy("product").agg(F.count(F.lit(1)).alias("batch_count"))
    unknown = counts.join(listed, "product", "left_anti")
    known = listed.select(F.col("product").alias("candidate"), _compared("product").alias("known"))
    longest = F.broadcast(known.agg(F.max(F.length("known")).alias("longest")))  # one row
    sought = unknown.select("product", _compared("product").alias("code")).join(longest, F.length("code") <= F.col("longest") + max_distance)
    by_deletion = sought.select("product", "code", F.explode(_deletions(F.col("code"), max_distance)).alias("left"))
    index = known.select("candidate", "known", F.explode(_deletions(F.col("known"), max_distance)).alias("left"))
    pairs = by_deletion.join(index, "left").select("product", "candidate", F.levenshtein("code", "known").alias("distance")).where(F.col("distance") <= max_distance)
    nearest = pairs.groupBy("product", "distance").agg(F.array_sort(F.collect_set("candidate")).alias("candidates"))
    nearest = nearest.groupBy("product").agg(F.min_by("candidates", "distance").alias("candidates"), F.min("distance").alias("distance"))
    return unknown.join(nearest, "product", "left").select(
        "product", "batch_count", F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"), "distance",
        F.when(F.size("candidates") == 1, F.get("candidates", F.lit(0))).alias("repaired_product"),
    )


def repaired_batches(batches: DataFrame, repairs: DataFrame) -> DataFrame:
    """All current batches with clear repairs applied; ``logged_product`` keeps the code as it came."""
    clear = repairs.where("repaired_product is not null").select("product", "repaired_product")
    joined = current_batches(batches).join(clear, "product", "left").withColumn("logged_product", F.col("product"))
    return joined.withColumn("product", F.coalesce("repaired_product", "product")).drop("repaired_product")


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the query of this module returns, by comparing all pairs of codes.

CODE_REPAIRS_SQL = """
        WITH cur AS (SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY loaded_at DESC) = 1),
        u AS (SELECT product, count(*) AS batch_count FROM cur WHERE product IS NOT NULL AND product NOT IN (SELECT product FROM products) GROUP BY 1),
        p AS (SELECT u.product, l.product AS c, levenshtein(upper(trim(u.product)), upper(trim(l.product))) AS d
              FROM u, (SELECT DISTINCT product FROM products) l),
        n AS (SELECT product, d, list(c ORDER BY c) AS candidates FROM p WHERE d <= 2 GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY product ORDER BY d) = 1)
        SELECT u.product, u.batch_count, coalesce(candidates, CAST([] AS VARCHAR[])) AS candidates, CAST(d AS INTEGER) AS distance,
               CASE WHEN len(candidates) = 1 THEN candidates[1] END AS repaired_product
        FROM u LEFT JOIN n USING (product)"""
