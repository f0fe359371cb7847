"""Product and flavor reports, and batch efficiency against target times.

Flavor comes from the product sheet.  Every flavor report first reduces the
batch facts to one row per product code (partial aggregation runs map-side,
so a product holding a large share of the batches costs no more than any
other), and only that small table is joined to the product sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.functions.text import percent_text
from lineworks.operators.facts import once_per_stop
from lineworks.operators.ranking import sort_desc, top_rows
from lineworks.plans.sql_fragments import BASE, compact_pct, ranked_top


def _minutes_sum(c) -> F.Column:
    return F.sum(c).cast("bigint")


def product_flavors(products: DataFrame) -> DataFrame:
    """Every product sheet row with its flavor, as stored."""
    return products.select("flavor", "product")


def _per_product(facts: DataFrame, weight: F.Column, with_stops_only: bool = False) -> DataFrame:
    rows = facts.where(F.col("stop_count") > 0) if with_stops_only else facts
    return rows.groupBy("product").agg(
        F.sum(weight).cast("bigint").alias("batch_count"),
        _minutes_sum(F.col("batch_minutes") * weight).alias("production_minutes"),
        F.sum("downtime_minutes").alias("downtime_minutes"),
        F.sum("stop_count").cast("bigint").alias("stop_count"),
    )


def _per_flavor(per_product: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        per_product.join(pairs, "product", "inner")
        .groupBy("flavor")
        .agg(
            F.sum("batch_count").cast("bigint").alias("batch_count"),
            F.sum("production_minutes").cast("bigint").alias("production_minutes"),
            F.sum("downtime_minutes").alias("downtime_minutes"),
            F.sum("stop_count").cast("bigint").alias("stop_count"),
        )
    )


def flavor_production(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Batches and production minutes per produced flavor, longest first."""
    per_flavor = _per_flavor(_per_product(facts, F.lit(1)), pairs)
    return sort_desc(
        per_flavor.select("flavor", "batch_count", "production_minutes"), "production_minutes", ["flavor"]
    )


def top_product_by_time(facts: DataFrame) -> DataFrame:
    """The product code with the most production minutes, unlisted codes included."""
    per_product = _per_product(facts, F.lit(1)).select("product", "batch_count", "production_minutes")
    return top_rows(per_product, "production_minutes", ["product"])


def top_flavor_by_time(facts: DataFrame, pairs: DataFrame, once: bool = False) -> DataFrame:
    """The flavor with the most production minutes over batches that had stops.

    By default a batch counts once per stop, as the original report's inner
    join to the stops did; ``once=True`` counts it once.
    """
    weight = F.lit(1) if once else F.col("stop_count")
    per_flavor = _per_flavor(_per_product(facts, weight, with_stops_only=True), pairs)
    return top_rows(per_flavor.select("flavor", "production_minutes"), "production_minutes", ["flavor"])


def top_product_by_downtime(facts: DataFrame, products: DataFrame) -> DataFrame:
    """The listed product whose batches lost the most minutes to stops."""
    listed = products.select("product").distinct()
    per_product = (
        _per_product(facts, F.lit(1), with_stops_only=True)
        .join(listed, "product", "left_semi")
        .select("product", "downtime_minutes")
    )
    return top_rows(per_product, "downtime_minutes", ["product"])


def product_summary(facts: DataFrame, once: bool = False) -> DataFrame:
    """Product scorecard with a compact percentage; unlisted codes are kept.

    By default batches count once per stop as in the original report.
    """
    weight = F.lit(1) if once else once_per_stop()
    per_product = _per_product(facts, weight)
    downtime = F.coalesce(F.col("downtime_minutes"), F.lit(0.0))
    return per_product.select(
        "product",
        "batch_count",
        "production_minutes",
        downtime.alias("downtime_minutes"),
        percent_text(downtime, F.col("production_minutes"), "compact").alias("downtime_pct"),
    ).orderBy(F.col("product").asc_nulls_first())


def flavor_summary(facts: DataFrame, pairs: DataFrame, once: bool = False) -> DataFrame:
    """Flavor scorecard with a compact percentage; batches without a flavor drop out.

    By default batches count once per stop as in the original report.
    """
    weight = F.lit(1) if once else once_per_stop()
    per_flavor = _per_flavor(_per_product(facts, weight), pairs)
    downtime = F.coalesce(F.col("downtime_minutes"), F.lit(0.0))
    return per_flavor.select(
        "flavor",
        "batch_count",
        "production_minutes",
        downtime.alias("downtime_minutes"),
        F.coalesce(F.col("stop_count"), F.lit(0)).cast("bigint").alias("stop_count"),
        percent_text(downtime, F.col("production_minutes"), "compact").alias("downtime_pct"),
    ).orderBy(F.col("flavor").asc_nulls_first())


def downtime_by_product(facts: DataFrame) -> DataFrame:
    """Downtime minutes per product code of batches with stops, largest first."""
    per_product = (
        _per_product(facts, F.lit(1), with_stops_only=True)
        .where(F.col("product").isNotNull())
        .select("product", "downtime_minutes")
    )
    return sort_desc(per_product, "downtime_minutes", ["product"])


def _downtime_per_flavor(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    return (
        _per_flavor(_per_product(facts, F.lit(1), with_stops_only=True), pairs)
        .where(F.col("flavor").isNotNull())
        .select("flavor", "downtime_minutes")
    )


def downtime_by_flavor(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Downtime minutes per flavor, largest first."""
    return sort_desc(_downtime_per_flavor(facts, pairs), "downtime_minutes", ["flavor"])


def top_flavor_by_downtime(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The flavor whose batches lost the most minutes to stops."""
    return top_rows(_downtime_per_flavor(facts, pairs), "downtime_minutes", ["flavor"])


def most_produced_product(facts: DataFrame) -> DataFrame:
    """The product code with the most batches."""
    counts = facts.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("batch_count")
    )
    return top_rows(counts, "batch_count", ["product"]).select("product")


def most_produced_flavor(facts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The flavor with the most batches."""
    per_flavor = _per_flavor(_per_product(facts, F.lit(1)), pairs).where(F.col("flavor").isNotNull())
    return top_rows(per_flavor, "batch_count", ["flavor"]).select("flavor")


def unknown_product_batches(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Current batches per product code missing from the product sheet (null included)."""
    listed = products.select("product").distinct()
    counts = facts.groupBy("product").agg(F.count(F.lit(1)).alias("batch_count"))
    return sort_desc(counts.join(listed, "product", "left_anti"), "batch_count", ["product"])


def efficiency_rows(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Each current batch against each distinct target time of its product.

    ``difference_minutes`` is actual minus target; status is 'Delayed' above,
    'Faster' below and 'On Time' otherwise, also when either side is null.
    """
    targets = products.select("product", F.col("min_batch_minutes").alias("expected_minutes")).distinct()
    difference = F.col("batch_minutes") - F.col("expected_minutes")
    return facts.join(targets, "product", "inner").select(
        "batch_id",
        "product",
        "operator",
        "batch_minutes",
        "expected_minutes",
        difference.cast("double").alias("difference_minutes"),
        F.when(difference > 0, F.lit("Delayed")).when(difference < 0, F.lit("Faster")).otherwise(F.lit("On Time")).alias(
            "status"
        ),
    )


def _efficiency_summary(rows: DataFrame, key: str) -> DataFrame:
    counts = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("status") == "Delayed").alias("delayed_count"),
        F.count_if(F.col("status") == "Faster").alias("faster_count"),
        F.count_if(F.col("status") == "On Time").alias("on_time_count"),
        F.avg("difference_minutes").alias("mean_difference_minutes"),
    )
    return counts.withColumn("delayed_share", F.col("delayed_count") / F.col("row_count")).orderBy(
        F.col(key).asc_nulls_first()
    )


def operator_efficiency(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per operator: batches over, under and on target, and the mean overrun."""
    return _efficiency_summary(efficiency_rows(facts, products), "operator")


def product_efficiency(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: batches over, under and on target, and the mean overrun."""
    return _efficiency_summary(efficiency_rows(facts, products), "product")


def unusual_batches(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Batches far longer than is usual for their product, with the cause that cost them most.

    The limit is the product's upper quartile plus one and a half times the
    distance between its quartiles.  Quartiles are exact: Spark counts equal
    durations, of which there are at most two days' minutes, so a hot product
    stays small.  Of causes with equal minutes the smallest id is named; both
    cause columns are null for a batch without stops.
    """
    timed = facts.where("product is not null and batch_minutes is not null")
    quartiles = timed.groupBy("product").agg(F.percentile("batch_minutes", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"))
    limits = quartiles.select(
        "product", F.col("q")[1].alias("usual_minutes"), (F.col("q")[2] + 1.5 * (F.col("q")[2] - F.col("q")[0])).alias("limit_minutes")
    )
    unusual = timed.join(limits, "product").where("batch_minutes > limit_minutes")
    costliest = (
        stops.join(unusual.select("batch_id"), "batch_id", "left_semi")
        .groupBy("batch_id", "factor_id")
        .agg(F.sum("downtime_minutes").alias("minutes"))
        .groupBy("batch_id")
        .agg(F.max(F.struct("minutes", (-F.col("factor_id")).alias("id"))).alias("top"))
        .select("batch_id", (-F.col("top.id")).alias("factor_id"), F.col("top.minutes").alias("factor_minutes"))
    )
    return unusual.join(costliest, "batch_id", "left").select(
        "batch_id", "product", "operator", "batch_minutes", "usual_minutes", "limit_minutes", "factor_id", "factor_minutes"
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what each query of this module returns; tests compare the Spark
# results with it.  It is written independently of the Spark plans above.

PRODUCT_FLAVORS_SQL = "SELECT flavor, product FROM products"

FLAVOR_PRODUCTION_SQL = f"""{BASE}
        SELECT p.flavor, count(*) AS batch_count, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes
        FROM prep b JOIN pairs p ON p.product = b.product GROUP BY 1"""

TOP_PRODUCT_BY_TIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT product, count(*) AS batch_count, CAST(sum(batch_minutes) AS BIGINT) AS production_minutes FROM prep GROUP BY 1",
        "production_minutes",
        "product",
    )
)

TOP_FLAVOR_BY_TIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT p.flavor, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes "
        "FROM prep b JOIN pairs p ON p.product = b.product JOIN stops s ON s.batch_id = b.batch_id GROUP BY 1",
        "production_minutes",
        "flavor",
    )
)

TOP_FLAVOR_BY_TIME_ONCE_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT p.flavor, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes "
        "FROM prep b JOIN pairs p ON p.product = b.product WHERE b.batch_id IN (SELECT batch_id FROM stops) GROUP BY 1",
        "production_minutes",
        "flavor",
    )
)

TOP_PRODUCT_BY_DOWNTIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT b.product, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN prep b USING (batch_id) "
        "WHERE b.product IN (SELECT product FROM products) GROUP BY 1",
        "downtime_minutes",
        "product",
    )
)

PRODUCT_SUMMARY_SQL = f"""{BASE}, t AS (
            SELECT b.product, count(*) AS batch_count, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes,
                   coalesce(sum(s.downtime_minutes), 0.0) AS downtime_minutes
            FROM prep b LEFT JOIN stops s USING (batch_id) GROUP BY 1)
        SELECT *, {compact_pct('downtime_minutes', 'production_minutes')} AS downtime_pct FROM t"""

PRODUCT_SUMMARY_ONCE_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm FROM stops GROUP BY 1),
        t AS (SELECT b.product, count(*) AS batch_count, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes,
                     coalesce(sum(d.dm), 0.0) AS downtime_minutes
              FROM prep b LEFT JOIN d USING (batch_id) GROUP BY 1)
        SELECT *, {compact_pct('downtime_minutes', 'production_minutes')} AS downtime_pct FROM t"""

FLAVOR_SUMMARY_SQL = f"""{BASE}, t AS (
            SELECT p.flavor, count(*) AS batch_count, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes,
                   coalesce(sum(s.downtime_minutes), 0.0) AS downtime_minutes, count(s.batch_id) AS stop_count
            FROM prep b JOIN pairs p ON p.product = b.product LEFT JOIN stops s ON s.batch_id = b.batch_id GROUP BY 1)
        SELECT *, {compact_pct('downtime_minutes', 'production_minutes')} AS downtime_pct FROM t"""

FLAVOR_SUMMARY_ONCE_SQL = f"""{BASE}, d AS (SELECT batch_id, sum(downtime_minutes) AS dm, count(*) AS sc FROM stops GROUP BY 1),
        t AS (SELECT p.flavor, count(*) AS batch_count, CAST(sum(b.batch_minutes) AS BIGINT) AS production_minutes,
                     coalesce(sum(d.dm), 0.0) AS downtime_minutes, CAST(coalesce(sum(d.sc), 0) AS BIGINT) AS stop_count
              FROM prep b JOIN pairs p ON p.product = b.product LEFT JOIN d ON d.batch_id = b.batch_id GROUP BY 1)
        SELECT *, {compact_pct('downtime_minutes', 'production_minutes')} AS downtime_pct FROM t"""

BATCH_EFFICIENCY_SQL = f"""{BASE}, tg AS (SELECT DISTINCT product, min_batch_minutes FROM products)
        SELECT b.batch_id, b.product, b.operator, b.batch_minutes, tg.min_batch_minutes AS expected_minutes,
               CAST(b.batch_minutes - tg.min_batch_minutes AS DOUBLE) AS difference_minutes,
               CASE WHEN b.batch_minutes > tg.min_batch_minutes THEN 'Delayed'
                    WHEN b.batch_minutes < tg.min_batch_minutes THEN 'Faster' ELSE 'On Time' END AS status
        FROM prep b JOIN tg ON tg.product = b.product"""

EFFICIENCY_FIGURES = """count(*) AS row_count, count(*) FILTER (status = 'Delayed') AS delayed_count, count(*) FILTER (status = 'Faster') AS faster_count,
               count(*) FILTER (status = 'On Time') AS on_time_count, avg(difference_minutes) AS mean_difference_minutes,
               count(*) FILTER (status = 'Delayed') / count(*) AS delayed_share"""
OPERATOR_EFFICIENCY_SQL = f"SELECT operator, {EFFICIENCY_FIGURES} FROM ({BATCH_EFFICIENCY_SQL}) GROUP BY 1"
PRODUCT_EFFICIENCY_SQL = f"SELECT product, {EFFICIENCY_FIGURES} FROM ({BATCH_EFFICIENCY_SQL}) GROUP BY 1"

DOWNTIME_BY_FLAVOR_SQL = f"""{BASE}
        SELECT p.flavor, sum(s.downtime_minutes) AS downtime_minutes
        FROM stops s JOIN prep b USING (batch_id) JOIN pairs p ON p.product = b.product
        WHERE p.flavor IS NOT NULL GROUP BY 1"""

DOWNTIME_BY_PRODUCT_SQL = f"""{BASE}
        SELECT b.product, sum(s.downtime_minutes) AS downtime_minutes
        FROM stops s JOIN prep b USING (batch_id) WHERE b.product IS NOT NULL GROUP BY 1"""

TOP_FLAVOR_BY_DOWNTIME_SQL = (
    f"""{BASE} """
    + ranked_top(
        "SELECT p.flavor, sum(s.downtime_minutes) AS downtime_minutes FROM stops s JOIN prep b USING (batch_id) "
        "JOIN pairs p ON p.product = b.product WHERE p.flavor IS NOT NULL GROUP BY 1",
        "downtime_minutes",
        "flavor",
    )
)

MOST_PRODUCED_PRODUCT_SQL = (
    f"""{BASE}, t AS ("""
    + ranked_top("SELECT product, count(*) AS n FROM prep WHERE product IS NOT NULL GROUP BY 1", "n", "product")
    + ") SELECT product FROM t"
)

MOST_PRODUCED_FLAVOR_SQL = (
    f"""{BASE}, t AS ("""
    + ranked_top(
        "SELECT p.flavor, count(*) AS n FROM prep b JOIN pairs p ON p.product = b.product WHERE p.flavor IS NOT NULL GROUP BY 1",
        "n",
        "flavor",
    )
    + ") SELECT flavor FROM t"
)

UNKNOWN_PRODUCT_BATCHES_SQL = f"""{BASE}
        SELECT product, count(*) AS batch_count FROM prep b
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product = b.product) GROUP BY 1"""

UNUSUAL_BATCHES_SQL = f"""{BASE},
        q AS (SELECT product, quantile_cont(batch_minutes, 0.5) AS usual_minutes,
                     quantile_cont(batch_minutes, 0.75) * 2.5 - quantile_cont(batch_minutes, 0.25) * 1.5 AS limit_minutes
              FROM prep WHERE product IS NOT NULL AND batch_minutes IS NOT NULL GROUP BY product),
        c AS (SELECT batch_id, factor_id, sum(downtime_minutes) AS factor_minutes FROM stops GROUP BY 1, 2
              QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY sum(downtime_minutes) DESC, factor_id) = 1)
        SELECT p.batch_id, p.product, p.operator, p.batch_minutes, q.usual_minutes, q.limit_minutes, c.factor_id, c.factor_minutes
        FROM prep p JOIN q ON q.product = p.product LEFT JOIN c ON c.batch_id = p.batch_id
        WHERE p.batch_minutes > q.limit_minutes"""
