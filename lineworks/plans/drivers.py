"""What is behind a line's change in monthly downtime."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of
from lineworks.plans.sql_fragments import BASE


def downtime_change_drivers(details: DataFrame) -> DataFrame:
    """Per line and month after a month with batches, the change in downtime split in three.

    ``volume_minutes`` is what more or fewer batches would have cost at the month before's
    downtime per batch, ``mix_minutes`` what the shift between products would have, and
    ``rate_minutes`` the rest: more or fewer minutes lost per batch of the same products.

    The reference minutes of a month's batches, each at its product's rate of the month
    before, need only the product's two months side by side, so a single pass over
    products with rows for a month and the next gives them.
    """
    dated = details.where("production_date is not null")
    month = F.trunc("production_date", "month").alias("month")
    products = dated.groupBy(line_of().alias("line"), month, "product").agg(
        F.count(F.lit(1)).alias("batches"), F.coalesce(F.sum("downtime_minutes"), F.lit(0.0)).alias("minutes")
    )
    totals = products.groupBy("line", "month").agg(F.sum("batches").alias("batches"), F.sum("minutes").alias("minutes"))
    by_month = Window.partitionBy("line").orderBy("month")
    before = F.lag(F.struct("month", "batches", "minutes")).over(by_month)
    totals = totals.withColumn("before", before).where("before.month = add_months(month, -1)")
    totals = totals.withColumn("usual", F.col("before.minutes") / F.col("before.batches"))

    previous = F.lag(F.struct("month", "batches", "minutes")).over(Window.partitionBy("line", "product").orderBy("month"))
    rated = products.withColumn("before", previous).withColumn("made_before", F.coalesce(F.col("before.month") == F.add_months("month", -1), F.lit(False)))
    rate = F.when(F.col("made_before"), F.col("before.minutes") / F.col("before.batches"))
    expected = rated.groupBy("line", "month").agg(
        F.coalesce(F.sum(F.col("batches") * rate), F.lit(0.0)).alias("rated_minutes"),
        F.sum(F.when(~F.col("made_before"), F.col("batches")).otherwise(0)).alias("new_batches"),
    )
    # at the month before's rates this month's batches would have lost rated + new * usual minutes, in its own mix batches * usual
    mix = F.col("rated_minutes") + F.col("new_batches") * F.col("usual") - F.col("batches") * F.col("usual")
    volume = (F.col("batches") - F.col("before.batches")) * F.col("usual")
    joined = totals.join(expected, ["line", "month"]).withColumns({"volume_minutes": volume, "mix_minutes": mix})
    change = F.col("minutes") - F.col("before.minutes")
    return joined.select(
        "line", "month", F.col("minutes").alias("downtime_minutes"), F.col("before.minutes").alias("previous_minutes"),
        "volume_minutes", "mix_minutes", (change - F.col("volume_minutes") - F.col("mix_minutes")).alias("rate_minutes"),
    )


# -- reference SQL -------------------------------------------------------------
# DuckDB SQL over the raw tables (registered as views under their names) that
# states what the query of this module returns; tests compare the Spark results
# with it.  It is written independently of the Spark plans above.

DOWNTIME_CHANGE_DRIVERS_SQL = f"""{BASE},
        b AS (SELECT regexp_extract(source_file, '^[^/]*(/[^/]*)?') AS line, CAST(date_trunc('month', production_date) AS DATE) AS month,
                     coalesce(product, chr(1)) AS product, batch_id FROM cur WHERE production_date IS NOT NULL),
        s AS (SELECT batch_id, sum(downtime_minutes) AS m FROM stops GROUP BY 1),
        p AS (SELECT line, month, product, count(*) AS n, coalesce(sum(m), 0) AS m FROM b LEFT JOIN s USING (batch_id) GROUP BY 1, 2, 3),
        t AS (SELECT line, month, sum(n) AS n, sum(m) AS m FROM p GROUP BY 1, 2),
        c AS (SELECT a.line, a.month, a.n, a.m, z.n AS n0, z.m AS m0 FROM t a JOIN t z ON z.line = a.line AND z.month = a.month - INTERVAL 1 MONTH),
        q AS (SELECT DISTINCT line, product FROM p),
        x AS (SELECT c.line, c.month, sum((coalesce(a.n, 0) / c.n - coalesce(z.n, 0) / c.n0) * coalesce(z.m / z.n, c.m0 / c.n0)) AS mix
              FROM c JOIN q ON q.line = c.line LEFT JOIN p a ON a.line = c.line AND a.month = c.month AND a.product = q.product
                     LEFT JOIN p z ON z.line = c.line AND z.month = c.month - INTERVAL 1 MONTH AND z.product = q.product GROUP BY 1, 2)
        SELECT line, month, m AS downtime_minutes, m0 AS previous_minutes, (n - n0) * m0 / n0 AS volume_minutes, n * mix AS mix_minutes,
               m - m0 - (n - n0) * m0 / n0 - n * mix AS rate_minutes FROM c JOIN x USING (line, month)"""
