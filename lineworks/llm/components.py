"""Connected components of a graph held as a table of links.

Alternating star contraction: every node's larger neighbours are linked to its
smallest one, then every node's smaller neighbours are.  The links become one
star per component after a number of rounds that grows with the logarithm of
the component's size.  Each round is a few aggregations and joins over stored
tables; nothing is gathered in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.llm.storage import stored


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links; one row per round reaches the driver."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it reaches.

    ``links`` has two columns of longs, in either order.  The result has
    ``node`` and ``component`` for every node but the smallest of each
    component; links of a node to itself and links with a null are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    before = _digest(links)
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        smallest = stored(both.groupBy("node").agg(F.least(F.min("other"), "node").alias("to")), "smallest")
        large = stored(
            both.join(smallest, "node").where("other > node").select(F.col("other").alias("high"), F.col("to").alias("low")).distinct(),
            "large-stars",
        )
        smallest = stored(large.groupBy("high").agg(F.min("low").alias("to")), "smallest")
        links = stored(
            large.join(smallest, "high").where("low > to").select(F.col("low").alias("high"), F.col("to").alias("low")).union(smallest).distinct(),
            "links",
        )
        after = _digest(links)
        if after == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = after
