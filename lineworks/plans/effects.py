"""How long batches take by operator, product, shift and line, each cleared of the others.

A batch's minutes are modelled as a base plus one effect of each dimension, with a
penalty on large effects so that rare values stay near the base.  Batches are first
reduced to one weighted row per combination, and Spark ML's linear regression solves the
model: directly up to a few thousand values, iteratively beyond.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.facts import line_of

DIMENSIONS = ["product", "operator", "shift", "line"]
#: Weight of the squared effects against the squared errors, in batches.
PENALTY = 10.0

_SCHEMA = "dimension string, value string, batch_count long, raw_minutes double, adjusted_minutes double"


def duration_effects(details: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per dimension and value: batches, their mean minutes, and the minutes with all other influences removed."""
    timed = details.where("batch_minutes is not null").withColumn("line", line_of())
    cells = timed.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("batch_count"), F.sum("batch_minutes").cast("double").alias("minutes"))
    # an index needs text for null too; a mark before real values keeps them apart from it
    marked = {f"{d}_key": F.coalesce(F.concat(F.lit("="), d), F.lit("null")) for d in DIMENSIONS}
    cells = cells.withColumns({**marked, "mean_minutes": F.col("minutes") / F.col("batch_count")}).checkpoint()
    n, y = F.col("batch_count"), F.col("mean_minutes")
    batches, mean, square = cells.agg(F.sum(n), F.sum(n * y) / F.sum(n), F.sum(n * y * y) / F.sum(n)).first()
    if not batches:
        return details.sparkSession.createDataFrame([], _SCHEMA)
    indexer = StringIndexer(inputCols=list(marked), outputCols=[f"{d}_index" for d in DIMENSIONS]).fit(cells)
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=[f"{d}_vector" for d in DIMENSIONS], dropLast=False)
    indexed = indexer.transform(cells)
    encoded = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="features").transform(encoder.fit(indexed).transform(indexed))
    spread = math.sqrt(max(square - mean * mean, 0.0))  # by which the solver divides labels and penalty
    solver = LinearRegression(
        labelCol="mean_minutes", weightCol="batch_count", regParam=penalty / batches * spread, standardization=False, tol=1e-10, maxIter=1000
    )
    model = solver.fit(encoded)
    keys = [(d, key) for d, labels in zip(DIMENSIONS, indexer.labelsArray, strict=True) for key in labels]
    adjusted = [(d, key, float(model.intercept + effect)) for (d, key), effect in zip(keys, model.coefficients.toArray(), strict=True)]
    effects = details.sparkSession.createDataFrame(adjusted, "dimension string, key string, adjusted_minutes double")
    values = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(f"{d}_key").alias("key"), F.col(d).alias("value")) for d in DIMENSIONS)))
    raw = cells.select(values.alias("v"), "batch_count", "minutes").groupBy("v.dimension", "v.key", "v.value").agg(
        F.sum("batch_count").alias("batch_count"), (F.sum("minutes") / F.sum("batch_count")).alias("raw_minutes")
    )
    return raw.join(effects, ["dimension", "key"]).select("dimension", "value", "batch_count", "raw_minutes", "adjusted_minutes")
