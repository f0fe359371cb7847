"""Per-batch models: expected downtime minutes and the risk of any stop.

Features are product, operator, shift and calendar month.  Each categorical
feature is replaced by a smoothed mean of the label over its level (target
encoding: one aggregation and one join per feature).  A Spark ML linear or
logistic regression with an intercept combines the four encodings.  The
regression is fitted on out-of-fold encodings, so no training row's own label
leaks into its feature.  Predictions use the means of all training rows, with
the prior for levels never seen.  Should the fit still do worse than
predicting the overall mean on the training batches, that mean is returned
instead.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("product", "operator", "shift", "month")
# Pseudo-count pulling rare levels toward the overall mean.
PRIOR_WEIGHT = 20.0
# Training rows are encoded out of fold: with means of the other folds.
FOLDS = 5
# Probabilities are kept this far from 0 and 1 when scoring log loss.
PROBABILITY_FLOOR = 1e-6


def model_frame(facts: DataFrame) -> DataFrame:
    """Labels and features per current batch."""
    return facts.select(
        "batch_id",
        "product",
        "operator",
        "shift",
        F.month("production_date").alias("month"),
        F.coalesce(F.col("downtime_minutes"), F.lit(0.0)).alias("downtime_label"),
        (F.col("stop_count") > 0).cast("double").alias("stop_label"),
    )


def encode_levels(train: DataFrame, label: str, prior: float, weight: float = PRIOR_WEIGHT):
    """Training rows with ``oof_<feature>`` and ``enc_<feature>``, and the level means.

    ``enc_<feature>`` is the label's smoothed mean over the feature's level
    among all training rows; the returned (feature, means) pairs apply it to
    other batches.  ``oof_<feature>`` leaves out the row's own fold (folds by
    a hash of batch_id): encoding a row with a mean that includes its own
    label leaks the label into the feature, and a regression fitted on such
    encodings trusts them more than they deserve on new batches.

    Per feature, one aggregation by level and fold over the training rows
    gives both encodings, and one join adds them.  These tables have one row
    per level and fold, and splitting by fold also spreads a hot level over
    several join keys.
    """
    base = train.withColumn("_fold", F.pmod(F.xxhash64("batch_id"), F.lit(FOLDS)))
    out, means = base, []
    for feature in FEATURES:
        per_fold = base.groupBy(feature, "_fold").agg(F.sum(label).alias("_fs"), F.count(F.lit(1)).alias("_fn"))
        totals = per_fold.groupBy(feature).agg(F.sum("_fs").alias("_ts"), F.sum("_fn").alias("_tn"))
        smoothed = (F.col("_ts") + F.lit(prior * weight)) / (F.col("_tn") + F.lit(weight))
        means.append((feature, totals.select(F.col(feature).alias("_level"), smoothed.alias(f"enc_{feature}"))))
        both = per_fold.join(totals.withColumnRenamed(feature, "_level"), per_fold[feature].eqNullSafe(F.col("_level")))
        encoding = both.select(
            "_level",
            F.col("_fold").alias("_level_fold"),
            (
                (F.col("_ts") - F.col("_fs") + F.lit(prior * weight)) / (F.col("_tn") - F.col("_fn") + F.lit(weight))
            ).alias(f"oof_{feature}"),
            smoothed.alias(f"enc_{feature}"),
        )
        condition = out[feature].eqNullSafe(encoding["_level"]) & (out["_fold"] == encoding["_level_fold"])
        out = out.join(encoding, condition, "left").drop("_level", "_level_fold")
    return out.drop("_fold"), means


def apply_level_means(df: DataFrame, means: list[tuple[str, DataFrame]], prior: float) -> DataFrame:
    """Add ``enc_<feature>`` columns from training means; an unseen level gets the prior."""
    out = df
    for feature, stats in means:
        out = out.join(stats, out[feature].eqNullSafe(stats["_level"]), "left").drop("_level")
        out = out.withColumn(f"enc_{feature}", F.coalesce(F.col(f"enc_{feature}"), F.lit(prior)))
    return out


def _assemble(df: DataFrame, prefix: str, transform=None, output: str = "features") -> DataFrame:
    cols = [f"{prefix}_{f}" for f in FEATURES]
    values = [F.col(c) if transform is None else transform(F.col(c)) for c in cols]
    shaped = df.select(*[c for c in df.columns if c not in cols], *[v.alias(c) for v, c in zip(values, cols)])
    return VectorAssembler(inputCols=cols, outputCol=output).transform(shaped)


def _fit_and_score(facts, score, label_column, prior_of, transform, estimator, predict, check):
    data = model_frame(facts).select("batch_id", *FEATURES, F.col(label_column).alias("label"))
    prior = prior_of(data)
    encoded_rows, means = encode_levels(data, "label", prior)
    # fit on out-of-fold encodings; the full ones score the training batches.
    # Stored in the shared checkpoint folder, so the iterations of the fit,
    # the quality check and the returned scores all read it.
    encoded = _assemble(
        _assemble(encoded_rows, "oof", transform, "features"), "enc", transform, "full_features"
    ).checkpoint()
    model = estimator.fit(encoded)
    use_model = check(predict(model, encoded), prior)
    if score is None:
        targets = encoded.drop("features").withColumnRenamed("full_features", "features")
    else:
        rows = model_frame(score).select("batch_id", *FEATURES, F.col(label_column).alias("label"))
        targets = _assemble(apply_level_means(rows, means, prior), "enc", transform)
    return predict(model, targets), use_model, prior


def downtime_minutes_model(facts: DataFrame, score: DataFrame | None = None) -> DataFrame:
    """Predicted total downtime minutes (at least 0), fitted on ``facts``.

    Predictions are for every batch of ``score`` (by default ``facts``
    itself); encodings and coefficients come from ``facts`` alone, so a
    separate ``score`` frame measures held-out accuracy.
    """

    def predict(model, frame: DataFrame) -> DataFrame:
        return model.transform(frame).select("batch_id", "label", F.greatest(F.col("prediction"), F.lit(0.0)).alias("p"))

    def check(scored: DataFrame, mean: float) -> bool:
        mse = scored.agg(
            F.avg((F.col("p") - F.col("label")) ** 2).alias("model"),
            F.avg((F.lit(mean) - F.col("label")) ** 2).alias("base"),
        ).first()
        return mse["model"] is not None and mse["model"] <= mse["base"]

    scored, use_model, mean = _fit_and_score(
        facts,
        score,
        "downtime_label",
        lambda data: data.agg(F.avg("label")).first()[0] or 0.0,
        None,
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal"),
        predict,
        check,
    )
    prediction = F.col("p") if use_model else F.lit(max(mean, 0.0))
    return scored.select("batch_id", prediction.cast("double").alias("predicted_downtime_minutes"))


def _log_loss(p: F.Column, y: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(PROBABILITY_FLOOR)), F.lit(1 - PROBABILITY_FLOOR))
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def stop_risk_model(facts: DataFrame, score: DataFrame | None = None) -> DataFrame:
    """Probability of at least one stop for every batch of ``score``, fitted on ``facts``."""
    floor = PROBABILITY_FLOOR

    def logit(c: F.Column) -> F.Column:
        q = F.least(F.greatest(c, F.lit(floor)), F.lit(1 - floor))
        return F.log(q / (1 - q))

    def predict(model, frame: DataFrame) -> DataFrame:
        return model.transform(frame).select("batch_id", "label", _positive_probability())

    def check(scored: DataFrame, rate: float) -> bool:
        loss = scored.agg(
            F.avg(_log_loss(F.col("p"), F.col("label"))).alias("model"),
            F.avg(_log_loss(F.lit(rate), F.col("label"))).alias("base"),
        ).first()
        return loss["model"] is not None and math.isfinite(loss["model"]) and loss["model"] <= loss["base"]

    scored, use_model, rate = _fit_and_score(
        facts,
        score,
        "stop_label",
        lambda data: data.agg(F.avg("label")).first()[0] or 0.0,
        logit,
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, maxIter=100),
        predict,
        check,
    )
    probability = F.col("p") if use_model else F.lit(rate)
    return scored.select("batch_id", probability.cast("double").alias("stop_probability"))


def _positive_probability() -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))[1].alias("p")
