"""Approximate aggregates and models meet their stated error bounds and laws."""

import math

import pytest
from pyspark.sql import functions as F

from lineworks import jobs
from lineworks.jobs import LineInputs


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return LineInputs(spark, f"{data_dir}/odd")


def test_approx_operators_per_day_within_five_percent(spark, inputs):
    approx = {r[0]: r[1] for r in jobs.approx_operators_per_day(spark, inputs.folder).collect()}
    exact = {
        r[0]: r[1]
        for r in inputs.facts.where(F.col("production_date").isNotNull())
        .groupBy("production_date")
        .agg(F.count_distinct("operator"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert 0 <= approx[day] and abs(approx[day] - n) <= 0.05 * n


def _rank_ok(values, q, estimate):
    values = sorted(values)
    n = len(values)
    if estimate not in values:
        return False
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_approx_stop_quantiles(spark, inputs):
    got = {r["factor_id"]: r for r in jobs.approx_stop_minutes_quantiles(spark, inputs.folder).collect()}
    values = {}
    for r in inputs.stops.collect():
        values.setdefault(r["factor_id"], []).append(r["downtime_minutes"])
    assert got.keys() == values.keys()
    for fid, vals in values.items():
        assert got[fid]["stop_count"] == len(vals)
        assert _rank_ok(vals, 0.5, got[fid]["p50_minutes"]) and _rank_ok(vals, 0.9, got[fid]["p90_minutes"])


def test_approx_batch_quantiles(spark, inputs):
    got = {r["product"]: r for r in jobs.approx_batch_minutes_quantiles(spark, inputs.folder).collect()}
    values = {}
    for r in inputs.facts.where(F.col("batch_minutes").isNotNull()).select("product", "batch_minutes").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    assert got.keys() == values.keys()
    for product, vals in values.items():
        assert got[product]["batch_count"] == len(vals)
        assert _rank_ok(vals, 0.5, got[product]["p50_minutes"]) and _rank_ok(vals, 0.95, got[product]["p95_minutes"])


def test_downtime_model_beats_the_mean(spark, inputs):
    pred = jobs.downtime_minutes_model(spark, inputs.folder)
    labels = inputs.facts.select("batch_id", F.coalesce("downtime_minutes", F.lit(0.0)).alias("y"))
    joined = labels.join(pred, "batch_id", "inner")
    assert joined.count() == labels.count() == pred.count()
    mean = labels.agg(F.avg("y")).first()[0]
    stats = joined.agg(
        F.avg((F.col("predicted_downtime_minutes") - F.col("y")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("y")) ** 2).alias("base"),
        F.min("predicted_downtime_minutes").alias("low"),
    ).first()
    assert stats["low"] >= 0 and stats["model"] <= stats["base"]


def test_stop_risk_model_beats_the_base_rate(spark, inputs):
    pred = jobs.stop_risk_model(spark, inputs.folder)
    labels = inputs.facts.select("batch_id", (F.col("stop_count") > 0).cast("double").alias("y"))
    joined = labels.join(pred, "batch_id", "inner")
    assert joined.count() == labels.count() == pred.count()
    rate = labels.agg(F.avg("y")).first()[0]

    def loss(p):
        q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return -(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1 - q))

    stats = joined.agg(
        F.avg(loss(F.col("stop_probability"))).alias("model"),
        F.avg(loss(F.lit(rate))).alias("base"),
        F.min("stop_probability").alias("low"),
        F.max("stop_probability").alias("high"),
    ).first()
    assert 0 <= stats["low"] and stats["high"] <= 1 and stats["model"] <= stats["base"]


def test_smoothed_forecast_follows_the_recursion(spark, inputs):
    rows = jobs.downtime_smoothed_forecast(spark, inputs.folder).collect()
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    s = None
    for r in rows:
        s = r["downtime_minutes"] if s is None else 0.3 * r["downtime_minutes"] + 0.7 * s
        assert r["smoothed_minutes"] == pytest.approx(s, rel=1e-9, abs=1e-6)


def _held_out_split(facts):
    # a fifth of the batches, chosen by a hash of their id, are kept out of the fit
    held = F.pmod(F.xxhash64("batch_id"), F.lit(5)) == 0
    return facts.where(~held), facts.where(held)


def test_downtime_model_beats_the_mean_on_held_out_batches(spark, inputs):
    from lineworks.plans.models import downtime_minutes_model

    train, test = _held_out_split(inputs.facts)
    y = F.coalesce("downtime_minutes", F.lit(0.0))
    mean = train.agg(F.avg(y)).first()[0]
    pred = downtime_minutes_model(train, test).join(test.select("batch_id", y.alias("y")), "batch_id")
    stats = pred.agg(
        F.avg((F.col("predicted_downtime_minutes") - F.col("y")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("y")) ** 2).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats["n"] == test.count() and stats["model"] <= stats["base"]


def test_stop_risk_model_beats_the_base_rate_on_held_out_batches(spark, inputs):
    from lineworks.plans.models import stop_risk_model

    train, test = _held_out_split(inputs.facts)
    y = (F.col("stop_count") > 0).cast("double")
    rate = train.agg(F.avg(y)).first()[0]

    def loss(p):
        q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return -(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1 - q))

    pred = stop_risk_model(train, test).join(test.select("batch_id", y.alias("y")), "batch_id")
    stats = pred.agg(
        F.avg(loss(F.col("stop_probability"))).alias("model"),
        F.avg(loss(F.lit(rate))).alias("base"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats["n"] == test.count() and stats["model"] <= stats["base"]
