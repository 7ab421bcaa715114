"""Click model: feature layout, planted signal, reload identity, request scoring."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adpulse.operators import click_model as cm
from adpulse.plans import model_jobs


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up events for the test: clicks are far likelier on one device type."""
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        device = rng.choice(["roku", "smart_tv", "fire_tv", "desktop"])
        p = 0.45 if device == "desktop" else 0.03
        rows.append(
            (
                f"id-{i}",
                1 if rng.random() < p else 0,
                round(rng.uniform(0.5, 8.0), 4),
                rng.randrange(24),
                rng.choice(["ctv", "mobile", "desktop"]),
                device,
                rng.choice(["west", "midwest", "northeast"]),
            )
        )
    schema = "event_id string, label int, bid_price double, hour_of_day int, content_type string, device_type string, geo_region string"
    return spark.createDataFrame(rows, schema)


def test_planted_signal_ranks_first_and_separates(spark, planted, tmp_path):
    train = planted.where(~cm.is_held_out(F.col("event_id")))
    held = planted.where(cm.is_held_out(F.col("event_id")))
    trained = cm.train(train, dt.datetime(2026, 4, 1))
    ranked = sorted(cm.importances(trained.model), key=lambda kv: -kv[1])
    assert ranked[0][0] == "device_type"
    assert abs(sum(v for _, v in ranked) - 1.0) < 1e-9
    assert cm.auc(cm.score(trained.model, held)) > 0.7
    # A reloaded model scores identically.
    path = cm.save(spark, trained, str(tmp_path / "models"))
    version, reloaded = cm.load(spark, path)
    assert version == trained.version
    a = cm.score(trained.model, held).select("event_id", F.col("click_probability").alias("a"))
    b = cm.score(reloaded, held).select("event_id", F.col("click_probability").alias("b"))
    assert a.join(b, "event_id").where(F.col("a") != F.col("b")).count() == 0


def test_requests_unseen_values_and_unscorable_rows(spark, planted):
    trained = cm.train(planted, dt.datetime(2026, 4, 1))
    requests = spark.createDataFrame(
        [
            (1, dt.datetime(2026, 4, 1), "ctv", "desktop", "west", 2.5, 20),
            (2, dt.datetime(2026, 4, 1), "ctv", "desktop", "west", 2.5, 20),
            (3, dt.datetime(2026, 4, 1), "tablet", "game_console", "mars", -1.0, 3),
            (4, dt.datetime(2026, 4, 1), None, "roku", "west", 1.0, 5),
            (5, dt.datetime(2026, 4, 1), "ctv", "roku", "west", 1.0, 24),
            (6, dt.datetime(2026, 4, 1), "ctv", "roku", "west", None, 5),
        ],
        "request_id long, requested_at timestamp, content_type string, device_type string, geo_region string, "
        "bid_price double, hour_of_day int",
    )
    out = {r.request_id: r for r in cm.predict_requests(trained.model, trained.version, requests).collect()}
    assert out[1].click_probability == out[2].click_probability
    assert 0.0 <= out[3].click_probability <= 1.0
    assert out[4].click_probability is None and out[5].click_probability is None and out[6].click_probability is None
    assert out[1].predicted_ctr == pytest.approx(out[1].click_probability)
    assert {r.model_version for r in out.values()} == {trained.version}


def test_feature_rows_have_one_indicator_per_group(spark, sf0001):
    feats = model_jobs.click_features(spark, sf0001)
    rows = feats.collect()
    vocab = [sorted({getattr(r, c) for r in rows}) for c in cm.CATEGORICAL]
    width = 2 + sum(len(v) for v in vocab)
    for r in rows:
        assert len(r.features) == width
        assert r.features[0] == r.bid_price and r.features[1] == r.hour_of_day
        start = 2
        for col, values in zip(cm.CATEGORICAL, vocab):
            group = r.features[start : start + len(values)]
            assert sum(group) == 1.0 and group[values.index(getattr(r, col))] == 1.0
            start += len(values)


def test_equal_events_train_as_one_weighted_row(planted):
    ranges = cm.price_ranges(planted)
    once = cm.weighted_rows(planted, ranges)
    many = cm.weighted_rows(planted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))), ranges)
    assert many.count() == once.count()
    assert (once.agg(F.sum("weight")).first()[0], many.agg(F.sum("weight")).first()[0]) == (6000, 120000)
