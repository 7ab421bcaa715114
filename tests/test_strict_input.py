"""Payloads and ids that are almost right, with hand-written answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from adpulse.functions import validation
from adpulse.operators import click_model, messages
from adpulse.plans import model_jobs
from adpulse.session import use_utc

# The event and its faults are made up for the test.
EVENT = {
    "timestamp": "2026-03-01T10:00:00Z", "event_type": "click", "campaign_id": "camp_1", "advertiser_id": "adv_1",
    "publisher_id": "pub_1", "content_type": "ctv", "device_id": "dev_1", "device_type": "roku", "bid_price": 1.5,
    "geo_region": "west",
}
TEXT = json.dumps(EVENT)


@pytest.mark.parametrize(("payload", "reasons"), [
    (TEXT, []),
    (f" {TEXT}\n", []),
    (TEXT + " junk", ["not_json"]),
    (TEXT + TEXT, ["not_json"]),
    (f"{TEXT},{TEXT}", ["not_json"]),
    (TEXT + '],"w":[1', ["not_json"]),
    (f"[{TEXT}]", ["not_json"]),
    ("{}" + "x", ["not_json"]),
    (TEXT[:-1] + ', "note": 1, "note": 2}', []),
    ("", ["null_payload"]),
    (None, ["null_payload"]),
])
def test_payload_must_be_one_object(spark, payload, reasons):
    use_utc(spark)
    rows = spark.createDataFrame([(0, 1, payload)], "kafka_partition int, kafka_offset long, payload string")
    assert messages.parse_records(rows.withColumn("broker_time", F.current_timestamp())).first().reasons == reasons


@pytest.mark.parametrize(("price", "stored"), [("1.000049999999", "1.0000"), ("1.00005", "1.0001"), ("-2.00005", "-2.0001")])
def test_price_is_rounded_once(spark, price, stored):
    use_utc(spark)
    payload = TEXT.replace("1.5", price)
    rows = spark.createDataFrame([(0, 1, payload)], "kafka_partition int, kafka_offset long, payload string")
    parsed = messages.parse_records(rows.withColumn("broker_time", F.current_timestamp()))
    assert str(messages.as_events(parsed).first().bid_price) == stored


def test_an_id_with_a_newline_is_malformed(spark):
    good = "0" * 8 + "-0000-0000-0000-" + "0" * 12
    rows = spark.createDataFrame([(good,), (good + "\n",)], "id string")
    assert [r[0] for r in rows.select(validation.is_uuid(F.col("id"))).collect()] == [True, False]
    device = rows.select(F.concat(F.lit("dev_"), "id").rlike(validation.DEVICE_ID_PATTERN))
    assert [r[0] for r in device.collect()] == [True, False]


def test_every_event_is_in_one_part_of_the_split(spark, sf0001):
    first, second = (
        {r.event_id: r.held for r in model_jobs.feature_frame(spark, sf0001)
         .select("event_id", click_model.is_held_out(F.col("event_id")).alias("held")).collect()}
        for _ in range(2)
    )
    assert first == second
    result = model_jobs.ctr_evaluate(spark, sf0001).first()
    assert result.train_rows + result.test_rows == len(first)
    assert result.test_rows == sum(first.values())


def test_model_jobs(spark, sf0001):
    assert model_jobs.ctr_train(spark, sf0001).first().train_rows > 0
    assert model_jobs.ctr_predict(spark, sf0001).where("predicted_ctr is not null").count() > 0
    ranks = [r["rank"] for r in model_jobs.ctr_feature_importance(spark, sf0001).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    assert model_jobs.ctr_calibration(spark, sf0001).where("predicted_rate between 0 and 1").count() > 0
