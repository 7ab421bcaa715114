"""Records, events and arrivals are read, parsed and moved once."""

from __future__ import annotations

import datetime as dt

from adpulse.operators import ingest, messages
from adpulse.sources.store import Warehouse
from adpulse.streaming.topic import ingest_topic_batch
from tests.made_up import UUID, event, events_of, plan_of

AS_OF = dt.datetime(2026, 3, 11)


def records_of(spark, *ids):
    """Made-up topic records with one event each, a minute apart."""
    payload = (
        '{{"event_id": "{}", "timestamp": "2026-03-10T00:00:00Z", "event_type": "click", "campaign_id": "c", "advertiser_id": "a", '
        '"publisher_id": "p", "content_type": "ctv", "device_id": "d", "device_type": "roku", "bid_price": 1.5, "geo_region": "west"}}'
    )
    rows = [(0, n, "k", payload.format(i), dt.datetime(2026, 3, 10, 0, n)) for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, key string, payload string, broker_time timestamp")


def test_a_payload_is_parsed_once(spark):
    records = records_of(spark, UUID).repartition(1)
    parsed = messages.parse_records(records)
    assert plan_of(parsed).count("parseJson") == 1
    assert [(r.reasons, r.device_id, str(r.bid_price)[:4]) for r in parsed.collect()] == [([], "d", "1.50")]


def test_the_first_topic_batch_does_not_search_for_beaten_records(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_tables()
    records = records_of(spark, UUID, UUID)
    frame, checkpoint, taken = type(records), type(records).checkpoint, []
    monkeypatch.setattr(frame, "checkpoint", lambda rows, *eager: taken.append(rows.columns) or checkpoint(rows, *eager))
    ingest_topic_batch(wh, records, AS_OF, "one")
    assert taken == []
    assert [(r.event_id, r.kafka_offset) for r in wh.events().collect()] == [(UUID, 0)]
    assert [r.status for r in wh.ingestion_log().orderBy("kafka_offset").collect()] == ["success", "skipped"]


def test_events_from_elsewhere_are_deduplicated_with_the_landing_ones(spark):
    other = UUID.replace("0", "1")
    feed = events_of(spark, [event(UUID, arrived=3), event(UUID, arrived=2), event(other, arrived=1)])
    elsewhere = ingest.clean_events(events_of(spark, [event(UUID, "7.0", arrived=1), event(other, "7.0", arrived=2)]), AS_OF)
    found = ingest.clean_events(feed, AS_OF, others=elsewhere)
    assert {(r.event_id, int(r.bid_price)) for r in found.collect()} == {(UUID, 7), (other, 1)}
    assert plan_of(ingest.clean_events(feed, AS_OF, others=feed.select(*found.columns))).count("Aggregate") == 1
