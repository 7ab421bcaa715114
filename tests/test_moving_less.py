"""Storing events moves no more data than it needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.functions.ids import packed, unpacked
from adpulse.operators import ingest, maintenance, partials
from adpulse.sources.store import Warehouse
from tests.made_up import UUID, event, events_of, plan_of


def test_any_text_survives_packing_and_ids_take_half_the_room(spark):
    texts = [UUID, f"dev_{UUID}", UUID.upper(), UUID.replace("-", ""), UUID + "\n", "é" + UUID, UUID + UUID, "", "x", "\x01" + UUID, None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", packed(F.col("text")).alias("data"))
    found = rows.select("text", unpacked(F.col("data")).alias("back"), F.length("data").alias("size")).collect()
    assert [r.back for r in found] == texts == [r.text for r in found]
    assert [r.size for r in found[:2]] == [17, 21]


def test_events_for_an_empty_store_are_stored_without_a_join(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_tables()
    events = events_of(spark, [event(UUID)])
    assert "Join" not in plan_of(maintenance.new_events(wh, events, "one"))
    maintenance.store_new_events(wh, events, "one")
    maintenance.store_new_events(wh, events, "two")
    assert [(r.event_id, r.device_id, r.load_id) for r in wh.events().collect()] == [(UUID, f"dev_{UUID}", "one")]


def test_the_first_load_is_stored_without_caching_its_events(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_tables()
    events, cached = events_of(spark, [event(UUID), event(None)]), []
    frame, persist = type(events), type(events).persist
    monkeypatch.setattr(frame, "persist", lambda rows, *level: cached.append(rows.columns) or persist(rows, *level))
    first = maintenance.ingest_landing(wh, events, dt.datetime(2026, 3, 11), "one", with_dates=True)
    assert [columns for columns in cached if "event_id" in columns and "reasons" not in columns] == []
    assert first.dates == [dt.date(2026, 3, 10)] and wh.events().count() == 2


def test_devices_are_counted_and_copies_compared_by_packed_ids(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_tables()
    events = events_of(spark, [event(UUID), event(UUID, arrived=2), event(UUID.replace("0", "1"))])
    maintenance.ingest_landing(wh, events, dt.datetime(2026, 3, 11), "one")
    members = partials._left(wh, "device_days", ["campaign_id", "date", "device_id"], [dt.date(2026, 3, 10)])
    assert members.select(F.length("device_id"), "events").collect() == [(21, 2)]
    assert [r.device_id for r in wh.partial("device_days", [dt.date(2026, 3, 10)]).collect()] == [f"dev_{UUID}"]
    assert "unhex" in plan_of(ingest.first_copy_per_id(events, [F.col("created_at")]))
