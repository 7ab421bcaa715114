"""Only events whose id occurs again are sorted and moved to find the copy that stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adpulse.functions.joins import maybe_among
from adpulse.operators import ingest, maintenance, partials
from adpulse.plans import warehouse_jobs
from adpulse.sources.store import Warehouse
from tests.made_up import UUID, event, events_of, plan_of

AS_OF = dt.datetime(2026, 3, 11)


def with_position(events):
    return events.withColumn("source_position", F.concat(F.lit("made-up#"), F.monotonically_increasing_id().cast("string")))


def test_a_key_filter_misses_no_wanted_key_and_hits_few_others(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    marked = maybe_among(keys, F.col("key"), keys.where("key % 10 = 0"), "hit")
    assert marked.columns == ["key", "hit"] and marked.count() == 20000
    assert marked.where("key % 10 = 0 AND NOT hit").count() == 0
    assert marked.where("key % 10 > 0 AND hit").count() < 100
    assert maybe_among(keys, F.col("key"), keys.limit(0), "hit").where("hit").count() == 0


def test_events_that_occur_once_are_not_grouped(spark):
    others = [f"{n:08d}{UUID[8:]}" for n in range(50)]
    rows = [event(UUID, "3.0", arrived=3), event(UUID.upper(), "2.0", arrived=2), event(None), event(None)]
    feed = with_position(events_of(spark, rows + [event(i, arrived=None) for i in others]))
    found = ingest.clean_events(feed, AS_OF).collect()
    assert len({r.event_id for r in found}) == len(found) == 53
    assert [int(r.bid_price) for r in found if r.event_id == UUID] == [2]
    assert {r.created_at for r in found if r.event_id in others} == {AS_OF}
    assert "Union" in plan_of(ingest.clean_events(feed, AS_OF))


def test_device_summaries_are_made_without_listing_devices_first(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_tables()
    maintenance.ingest_landing(wh, events_of(spark, [event(UUID), event(None)]), AS_OF, "one")
    summaries = partials.folded(wh, "device_sketches", [dt.date(2026, 3, 10)], AS_OF)
    assert plan_of(summaries).count("Aggregate") == 1
    assert summaries.select(F.hll_sketch_estimate("devices")).collect() == [(1,)]


def test_a_window_compares_only_ids_that_arrived_in_it(spark, tmp_path, monkeypatch):
    other, third = UUID.replace("0", "1"), UUID.replace("0", "2")
    rows = [event(UUID, arrived=1), event(UUID, arrived=5), event(other, arrived=5), event(third, arrived=1), event(None, arrived=5)]
    events_of(spark, rows).withColumn("bid_price", F.col("bid_price").cast("decimal(18,6)")).write.parquet(str(tmp_path / "ad_events.parquet"))
    clean, compared = ingest.clean_events, []
    monkeypatch.setattr(ingest, "clean_events", lambda raw, *a, **k: compared.append(raw.count()) or clean(raw, *a, **k))
    at = dt.datetime(2026, 3, 10)
    found = warehouse_jobs.extract_window(spark, str(tmp_path), at + dt.timedelta(hours=2), at + dt.timedelta(hours=6)).collect()
    assert len(found) == 2 and other in {r.event_id for r in found} and UUID not in {r.event_id for r in found}
    assert compared == [4]
