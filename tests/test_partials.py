"""Folding per-load partials gives the same rollups as recomputing from stored events."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import ingest, maintenance, partials
from adpulse.plans.warehouse_jobs import open_warehouse
from adpulse.session import now_utc
from adpulse.sources import tables

NAMES = ("campaign_metrics", "hourly_stats", "publisher_metrics", "advertiser_summary")


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fold_equals_recompute_whatever_the_loads(spark, sf0001):
    wh = open_warehouse(spark, "test-partials")
    raw = tables.landing_events(spark, sf0001, with_position=True)
    as_of = now_utc()
    # Three overlapping arrival slices: devices, campaigns and dates recur across loads.
    slices = [
        raw.where(F.col("created_at") < F.lit("2026-03-10")),
        raw.where((F.col("created_at") >= F.lit("2026-03-10")) & (F.col("created_at") < F.lit("2026-03-20"))),
        raw.where((F.col("created_at") >= F.lit("2026-03-20")) | F.col("created_at").isNull()),
    ]
    for i, part in enumerate(slices):
        maintenance.ingest_landing(wh, part, as_of, f"slice-{i}")
    # An older load run again after the newer ones changes nothing.
    maintenance.ingest_landing(wh, slices[0], as_of, "slice-0")
    dates = sorted(r.event_date for r in wh.events().select("event_date").distinct().collect())
    stored = wh.clean_events()
    recomputed = maintenance.rollup_frames(stored, as_of, NAMES)
    for name in NAMES:
        folded = partials.folded(wh, name, dates, as_of)
        cols = recomputed[name].columns
        same(folded.select(*cols), recomputed[name])
    clean = ingest.clean_events(raw, as_of)
    assert stored.count() == clean.count()
