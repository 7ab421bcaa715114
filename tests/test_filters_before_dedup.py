"""Filters that run before deduplication don't change which copy wins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.operators import ingest
from adpulse.plans import analytics
from adpulse.sources import tables
from adpulse.session import use_utc

AS_OF = dt.datetime(2026, 4, 1)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_a_copy_that_names_another_campaign_still_wins(spark, request, folder):
    use_utc(spark)
    raw = tables.landing_events(spark, request.getfixturevalue(folder), with_position=True)
    # The re-sent copies are made up for the test: earlier ones, under another campaign.
    again = raw.where("event_id is not null and campaign_id = 'camp_0000042'").where(F.xxhash64("event_id") % 3 == 0)
    moved = again.withColumn("campaign_id", F.lit("camp_other")).withColumn("created_at", F.col("created_at") - F.expr("interval 1 hour"))
    both = raw.union(moved)
    wanted = F.col("campaign_id") == "camp_0000042"
    filtered = ingest.clean_events(both, AS_OF, where=wanted)
    plain = ingest.clean_events(both, AS_OF).where(wanted)
    assert plain.count() > 0
    assert filtered.exceptAll(plain).count() == 0 and plain.exceptAll(filtered).count() == 0


def test_the_filter_is_pushed_to_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    report = analytics.publishers_of_campaign(spark, sf0001, "camp_0001000")
    plan = report._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(campaign_id,camp_0001000)" in plan
