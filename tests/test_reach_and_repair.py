"""Reach from stored summaries, and repair of quarantined rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import audiences, ingest, maintenance, rollups
from adpulse.plans import analytics, analytics_sql, warehouse_jobs
from adpulse.session import now_utc
from adpulse.sources import tables
from adpulse.sources.store import Warehouse
from tests.oracle import assert_same


def test_estimates_are_close_to_an_exact_count(spark, sf001):
    estimates = {r.advertiser_id: r for r in warehouse_jobs.reach_of_advertisers(spark, sf001).collect()}
    campaigns = tables.campaigns(spark, sf001)
    day = F.to_date("timestamp")
    exact = (
        analytics.clean_events(spark, sf001).drop("advertiser_id").join(campaigns, "campaign_id")
        .where((day >= F.col("flight_start")) & (F.col("flight_end").isNull() | (day <= F.col("flight_end"))))
        .groupBy("advertiser_id").agg(F.count_distinct("device_id").alias("n"))
    )
    exact = {r.advertiser_id: r.n for r in exact.collect()}
    booked = {r.advertiser_id: r.n for r in campaigns.groupBy("advertiser_id").agg(F.count("*").alias("n")).collect()}
    assert {a: r.campaigns for a, r in estimates.items()} == booked
    assert all(r.approx_reach == 0 for a, r in estimates.items() if a not in exact)
    errors = [abs(estimates[a].approx_reach - n) / n for a, n in exact.items()]
    assert max(errors) <= 0.15 and sum(errors) <= 0.05 * len(errors)
    assert all(abs(estimates[a].approx_reach - n) <= 2 for a, n in exact.items() if n <= 50)


def test_summaries_do_not_depend_on_the_order_of_arrival(spark, sf0001, tmp_path):
    feed = tables.landing_events(spark, sf0001, with_position=True)
    late = F.pmod(F.xxhash64("source_position"), F.lit(2)) == 0
    answers = []
    for i, parts in enumerate(([feed], [feed.where(late), feed.where(~late)], [feed.where(~late), feed.where(late)])):
        wh = warehouse_jobs.open_warehouse(spark, "order", str(tmp_path / str(i)))
        for n, part in enumerate(parts):
            maintenance.refresh_after_load(wh, part, now_utc(), f"part-{n}", ("device_sketches",))
        answers.append(sorted(audiences.advertiser_reach(wh.rollup("device_sketches"), tables.campaigns(spark, sf0001)).collect()))
    assert answers[0] == answers[1] == answers[2]


def test_repaired_rows_are_added_once(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    added = warehouse_jobs.recover_rejected(spark, odd, store)
    assert_same(added, analytics_sql.RECOVERED_EVENTS_SQL, odd, drop=("event_id", "created_at"))
    assert added.count() > 0
    wh = Warehouse(spark, store)
    events = wh.events().count()
    assert maintenance.tidy_types(wh.rejected()).where(ingest.validation.breaks_none()).count() == 0
    fresh = rollups.daily_metrics(wh.clean_events(), now_utc()).drop("updated_at")
    assert wh.rollup("campaign_metrics").drop("updated_at").exceptAll(fresh).count() == 0
    quarantined = wh.rejected().count()
    # The whole job again: the feed's rows are stored, and the repaired ones are not quarantined anew.
    assert warehouse_jobs.recover_rejected(spark, odd, store).count() == 0
    assert (wh.events().count(), wh.rejected().count()) == (events, quarantined)
