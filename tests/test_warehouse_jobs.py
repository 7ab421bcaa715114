"""Writing jobs: results equal their reference SQL, and reruns change nothing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from adpulse.operators import ingest, maintenance
from adpulse.plans import analytics, warehouse_jobs
from adpulse.plans import analytics_sql, warehouse_jobs_sql
from adpulse.session import now_utc
from adpulse.sources import tables
from tests.oracle import assert_same, duck_rows


def test_upsert_daily_replaces_fresh_keys_and_keeps_the_rest(spark, odd):
    assert_same(warehouse_jobs.upsert_daily(spark, odd), warehouse_jobs_sql.UPSERTED_DAILY_SQL, odd,
                drop=("updated_at",))


def test_upsert_hourly_matches_sql(spark, sf001):
    assert_same(warehouse_jobs.upsert_hourly(spark, sf001), warehouse_jobs_sql.UPSERTED_HOURLY_SQL, sf001)


def test_refresh_date_range_rewrites_only_the_range(spark, odd):
    out = warehouse_jobs.refresh_date_range(spark, odd)
    assert_same(out, warehouse_jobs_sql.REFRESHED_DATE_RANGE_SQL, odd, drop=("updated_at",))
    stored = tables.stored_daily(spark, odd)
    outside = out.where(~F.col("date").between("2026-03-10", "2026-03-12"))
    # Rows outside the range keep every stored value, updated_at included.
    assert outside.exceptAll(stored).count() == 0


def test_rebuild_totals_agree_with_sql(spark, sf001):
    assert_same(warehouse_jobs.rebuild_rollups(spark, sf001), warehouse_jobs_sql.REBUILT_ROLLUP_TOTALS_SQL, sf001)


def test_extract_load_and_archive_hold_the_window(spark, odd):
    sql = warehouse_jobs_sql.EXTRACTED_WINDOW_SQL
    extracted = warehouse_jobs.extract_window(spark, odd)
    assert_same(extracted, sql, odd, drop=("event_id",))
    loaded = warehouse_jobs.load_extract(spark, odd)
    assert_same(loaded, sql, odd, drop=("event_id",))
    assert loaded.select("event_id").distinct().count() == loaded.count()
    archived = warehouse_jobs.archive_window(spark, odd)
    assert archived.count() == extracted.count()
    bad_days = archived.where(
        (F.col("year") != F.year(F.to_date("timestamp"))) | (F.col("day") != F.dayofmonth(F.to_date("timestamp")))
    )
    assert bad_days.count() == 0


def test_consecutive_windows_are_disjoint_and_cover_supplied_arrivals(spark, sf0001):
    import datetime as dt

    bounds = [dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 20), dt.datetime(2026, 6, 1)]
    parts = [warehouse_jobs.extract_window(spark, sf0001, lo, hi) for lo, hi in zip(bounds, bounds[1:])]
    ids = [r.event_id for p in parts for r in p.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    supplied = ingest.clean_events(
        tables.landing_events(spark, sf0001, with_position=True), now_utc(), keep_supplied_flag=True
    ).where("created_at_supplied")
    assert len(ids) == supplied.count()


def test_ingest_stores_clean_events_and_a_rerun_appends_nothing(spark, odd):
    wh = warehouse_jobs.open_warehouse(spark, "test-ingest")
    raw = tables.landing_events(spark, odd, with_position=True)
    as_of = now_utc()
    maintenance.ingest_landing(wh, raw, as_of, "feed-a")
    first_count = wh.clean_events().count()
    assert first_count == analytics.clean_events(spark, odd).count()
    # The same rows again under a new load id: every id is already stored.
    maintenance.ingest_landing(wh, raw, as_of, "feed-b")
    assert wh.events().where("load_id = 'feed-b'").count() == 0
    # The same load id again: its own partitions are replaced, not doubled.
    maintenance.ingest_landing(wh, raw, as_of, "feed-a")
    assert wh.events().count() == first_count
    assert wh.rejected().count() == ingest.validate(raw).where(F.size("reasons") > 0).count()
    cols, rows = duck_rows(f"WITH {analytics_sql.CLEAN_EVENTS_CTE} SELECT count(*) FROM clean", odd)
    assert rows[0][0] == first_count


def test_report_json_keeps_null_fields(spark, sf001):
    out = warehouse_jobs.campaign_list_json(spark, sf001).collect()
    listed = {r.campaign_id: r for r in analytics.stored_campaign_list(spark, sf001).collect()}
    assert len(out) == len(listed)
    for r in out:
        obj = json.loads(r.json)
        assert set(obj) == {"campaign_id", "total_impressions", "total_clicks", "overall_ctr", "total_spend"}
        row = listed[r.campaign_id]
        assert obj["total_impressions"] == row.total_impressions
        assert (obj["overall_ctr"] is None) == (row.overall_ctr is None)


def test_hourly_run_loads_every_window_once(spark, sf0001):
    import datetime as dt

    bounds = [dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 15), dt.datetime(2026, 6, 1)]
    windows = list(zip(bounds, bounds[1:]))
    rows = warehouse_jobs.hourly_run(spark, sf0001, windows).collect()
    sizes = [warehouse_jobs.extract_window(spark, sf0001, *w).count() for w in windows]
    by_step = {step: [r.rows for r in rows if r.step == step] for step in ("extract", "load", "archive")}
    assert by_step == {"extract": sizes, "load": [sizes[0], sum(sizes)], "archive": [sizes[0], sum(sizes)]}
    assert all(r.rows > 0 for r in rows)
