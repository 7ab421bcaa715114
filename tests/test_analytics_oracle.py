"""Each read-only job equals its reference SQL on the sf0.01 and odd folders."""

from __future__ import annotations

import pytest

from adpulse.plans import analytics
from adpulse.plans import analytics_sql as sql
from tests.oracle import assert_same

CASES = [
    ("daily", analytics.daily_campaign_metrics, sql.DAILY_CAMPAIGN_METRICS_SQL, ("updated_at",), False),
    ("hourly", analytics.hourly_campaign_stats, sql.HOURLY_CAMPAIGN_STATS_SQL, (), False),
    ("publisher", analytics.publisher_daily, sql.PUBLISHER_DAILY_METRICS_SQL, (), False),
    ("advertiser", analytics.advertiser_daily, sql.ADVERTISER_DAILY_SUMMARY_SQL, (), False),
    ("reach", analytics.reach_per_campaign, sql.CAMPAIGN_REACH_SQL, (), False),
    ("segment", analytics.ctr_by_segment, sql.SEGMENT_CTR_SQL, (), False),
    ("frequency", analytics.frequency_per_campaign, sql.IMPRESSION_FREQUENCY_SQL, (), False),
    ("late", analytics.lateness_by_date, sql.LATE_ARRIVALS_SQL, (), False),
    ("list", analytics.stored_campaign_list, sql.CAMPAIGN_LIST_SQL, (), True),
    ("detail", analytics.stored_campaign_detail, sql.CAMPAIGN_DETAIL_SQL, (), False),
    ("series", analytics.stored_hourly_series, sql.CAMPAIGN_HOURLY_SERIES_SQL, (), True),
    ("kpis", analytics.dashboard_kpis, sql.CAMPAIGN_KPIS_SQL, (), False),
    ("split", analytics.ctv_share_split, sql.CTV_SPLIT_SQL, (), False),
    ("filtered", analytics.filtered_campaign_list, sql.CAMPAIGN_LIST_FILTERED_SQL, (), False),
    ("comparison", analytics.compare_campaigns, sql.CAMPAIGN_COMPARISON_SQL, (), False),
    ("publishers", analytics.publishers_of_campaign, sql.CAMPAIGN_PUBLISHERS_SQL, (), False),
    ("advertiser_campaigns", analytics.campaigns_of_advertiser, sql.ADVERTISER_CAMPAIGNS_SQL, (), False),
    ("profile", analytics.landing_feed_profile, sql.FEED_PROFILE_SQL, (), False),
    ("validate", analytics.validated_landing, sql.EVENTS_VALIDATE_SQL, (), False),
    ("dedup", analytics.deduplicated_landing, sql.EVENTS_DEDUP_SQL, (), False),
    ("rejections", analytics.landing_rejections, sql.REJECTION_SUMMARY_SQL, (), False),
    ("duplicates", analytics.duplicate_ids, sql.CONFLICTING_DUPLICATES_SQL, (), False),
    ("offsets", analytics.topic_offsets, sql.TOPIC_OFFSET_AUDIT_SQL, (), False),
    ("drift", analytics.stored_rollup_drift, sql.ROLLUP_DRIFT_SQL, (), False),
    ("pacing", analytics.pacing, sql.CAMPAIGN_PACING_SQL, (), False),
    ("statement", analytics.statement_per_advertiser, sql.ADVERTISER_STATEMENT_SQL, (), False),
    ("overlap", analytics.overlap_of_publishers, sql.PUBLISHER_OVERLAP_SQL, (), False),
    ("attribution", analytics.credited_clicks, sql.CLICK_ATTRIBUTION_SQL, ("click_id", "impression_id"), False),
    ("reach_curve", analytics.reach_by_day, sql.REACH_CURVE_SQL, (), False),
    ("reconcile", analytics.stored_rollup_reconcile, sql.HOURLY_DAILY_RECONCILE_SQL, (), False),
]


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,query,drop,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder_name, name, job, query, drop, ordered):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(spark, folder), query, folder, drop=drop, ordered=ordered)
