"""Approximate distinct devices stay within the stated error bounds of the exact counts."""

from __future__ import annotations

import pytest

from adpulse.plans import analytics


def check_bounds(pairs):
    errors = [abs(a - e) / e for e, a in pairs if e > 0]
    assert sum(errors) / len(errors) <= 0.05
    assert max(errors) <= 0.15
    assert all(abs(a - e) <= 2 for e, a in pairs if e <= 50)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_daily_approx_devices(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    exact = analytics.daily_campaign_metrics(spark, folder).select("campaign_id", "date", "impressions", "unique_devices")
    approx = analytics.approx_daily_devices(spark, folder)
    rows = exact.join(approx, ["campaign_id", "date", "impressions"]).collect()
    assert len(rows) == exact.count() == approx.count()
    check_bounds([(r.unique_devices, r.approx_devices) for r in rows])


def test_campaign_approx_reach(spark, sf001):
    exact = analytics.reach_per_campaign(spark, sf001)
    approx = analytics.approx_reach_per_campaign(spark, sf001)
    rows = exact.join(approx, ["campaign_id", "events"]).collect()
    assert len(rows) == exact.count()
    check_bounds([(r.reach, r.approx_reach) for r in rows])
