"""The spend forecast: accuracy on days it has not seen, and independence of them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from adpulse.plans import analytics
from adpulse.sources import tables
from tests.conftest import data_root

FIRST, LAST = dt.date(2026, 3, 21), dt.date(2026, 3, 30)


def test_error_is_at_most_half_of_the_actual_spend(spark):
    folder = os.path.join(data_root(), "sf0.1")
    day = F.to_date("timestamp")
    actual = (
        analytics.clean_events(spark, folder).where((day >= F.lit(FIRST)) & (day <= F.lit(LAST)))
        .groupBy("campaign_id").agg(F.sum("bid_price").cast("double").alias("actual"))
    )
    rows = analytics.forecast_spend(spark, folder, FIRST, LAST).join(actual, "campaign_id", "left").fillna(0.0, ["actual"]).collect()
    assert len(rows) == tables.campaigns(spark, folder).count()
    assert sum(abs(r.forecast_spend - r.actual) for r in rows) <= 0.5 * sum(r.actual for r in rows)
