"""Rollups of clean events: daily, hourly, publisher, advertiser, reach, segments.

Each is one ``groupBy`` with partial (map-side) aggregation, so even the
hottest campaign is pre-aggregated in every task before the shuffle. Exact
distinct counts shuffle first by (group, device), which spreads a hot group
over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.metrics import (
    count_when,
    ctr,
    exact_mean,
    is_click,
    is_ctv_impression,
    is_impression,
    utc_date,
    utc_hour,
)

# Relative standard deviation asked of the HyperLogLog++ sketches; small
# groups are counted almost exactly by its linear-counting range.
APPROX_RSD = 0.02


def daily_metrics(events: DataFrame, as_of: datetime) -> DataFrame:
    """Per (campaign_id, UTC date): counts, CTR, spend, exact mean price,
    distinct devices and CTV impressions. Spend and mean price cover every
    event type; a day without impressions keeps its row with a null CTR."""
    grouped = events.groupBy(F.col("campaign_id"), utc_date(F.col("timestamp")).alias("date")).agg(
        count_when(is_impression()).alias("impressions"),
        count_when(is_click()).alias("clicks"),
        F.sum("bid_price").alias("_spend"),
        F.count("bid_price").alias("_priced"),
        F.count_distinct("device_id").alias("unique_devices"),
        count_when(is_ctv_impression()).alias("ctv_impressions"),
    )
    return grouped.select(
        "campaign_id",
        "date",
        "impressions",
        "clicks",
        ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
        F.col("_spend").cast(schemas.SPEND).alias("total_spend"),
        exact_mean(F.col("_spend"), F.col("_priced")).cast(schemas.PRICE).alias("avg_bid_price"),
        "unique_devices",
        "ctv_impressions",
        F.lit(as_of).cast("timestamp").alias("updated_at"),
    )


def hourly_stats(events: DataFrame) -> DataFrame:
    """Per (campaign_id, UTC hour) that has events: impressions, clicks, spend."""
    return events.groupBy(F.col("campaign_id"), utc_hour(F.col("timestamp")).alias("hour")).agg(
        count_when(is_impression()).alias("impressions"),
        count_when(is_click()).alias("clicks"),
        F.sum("bid_price").cast(schemas.SPEND).alias("spend"),
    )


def publisher_daily_metrics(events: DataFrame) -> DataFrame:
    """Per (campaign_id, publisher_id, UTC date): impressions, clicks, CTR, spend."""
    grouped = events.groupBy(
        F.col("campaign_id"), F.col("publisher_id"), utc_date(F.col("timestamp")).alias("date")
    ).agg(
        count_when(is_impression()).alias("impressions"),
        count_when(is_click()).alias("clicks"),
        F.sum("bid_price").cast(schemas.SPEND).alias("spend"),
    )
    return grouped.select(
        "campaign_id",
        "publisher_id",
        "date",
        "impressions",
        "clicks",
        ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
        "spend",
    )


def advertiser_daily_summary(events: DataFrame) -> DataFrame:
    """Per (advertiser_id, UTC date): distinct campaigns, counts, CTR, spend.

    The advertiser is read from each event, never derived from the campaign.
    """
    grouped = events.groupBy(F.col("advertiser_id"), utc_date(F.col("timestamp")).alias("date")).agg(
        F.count_distinct("campaign_id").alias("total_campaigns"),
        count_when(is_impression()).alias("total_impressions"),
        count_when(is_click()).alias("total_clicks"),
        F.sum("bid_price").cast(schemas.SPEND).alias("total_spend"),
    )
    return grouped.select(
        "advertiser_id",
        "date",
        "total_campaigns",
        "total_impressions",
        "total_clicks",
        ctr(F.col("total_clicks"), F.col("total_impressions")).alias("overall_ctr"),
        "total_spend",
    )


def approx_daily_devices(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Daily campaign rows with a HyperLogLog++ estimate of distinct devices.

    The sketch is a fixed-size buffer merged map-side, so the estimate needs no
    shuffle by device, unlike the exact count.
    """
    return events.groupBy(F.col("campaign_id"), utc_date(F.col("timestamp")).alias("date")).agg(
        count_when(is_impression()).alias("impressions"),
        count_when(is_click()).alias("clicks"),
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"),
    )


def campaign_reach(events: DataFrame) -> DataFrame:
    """All-time distinct devices per campaign beside device-days and events.

    Devices are first reduced to one row per (campaign, date, device); reach
    and device-days both come from that smaller frame.
    """
    per_day = events.groupBy(
        "campaign_id", utc_date(F.col("timestamp")).alias("date"), "device_id"
    ).agg(F.count(F.lit(1)).alias("_events"))
    return per_day.groupBy("campaign_id").agg(
        F.count_distinct("device_id").alias("reach"),
        F.count(F.lit(1)).alias("device_days"),
        F.sum("_events").alias("events"),
    )


def impression_frequency(events: DataFrame) -> DataFrame:
    """Per campaign, how many devices saw it once, twice, three times ...

    One row per (campaign_id, impressions per device) that occurs, counting
    only impressions; the basis of frequency capping. Two aggregations, both
    combined map-side: per (campaign, device), then per (campaign, frequency).
    """
    per_device = (
        events.where(is_impression())
        .groupBy("campaign_id", "device_id")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    return per_device.groupBy("campaign_id", "frequency").agg(F.count(F.lit(1)).alias("devices"))


def approx_campaign_reach(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """All-time reach per campaign estimated with HyperLogLog++, exact event counts."""
    return events.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("device_id", rsd).alias("approx_reach"),
    )


def segment_ctr(events: DataFrame) -> DataFrame:
    """Observed CTR per (content type, device type, region, UTC hour of day)."""
    grouped = events.groupBy(
        "content_type", "device_type", "geo_region", F.hour("timestamp").alias("hour_of_day")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        count_when(is_impression()).alias("impressions"),
        count_when(is_click()).alias("clicks"),
    )
    return grouped.select(
        "content_type",
        "device_type",
        "geo_region",
        "hour_of_day",
        "events",
        "impressions",
        "clicks",
        ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )


_HOUR_US = 3600 * 1000000
_DAY_US = 24 * _HOUR_US


def late_arrivals(events: DataFrame) -> DataFrame:
    """Per UTC event date: late (> 1 h), very late (> 24 h) and early arrivals.

    Only events whose arrival time was supplied count; lateness is arrival
    time minus event time, and the worst is reported in whole seconds,
    truncated toward zero.
    """
    lateness = F.unix_micros("created_at") - F.unix_micros("timestamp")
    grouped = (
        events.select(utc_date(F.col("timestamp")).alias("date"), lateness.alias("_late_us"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            count_when(F.col("_late_us") > _HOUR_US).alias("late"),
            count_when(F.col("_late_us") > _DAY_US).alias("very_late"),
            count_when(F.col("_late_us") < 0).alias("early"),
            F.max("_late_us").alias("_max_us"),
        )
    )
    return grouped.select(
        "date", "events", "late", "very_late", "early", F.expr("_max_us div 1000000").alias("max_lateness_seconds")
    )
