"""Campaign reports: list, detail, hourly series, KPIs, CTV split and breakdowns.

Reports over the stored rollups re-aggregate small tables; reports that need a
dimension the rollups lack (content type, publisher, advertiser) read clean
events and filter before aggregating, so the filter reaches the scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions import labels
from adpulse.functions.metrics import count_when, ctr, exact_mean, is_click, is_impression, utc_date


def _report_spend(total: Column) -> Column:
    return F.round(total, 2).cast(schemas.REPORT_SPEND)


def campaign_list(daily: DataFrame) -> DataFrame:
    """All-time totals per campaign from the daily rollup, ordered by campaign id.

    The CTR is total clicks over total impressions, not a mean of daily rates.
    """
    totals = daily.groupBy("campaign_id").agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("total_spend").alias("_spend"),
    )
    return totals.select(
        "campaign_id",
        "total_impressions",
        "total_clicks",
        ctr(F.col("total_clicks"), F.col("total_impressions")).alias("overall_ctr"),
        _report_spend(F.col("_spend")).alias("total_spend"),
    ).orderBy("campaign_id")


def campaign_detail(daily: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """All-time detail per campaign: date range, totals, CTR, spend, mean daily
    price (unweighted mean of the stored daily means), device-days and CTV
    impressions. With ``campaign_id`` only that campaign; unknown gives no rows."""
    if campaign_id is not None:
        daily = daily.where(F.col("campaign_id") == F.lit(campaign_id))
    totals = daily.groupBy("campaign_id").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("total_spend").alias("_spend"),
        F.sum("avg_bid_price").alias("_price_sum"),
        F.count("avg_bid_price").alias("_price_days"),
        F.sum("unique_devices").alias("total_device_days"),
        F.sum("ctv_impressions").alias("ctv_impressions"),
    )
    return totals.select(
        "campaign_id",
        "start_date",
        "end_date",
        "impressions",
        "clicks",
        ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
        _report_spend(F.col("_spend")).alias("total_spend"),
        exact_mean(F.col("_price_sum"), F.col("_price_days")).cast(schemas.PRICE).alias("avg_daily_bid_price"),
        "total_device_days",
        "ctv_impressions",
    )


def hourly_series(hourly: DataFrame, campaign_id: str) -> DataFrame:
    """One campaign's stored hours, oldest first; ids match exactly."""
    return (
        hourly.where(F.col("campaign_id") == F.lit(campaign_id))
        .select("hour", "impressions", "clicks", "spend")
        .orderBy("hour")
    )


def campaign_kpis(detail: DataFrame) -> DataFrame:
    """The five dashboard KPIs per campaign, as numbers and display labels."""
    pct = labels.share_pct(F.col("ctv_impressions"), F.col("impressions"))
    return detail.select(
        "campaign_id",
        "impressions",
        "clicks",
        "ctr",
        "total_spend",
        pct.alias("ctv_pct"),
        labels.thousands(F.col("impressions")).alias("impressions_label"),
        labels.thousands(F.col("clicks")).alias("clicks_label"),
        labels.percent_of_rate(F.col("ctr")).alias("ctr_label"),
        labels.money(F.col("total_spend")).alias("spend_label"),
        labels.pct_label(pct, F.col("impressions")).alias("ctv_label"),
    )


def ctv_split(detail: DataFrame) -> DataFrame:
    """Two rows per campaign with impressions: CTV and Non-CTV counts."""
    return detail.where(F.col("impressions") > 0).select(
        "campaign_id",
        F.expr(
            "stack(2, 'CTV', ctv_impressions, 'Non-CTV', impressions - ctv_impressions) as (segment, impressions)"
        ),
    )


def campaign_list_filtered(
    events: DataFrame,
    start_date: date,
    end_date: date,
    content_type: str,
    limit: int,
    offset: int,
) -> DataFrame:
    """One page of the campaign list over a date range and one content type.

    ``rank`` is the 1-based position in the full sorted list. Spark keeps only
    the first ``offset + limit`` rows per task before merging, so the page is
    cut without sorting every campaign in one place.
    """
    day = utc_date(F.col("timestamp"))
    kept = events.where(
        (F.col("content_type") == F.lit(content_type)) & day.between(F.lit(start_date), F.lit(end_date))
    )
    totals = kept.groupBy("campaign_id").agg(
        count_when(is_impression()).alias("total_impressions"),
        count_when(is_click()).alias("total_clicks"),
        F.sum("bid_price").alias("_spend"),
    )
    listed = totals.select(
        "campaign_id",
        "total_impressions",
        "total_clicks",
        ctr(F.col("total_clicks"), F.col("total_impressions")).alias("overall_ctr"),
        _report_spend(F.col("_spend")).alias("total_spend"),
    )
    page = listed.orderBy("campaign_id").offset(offset).limit(limit)
    position = F.row_number().over(Window.orderBy("campaign_id")) + F.lit(offset)
    return page.select(position.cast("long").alias("rank"), *listed.columns)


def campaign_comparison(daily: DataFrame, campaign_ids: list[str], metric: str) -> DataFrame:
    """One row per date, one column per listed campaign holding its daily metric.

    The campaign filter is applied before the pivot, and the pivot values are
    given, so Spark needs no extra job to find them.
    """
    chosen = daily.where(F.col("campaign_id").isin(campaign_ids))
    return chosen.groupBy("date").pivot("campaign_id", campaign_ids).agg(F.max(metric))


def campaign_publishers(events: DataFrame, campaign_id: str) -> DataFrame:
    """Publisher breakdown of one campaign, ranked by spend (ties by publisher).

    The rank window runs over one row per publisher of one campaign.
    """
    per_pub = (
        events.where(F.col("campaign_id") == F.lit(campaign_id))
        .groupBy("publisher_id")
        .agg(
            count_when(is_impression()).alias("impressions"),
            count_when(is_click()).alias("clicks"),
            F.sum("bid_price").cast(schemas.SPEND).alias("spend"),
        )
    )
    order = Window.orderBy(F.col("spend").desc(), F.col("publisher_id").asc())
    return per_pub.select(
        F.row_number().over(order).cast("long").alias("rank"),
        "publisher_id",
        "impressions",
        "clicks",
        ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
        "spend",
    )


def advertiser_campaigns(events: DataFrame, advertiser_id: str) -> DataFrame:
    """An advertiser's campaigns with all-time totals, plus one row (campaign_id
    null) with the advertiser's own totals, from one grouping-sets aggregate."""
    mine = events.where(F.col("advertiser_id") == F.lit(advertiser_id)).withColumn(
        "_date", utc_date(F.col("timestamp"))
    )
    grouped = mine.groupingSets(
        [["advertiser_id", "campaign_id"], ["advertiser_id"]], "advertiser_id", "campaign_id"
    ).agg(
        count_when(is_impression()).alias("total_impressions"),
        count_when(is_click()).alias("total_clicks"),
        F.sum("bid_price").cast(schemas.SPEND).alias("total_spend"),
        F.count_distinct("_date").alias("active_days"),
    )
    return grouped.select(
        "advertiser_id",
        "campaign_id",
        "total_impressions",
        "total_clicks",
        ctr(F.col("total_clicks"), F.col("total_impressions")).alias("overall_ctr"),
        "total_spend",
        "active_days",
    )
