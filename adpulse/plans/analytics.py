"""Read-only jobs: rollups, reports and audits over a folder of tables.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame; nothing is written. Jobs over events first derive the clean
events (validated, defaulted, one row per event id) from the landing feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.metrics import utc_date
from adpulse.operators import audiences, audit, bookings, ingest, invalid_traffic, reports, rollups
from adpulse.session import now_utc, use_utc
from adpulse.sources import tables

# The hot campaign and a busy advertiser of the feed: the default subjects of
# the single-campaign and single-advertiser reports.
DEFAULT_CAMPAIGN = "camp_0000042"
DEFAULT_ADVERTISER = "adv_00017"
DEFAULT_COMPARED = ["camp_0000042", "camp_0001000", "camp_0001001"]


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """The landing feed's clean events, as the event store would keep them."""
    use_utc(spark)
    return ingest.clean_events(tables.landing_events(spark, root), now_utc())


def events_where(spark: SparkSession, root: str, condition: Column) -> DataFrame:
    """The clean events that satisfy a condition; only ids in question are deduplicated."""
    use_utc(spark)
    return ingest.clean_events(tables.landing_events(spark, root, with_position=True), now_utc(), where=condition)


def daily_campaign_metrics(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_metrics(clean_events(spark, root), now_utc())


def hourly_campaign_stats(spark: SparkSession, root: str) -> DataFrame:
    return rollups.hourly_stats(clean_events(spark, root))


def publisher_daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.publisher_daily_metrics(clean_events(spark, root))


def advertiser_daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.advertiser_daily_summary(clean_events(spark, root))


def approx_daily_devices(spark: SparkSession, root: str) -> DataFrame:
    return rollups.approx_daily_devices(clean_events(spark, root))


def reach_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    return rollups.campaign_reach(clean_events(spark, root))


def approx_reach_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    return rollups.approx_campaign_reach(clean_events(spark, root))


def frequency_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    return rollups.impression_frequency(clean_events(spark, root))


def ctr_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return rollups.segment_ctr(clean_events(spark, root))


def lateness_by_date(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    events = ingest.clean_events(tables.landing_events(spark, root), now_utc(), keep_supplied_flag=True)
    return rollups.late_arrivals(events.where("created_at_supplied"))


def stored_campaign_list(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return reports.campaign_list(tables.stored_daily(spark, root))


def stored_campaign_detail(spark: SparkSession, root: str, campaign_id: str | None = None) -> DataFrame:
    use_utc(spark)
    return reports.campaign_detail(tables.stored_daily(spark, root), campaign_id)


def stored_hourly_series(spark: SparkSession, root: str, campaign_id: str = DEFAULT_CAMPAIGN) -> DataFrame:
    use_utc(spark)
    return reports.hourly_series(tables.stored_hourly(spark, root), campaign_id)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_kpis(stored_campaign_detail(spark, root))


def ctv_share_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.ctv_split(stored_campaign_detail(spark, root))


def filtered_campaign_list(
    spark: SparkSession,
    root: str,
    start_date: date = date(2026, 3, 5),
    end_date: date = date(2026, 3, 18),
    content_type: str = "ctv",
    limit: int = 50,
    offset: int = 10,
) -> DataFrame:
    wanted = (F.col("content_type") == content_type) & utc_date(F.col("timestamp")).between(F.lit(start_date), F.lit(end_date))
    return reports.campaign_list_filtered(events_where(spark, root, wanted), start_date, end_date, content_type, limit, offset)


def compare_campaigns(
    spark: SparkSession, root: str, campaign_ids: list[str] | None = None, metric: str = "impressions"
) -> DataFrame:
    ids = list(DEFAULT_COMPARED if campaign_ids is None else campaign_ids)
    daily = rollups.daily_metrics(events_where(spark, root, F.col("campaign_id").isin(ids)), now_utc())
    return reports.campaign_comparison(daily, ids, metric)


def publishers_of_campaign(spark: SparkSession, root: str, campaign_id: str = DEFAULT_CAMPAIGN) -> DataFrame:
    return reports.campaign_publishers(events_where(spark, root, F.col("campaign_id") == campaign_id), campaign_id)


def campaigns_of_advertiser(spark: SparkSession, root: str, advertiser_id: str = DEFAULT_ADVERTISER) -> DataFrame:
    return reports.advertiser_campaigns(events_where(spark, root, F.col("advertiser_id") == advertiser_id), advertiser_id)


def landing_feed_profile(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return audit.feed_profile(tables.landing_events(spark, root))


def validated_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every landing row with its reasons; valid rows have none."""
    use_utc(spark)
    return ingest.validate(tables.landing_events(spark, root))


def deduplicated_landing(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    valid, _ = ingest.split_valid(tables.landing_events(spark, root))
    return ingest.dedupe_valid(ingest.normalize(valid))


def landing_rejections(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return audit.rejection_summary(ingest.validate(tables.landing_events(spark, root)))


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return audit.conflicting_duplicates(tables.landing_events(spark, root))


def topic_offsets(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return audit.topic_offset_audit(tables.topic_records(spark, root))


def stored_rollup_drift(spark: SparkSession, root: str) -> DataFrame:
    stored = tables.stored_daily(spark, root).dropDuplicates(["campaign_id", "date"])
    return audit.rollup_drift(stored, daily_campaign_metrics(spark, root))


def stored_rollup_reconcile(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return audit.hourly_daily_reconcile(tables.stored_daily(spark, root), tables.stored_hourly(spark, root))


def pacing(spark: SparkSession, root: str) -> DataFrame:
    """Spend per campaign and date against its budget and flight."""
    return bookings.campaign_pacing(daily_campaign_metrics(spark, root), tables.campaigns(spark, root))


def statement_per_advertiser(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement per advertiser of record."""
    return bookings.advertiser_statement(clean_events(spark, root), tables.campaigns(spark, root))


def forecast_spend(
    spark: SparkSession, root: str, first_date: date = date(2026, 3, 21), last_date: date = date(2026, 3, 30)
) -> DataFrame:
    """Expected spend of every booked campaign over the coming days."""
    return bookings.spend_forecast(clean_events(spark, root), tables.campaigns(spark, root), first_date, last_date)


def overlap_of_publishers(spark: SparkSession, root: str) -> DataFrame:
    """Devices that every two publishers share."""
    return audiences.publisher_overlap(clean_events(spark, root))


def plan_of_reach(spark: SparkSession, root: str) -> DataFrame:
    """Publishers in the order that reaches new devices fastest."""
    return audiences.reach_plan(clean_events(spark, root))


def suspicious_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Devices and publishers whose traffic looks automated."""
    return invalid_traffic.invalid_traffic(clean_events(spark, root))


def reach_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Devices that each campaign has reached, day by day since its start."""
    return audiences.reach_curve(clean_events(spark, root))


def credited_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Each click with the impression it is credited to."""
    use_utc(spark)
    return audiences.click_attribution(ingest.clean_events(tables.landing_events(spark, root, with_position=True), now_utc()))
