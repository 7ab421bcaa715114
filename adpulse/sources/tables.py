"""Readers for the landing feeds and the stored rollups, with declared schemas.

Tables live as Parquet under one folder (``<root>/<name>.parquet``). Reading
with an explicit schema keeps plans stable and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas

_DECLARED = {
    "ad_events": schemas.LANDING_EVENTS,
    "event_messages": schemas.TOPIC_RECORDS,
    "manual_events": schemas.MANUAL_SUBMISSIONS,
    "campaign_metrics": schemas.DAILY_METRICS,
    "hourly_stats": schemas.HOURLY_STATS,
    "ctr_requests": schemas.CTR_REQUESTS,
    "campaigns": schemas.CAMPAIGNS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, read with its declared schema."""
    return spark.read.schema(_DECLARED[name]).parquet(table_path(root, name))


def landing_events(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """The landing feed. ``with_position`` adds ``source_position`` (file and
    row number), which fixes the id given to a row that carries none."""
    df = read_table(spark, root, "ad_events")
    if with_position:
        df = df.withColumn(
            "source_position",
            F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")),
        )
    return df


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "event_messages")


def manual_submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "manual_events")


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_metrics")


def stored_hourly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hourly_stats")


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Bookings: budget, flight dates and advertiser of record of each campaign."""
    return read_table(spark, root, "campaigns")


def ctr_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ctr_requests")
