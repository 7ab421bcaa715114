"""Jobs over the message topic and manual submissions.

The topic jobs consume the records table of a data folder as a stream (every
record available, then stop) into a fresh warehouse, and return what was
stored: events with their record positions, the ingestion log, or rollups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.operators import audit, ingest, maintenance, messages, rollups
from adpulse.plans.warehouse_jobs import open_warehouse
from adpulse.session import now_utc, use_utc
from adpulse.sources import tables
from adpulse.sources.store import Warehouse
from adpulse.streaming.sources import table_files
from adpulse.streaming.topic import run_topic_ingest

STORED_TOPIC_EVENT_COLUMNS = schemas.CLEAN_EVENT_COLUMNS + messages.POSITION
LOG_COLUMNS = schemas.INGESTION_LOG.fieldNames()


def consume_topic(spark: SparkSession, root: str, refresh: tuple[str, ...] = ()) -> Warehouse:
    """Stream every topic record of the folder into a new warehouse."""
    wh = open_warehouse(spark, "topic")
    run_topic_ingest(spark, wh, table_files(root, "event_messages"), wh.path("_checkpoints", "topic"), refresh=refresh)
    return wh


def stored_topic_events(wh: Warehouse) -> DataFrame:
    return wh.events().where(F.col("kafka_partition").isNotNull()).select(*STORED_TOPIC_EVENT_COLUMNS)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Events stored from the topic, one per event id, with their record position."""
    return stored_topic_events(consume_topic(spark, root))


def ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit log after consuming the topic: one row per distinct position."""
    return consume_topic(spark, root).ingestion_log().select(*LOG_COLUMNS)


def ingestion_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logged outcomes per topic partition, broker hour and status."""
    wh = consume_topic(spark, root)
    positions = messages.distinct_positions(tables.topic_records(spark, root)).select(
        *messages.POSITION, F.date_trunc("hour", "broker_time").alias("broker_hour")
    )
    log = wh.ingestion_log().where(F.col("kafka_partition").isNotNull())
    return (
        log.join(positions, messages.POSITION)
        .groupBy("kafka_partition", "broker_hour", "status")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def message_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct topic positions failing ingest, by kind of fault, with shares."""
    use_utc(spark)
    parsed = messages.parse_records(messages.distinct_positions(tables.topic_records(spark, root)))
    return audit.reason_summary(parsed.select("reasons"), "reasons", "kind")


def manual_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Store each valid manual submission as its own event, log every
    submission as manual or failed, and return one outcome row per request."""
    wh = open_warehouse(spark, "manual")
    as_of = now_utc()
    events, log, outcome = messages.settle_manual(tables.manual_submissions(spark, root), as_of)
    load_id = "manual-" + uuid.uuid4().hex[:12]
    maintenance.store_new_events(wh, events, load_id)
    wh.write_log(log, load_id)
    return outcome.select("request_id", "status", "event_id", *schemas.EVENT_FIELDS, "created_at")


def combined_events(spark: SparkSession, root: str, as_of) -> DataFrame:
    """Clean events of the feed, the topic and manual submissions, one per
    event id across sources (earliest arrival kept)."""
    # Checkpointed, since a filter on the reasons would otherwise parse every payload again for each rule.
    parsed = messages.parse_records(messages.distinct_positions(tables.topic_records(spark, root))).checkpoint()
    topic, _ = messages.settle(parsed, None, as_of)
    manual, _, _ = messages.settle_manual(tables.manual_submissions(spark, root), as_of)
    others = topic.select(*schemas.CLEAN_EVENT_COLUMNS).unionByName(manual)
    return ingest.clean_events(tables.landing_events(spark, root, with_position=True), as_of, others=others)


def combined_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily campaign rollup over all three sources ingested into one store."""
    use_utc(spark)
    wh = open_warehouse(spark, "combined")
    as_of = now_utc()
    wh.write_events(combined_events(spark, root, as_of), "combined-" + uuid.uuid4().hex[:12])
    return rollups.daily_metrics(wh.clean_events(), as_of)


def stream_topic_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Topic stream to daily rollup: each batch is ingested, then the dates it
    touches are recomputed from all stored events and merged."""
    wh = consume_topic(spark, root, refresh=maintenance.DAILY_AND_HOURLY)
    return wh.rollup("campaign_metrics")
