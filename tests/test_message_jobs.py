"""Topic and manual-submission jobs against DuckDB's reading of the same records."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.plans import message_jobs, message_jobs_sql
from adpulse.plans import analytics_sql
from adpulse.sources import tables
from tests.oracle import assert_same, duck_rows


def test_rejection_kinds_match_sql(spark, odd):
    assert_same(message_jobs.message_rejection_summary(spark, odd), message_jobs_sql.MESSAGE_REJECTION_SUMMARY_SQL, odd)


def test_topic_ingest_stores_winners_and_logs_every_position(spark, odd):
    wh = message_jobs.consume_topic(spark, odd)
    events = message_jobs.stored_topic_events(wh)
    assert_same(events, message_jobs_sql.STORED_TOPIC_EVENTS_SQL, odd, drop=("event_id",))
    log = wh.ingestion_log()
    positions = tables.topic_records(spark, odd).select("kafka_partition", "kafka_offset").distinct().count()
    assert log.count() == positions
    assert log.select("log_id").distinct().count() == positions
    # Success rows match stored events one to one.
    ok = log.where("status = 'success'").select("kafka_partition", "kafka_offset", "event_id")
    assert ok.exceptAll(events.select("kafka_partition", "kafka_offset", "event_id")).count() == 0
    assert events.count() == ok.count()
    assert log.where("status = 'failed'").where(F.col("event_id").isNotNull()).count() == 0
    assert log.where("status = 'failed'").where(F.col("error_message").isNull()).count() == 0


def test_status_counts_match_sql(spark, sf001):
    assert_same(message_jobs.ingestion_status_counts(spark, sf001), message_jobs_sql.INGESTION_STATUS_COUNTS_SQL, sf001)


def test_manual_backfill_keeps_double_submissions(spark, sf001):
    out = message_jobs.manual_backfill(spark, sf001)
    subs = tables.manual_submissions(spark, sf001)
    assert out.count() == subs.count()
    stored = out.where("status = 'manual'")
    assert stored.select("event_id").distinct().count() == stored.count()
    assert out.where("status = 'failed'").where(F.col("event_id").isNotNull()).count() == 0
    cols, rows = duck_rows(
        analytics_sql.EVENTS_VALIDATE_SQL.replace("FROM ad_events", "FROM (SELECT NULL AS event_id, * EXCLUDE "
                                                  "(request_id, submitted_at), NULL AS created_at FROM manual_events)"),
        sf001,
    )
    assert stored.count() == sum(1 for r in rows if len(r[-1]) == 0)


def test_stream_topic_daily_equals_batch_rollup_of_stored_events(spark, sf001):
    from adpulse.operators import rollups
    from adpulse.session import now_utc

    daily = message_jobs.stream_topic_daily_metrics(spark, sf001).drop("updated_at")
    stored = message_jobs.stored_topic_events(message_jobs.consume_topic(spark, sf001))
    batch = rollups.daily_metrics(stored, now_utc()).drop("updated_at")
    assert daily.exceptAll(batch).count() == 0 and batch.exceptAll(daily).count() == 0


def test_combined_rollup_matches_sql(spark, request):
    for name in ("sf001", "odd"):
        folder = request.getfixturevalue(name)
        assert_same(message_jobs.combined_daily_metrics(spark, folder), message_jobs_sql.COMBINED_DAILY_METRICS_SQL,
                    folder, drop=("updated_at",))


def test_topic_daily_rollup_matches_sql(spark, odd):
    assert_same(message_jobs.stream_topic_daily_metrics(spark, odd), message_jobs_sql.TOPIC_DAILY_METRICS_SQL, odd,
                drop=("updated_at",))
