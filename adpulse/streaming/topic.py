"""Consume topic records into the event store and the ingestion log.

Each micro-batch is written under the load id ``topic-<stream id>-<batch id>``. A batch
that is run again after a failure (Structured Streaming replays the last
uncommitted batch from its checkpoint) compares only against other loads and
rewrites its own partitions, and event ids without a payload id are fixed by
position, so a restart neither loses nor doubles an event or a log row.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import maintenance, messages, partials
from adpulse.session import now_utc
from adpulse.sources.store import Warehouse
from adpulse.streaming.sources import stream_id, topic_record_stream


def ingest_topic_batch(wh: Warehouse, records: DataFrame, as_of: dt.datetime, load_id: str) -> maintenance.LoadResult:
    """Log every new position of a batch of records and store its new events.

    Positions already logged by another load (redeliveries) are dropped first. An event
    that is an earlier copy of a stored one takes its place. Returns the event dates that
    the batch's valid records and what they replaced touch.
    """
    distinct = messages.distinct_positions(records)
    logged = wh.logged_positions(distinct, load_id)
    positions = distinct.join(logged, messages.POSITION, "left_anti")
    parsed = messages.parse_records(positions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = maintenance.event_dates(messages.as_events(parsed.where(F.size("reasons") == 0)))
        first, _ = messages.settle(parsed, None, as_of)
        kept, lost = maintenance.earliest_copies(wh, first, load_id)
        # Without other events in the store nothing is beaten, and there is nothing to look for.
        beaten = None if kept is first else first.join(kept.select("event_id"), "event_id", "left_anti").select("event_id").checkpoint()
        _, log = messages.settle(parsed, beaten, as_of)
        replaced = maintenance.store_in_place(wh, kept, lost, load_id)
        wh.write_log(log, load_id)
    finally:
        parsed.unpersist()
    return maintenance.LoadResult(load_id, sorted({*dates, *replaced}))


def run_topic_ingest(
    spark: SparkSession,
    wh: Warehouse,
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    refresh: tuple[str, ...] = (),
    trigger: dict | None = None,
) -> None:
    """Run the topic ingest stream; with ``refresh``, each batch also
    recomputes the named rollups for the dates it touched.

    The default trigger processes everything available and stops; pass e.g.
    ``{"processingTime": "30 seconds"}`` to keep consuming.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        as_of = now_utc()
        result = ingest_topic_batch(wh, batch, as_of, f"topic-{stream_id(spark, checkpoint)}-{batch_id:012d}")
        if refresh:
            partials.fold(wh, result.dates, as_of, refresh)

    stream = topic_record_stream(spark, folder, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
