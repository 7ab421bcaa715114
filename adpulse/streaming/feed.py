"""Keep rollups current while the landing feed streams in.

Each micro-batch is ingested as a batch load (validated, defaulted,
deduplicated against everything stored) under ``feed-<stream id>-<batch id>``, then the
rollups of every date it touches are recomputed from all stored events of
those dates and merged. No watermark is used, so no event is dropped for
lateness, and no per-key state is kept in the stream: the event store is the
state. A replayed batch rewrites only its own load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import maintenance
from adpulse.session import now_utc
from adpulse.sources.store import Warehouse
from adpulse.streaming.sources import landing_event_stream, stream_id


def run_feed_rollups(
    spark: SparkSession,
    wh: Warehouse,
    folder: str,
    checkpoint: str,
    names: tuple[str, ...] = maintenance.DAILY_AND_HOURLY,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Run the feed stream, merging the named rollups after each batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        maintenance.refresh_after_load(wh, batch, now_utc(), f"feed-{stream_id(spark, checkpoint)}-{batch_id:012d}", names)

    stream = landing_event_stream(spark, folder, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
