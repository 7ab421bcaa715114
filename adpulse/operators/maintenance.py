"""Keeping the event store and the rollups current.

``ingest_landing`` validates, defaults and deduplicates a landing batch
against everything already stored and appends the new events. Of the copies of
one event the earliest stays, whichever load brings it (``store_earliest``).
Every load also records small partial aggregates (``operators.partials``);
``refresh_after_load`` folds the partials of the dates a batch touched and
merges the result, so an event of any lateness is counted and batch size or
order never changes the result. ``refresh_dates`` recomputes chosen dates
from their stored events instead (a repair path), and ``rebuild`` does that
for every date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.ids import packed, unpacked
from adpulse.operators import ingest, partials, rollups
from adpulse.sources.store import EVENT_STORE, Warehouse

DAILY_AND_HOURLY = ("campaign_metrics", "hourly_stats")
ALL_ROLLUPS = ("campaign_metrics", "hourly_stats", "publisher_metrics", "advertiser_summary")


@dataclass
class LoadResult:
    load_id: str
    dates: list[dt.date]


def event_dates(events: DataFrame) -> list[dt.date]:
    """Distinct UTC event dates of a batch: at most one value per calendar day."""
    return sorted(r[0] for r in events.select(F.to_date("timestamp").alias("d")).distinct().collect() if r[0])


def stored_dates(wh: Warehouse, load_id: str) -> list[dt.date]:
    """Event dates that a load has stored; its folders tell them."""
    return sorted(r[0] for r in wh.load_events(load_id).select("event_date").distinct().collect())


def new_events(wh: Warehouse, events: DataFrame, load_id: str) -> DataFrame:
    """Events whose id no other load has stored yet."""
    if wh.events(rerun=load_id).isEmpty():
        return events
    return events.join(wh.taken_ids(events, load_id), on="event_id", how="left_anti")


def store_events(wh: Warehouse, events: DataFrame, load_id: str) -> None:
    """Write events under ``load_id`` and record that load's partial aggregates."""
    wh.write_events(events, load_id)
    partials.record(wh, load_id)


def store_new_events(wh: Warehouse, events: DataFrame, load_id: str) -> None:
    """Store the events whose id no other load has stored yet."""
    store_events(wh, new_events(wh, events, load_id), load_id)


#: Which copy of an event stays: the smallest, nulls first. Only topic records have a position,
#: so of two copies that arrived together the one from elsewhere stays.
_PREFERENCE = ["created_at", "kafka_partition", "kafka_offset", *schemas.EVENT_FIELDS]


def earliest_copies(wh: Warehouse, events: DataFrame, load_id: str) -> tuple[DataFrame, DataFrame | None]:
    """(events to store, stored events that they replace) of a load with one row per id.

    Ids and arrival times of the store are read first; whole events only of ids whose stored
    copy did not arrive earlier. Copies that a crashed run left beside a better one are
    replaced as well, so running it again mends the store. What follows from the store is
    checkpointed: both results are written to it, which drops cached reads of it.
    """
    for c in ("kafka_partition", "kafka_offset"):
        if c not in events.columns:
            events = events.withColumn(c, F.lit(None).cast(EVENT_STORE[c].dataType))
    stored = wh.events(rerun=load_id)
    if stored.isEmpty():
        return events, None
    key = packed(F.col("event_id")).alias("key")
    known = stored.select(key, "created_at").join(events.select(key, F.col("created_at").alias("arrives")), "key").groupBy("key").agg(
        F.max(F.col("created_at") >= F.col("arrives")).alias("contested")
    ).select(unpacked(F.col("key")).alias("event_id"), "contested").checkpoint()
    kept, contested = events.join(known, "event_id", "left_anti"), known.where("contested").select("event_id")
    if contested.isEmpty():
        return _with_replaced_later(wh, events, kept, load_id), None
    copies = stored.join(contested, "event_id", "left_semi")
    rivals = events.join(contested, "event_id", "left_semi").withColumn("load_id", F.lit(None).cast("string"))
    # A stored copy wins a tie, so that a rerun replaces nothing.
    rank = F.struct(*_PREFERENCE, F.col("load_id").isNull().alias("new"), "load_id").alias("rank")
    best = copies.select("event_id", rank).unionByName(rivals.select("event_id", rank)).groupBy("event_id").agg(
        F.min("rank").getField("load_id").alias("best_load")
    ).checkpoint()
    kept = kept.unionByName(events.join(best.where("best_load IS NULL"), "event_id", "left_semi"))
    lost = copies.join(best, "event_id").where(~F.col("load_id").eqNullSafe(F.col("best_load"))).select(*copies.columns)
    return _with_replaced_later(wh, events, kept, load_id), lost.checkpoint()


def _with_replaced_later(wh: Warehouse, events: DataFrame, kept: DataFrame, load_id: str) -> DataFrame:
    """``kept`` and the events of this load that later loads have replaced.

    Those loads count them off, so a rerun must store them again.
    """
    gone = wh.replaced()
    if gone is None:
        return kept
    later = gone.where((F.col("stored_by") == F.lit(load_id)) & (F.col("load_id") != F.lit(load_id))).select("event_id")
    return kept.join(later, "event_id", "left_anti").unionByName(events.join(later, "event_id", "left_semi"))


def store_in_place(wh: Warehouse, kept: DataFrame, lost: DataFrame | None, load_id: str) -> list[dt.date]:
    """Write both results of ``earliest_copies``; returns the event dates of what was replaced."""
    wh.write_events(kept, load_id)
    dates = []
    if lost is not None:
        wh.write_replaced(lost, load_id)
        dates = event_dates(lost)
    partials.record(wh, load_id)
    return dates


def store_earliest(wh: Warehouse, events: DataFrame, load_id: str) -> list[dt.date]:
    """Store the events that are the earliest copy of their id so far, in place of later ones.

    Returns the event dates of what was replaced.
    """
    return store_in_place(wh, *earliest_copies(wh, events, load_id), load_id)


def ingest_landing(
    wh: Warehouse, raw: DataFrame, as_of: dt.datetime, load_id: str, with_dates: bool = False
) -> LoadResult:
    """Store a landing batch: quarantine rejected rows with their reasons,
    append clean events not stored before. Rerunning the same load, or any
    later load of the same rows, appends nothing new.

    With ``with_dates`` the result lists the event dates of the batch's clean
    events, taken before already-stored ids are removed, so a rerun after a
    crash between append and refresh still refreshes them.
    """
    _, rejected = ingest.split_valid(raw)
    clean = ingest.with_event_date(ingest.clean_events(raw, as_of))
    if wh.events(rerun=load_id).isEmpty():
        # Nothing to compare with, so the events are needed once and never cached.
        store_events(wh, clean, load_id)
        dates, replaced = stored_dates(wh, load_id) if with_dates else [], []
    else:
        clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = event_dates(clean) if with_dates else []
            replaced = store_earliest(wh, clean, load_id)
        finally:
            clean.unpersist()
    rejected = rejected.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.write_rejected(rejected, load_id)
    finally:
        rejected.unpersist()
    return LoadResult(load_id, sorted({*dates, *replaced}))


def tidy_types(rows: DataFrame) -> DataFrame:
    """Event and content types without outer spaces and capitals; nothing else changes."""
    tidy = lambda c: F.translate(F.trim(c), ascii_uppercase, ascii_lowercase)
    return rows.withColumns({c: tidy(c) for c in ("event_type", "content_type")})


def recover_rejected(wh: Warehouse, as_of: dt.datetime, load_id: str, names: tuple[str, ...] = DAILY_AND_HOURLY) -> LoadResult:
    """Store quarantined rows that only had their types misspelt, and refresh their dates.

    An id that is stored already is skipped. Repaired rows leave the quarantine, and stay out
    of it when their feed is read again; the others keep their reasons. Running it again after
    a crash ends the same, since the rows keep their ids.
    """
    tidied = tidy_types(wh.rejected().where(F.col("source_position").isNotNull()).drop("reasons", "load_id"))
    repaired, _ = ingest.split_valid(tidied)
    repaired = repaired.checkpoint()
    events = ingest.clean_events(repaired, as_of)
    dates = event_dates(events)
    store_new_events(wh, events, load_id)
    partials.fold(wh, dates, as_of, names)
    wh.release(repaired)
    return LoadResult(load_id, dates)


def rollup_frames(events: DataFrame, as_of: dt.datetime, names: tuple[str, ...]) -> dict[str, DataFrame]:
    builders = {
        "campaign_metrics": lambda e: rollups.daily_metrics(e, as_of),
        "hourly_stats": rollups.hourly_stats,
        "publisher_metrics": rollups.publisher_daily_metrics,
        "advertiser_summary": rollups.advertiser_daily_summary,
    }
    return {n: builders[n](events) for n in names}


def refresh_dates(
    wh: Warehouse, dates: list[dt.date], as_of: dt.datetime, names: tuple[str, ...] = DAILY_AND_HOURLY
) -> None:
    """Recompute the named rollups for ``dates`` from all stored events of
    those dates (partition-pruned) and merge them into the stored tables."""
    if not dates:
        return
    events = wh.clean_events().where(F.col("event_date").isin(dates))
    for name, fresh in rollup_frames(events, as_of, names).items():
        wh.merge_rollup(name, fresh, dates)


def rebuild(wh: Warehouse, as_of: dt.datetime, names: tuple[str, ...] = ALL_ROLLUPS) -> None:
    """Replace the named rollup tables with a full recomputation."""
    events = wh.clean_events()
    for name, rows in rollup_frames(events, as_of, names).items():
        wh.overwrite_rollup(name, rows)


def refresh_after_load(
    wh: Warehouse, raw: DataFrame, as_of: dt.datetime, load_id: str, names: tuple[str, ...] = DAILY_AND_HOURLY
) -> LoadResult:
    """Ingest one arrival batch, then refresh every date it touched by folding
    the per-load partials of those dates (no re-read of their events)."""
    result = ingest_landing(wh, raw, as_of, load_id, with_dates=True)
    partials.fold(wh, result.dates, as_of, names)
    return result
