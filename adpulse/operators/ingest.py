"""Validation, deduplication and defaults for landing events.

The landing feed carries dirt: unknown types, over-long ids, impossible
prices, re-sent copies. ``clean_events`` turns it into the events the store
keeps: valid rows only, ids lower-cased, prices rounded to 4 places, one row
per event id, a fresh id where none was supplied and the run time where no
arrival time was.

Deduplication is a ``groupBy(event_id)`` with ``min`` over a struct whose
first fields are the ordering, so Spark combines copies map-side before the
shuffle. A hot id (one id holding a large share of all copies) is reduced in
every task instead of landing in one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions import validation
from adpulse.functions.ids import name_based_uuid, packed, unpacked
from adpulse.functions.joins import maybe_among
from adpulse.functions.metrics import round_price, utc_date

_PAYLOAD = [c for c in schemas.EVENT_FIELDS]


def validate(raw: DataFrame) -> DataFrame:
    """Every landing row, unchanged, plus ``reasons``: the sorted broken rules."""
    return raw.withColumn("reasons", validation.reasons())


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their reasons) of a landing frame.

    Valid rows are kept by one boolean test; the reasons array is built only
    for the rejected rows.
    """
    ok = validation.breaks_none()
    return raw.where(ok), validate(raw.where(~ok))


def normalize(valid: DataFrame) -> DataFrame:
    """Lower-case event ids and round prices to the stored 4 places.

    Columns beyond the landing ones (such as ``source_position``) are kept.
    """
    extra = [c for c in valid.columns if c not in schemas.CLEAN_EVENT_COLUMNS]
    return valid.select(
        F.lower("event_id").alias("event_id"),
        *[
            round_price(F.col(c)).cast(schemas.PRICE).alias(c) if c == "bid_price" else F.col(c)
            for c in schemas.EVENT_FIELDS
        ],
        F.col("created_at"),
        *extra,
    )


def first_copy_per_id(events: DataFrame, arrival_key: list[Column], with_copies: bool = False) -> DataFrame:
    """One row per event_id: the smallest by ``arrival_key``, then by payload.

    Ties on the arrival key go to the smallest remaining values in column
    order, nulls first (the ordering of ``min`` over a struct). Rows with a
    null event_id are not grouped here.
    """
    order = [k.alias(f"_k{i}") for i, k in enumerate(arrival_key)]
    ranked = F.struct(*order, *[F.col(c) for c in _PAYLOAD], F.col("created_at"))
    aggs = [F.min(ranked).alias("_first")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    # Ids are sorted and moved as bytes, which take half the room.
    grouped = events.where(F.col("event_id").isNotNull()).groupBy(packed(F.col("event_id")).alias("_id")).agg(*aggs)
    out = [unpacked(F.col("_id")).alias("event_id")] + [F.col(f"_first.{c}").alias(c) for c in _PAYLOAD + ["created_at"]]
    if with_copies:
        out.append(F.col("copies"))
    return grouped.select(*out)


def first_copies(events: DataFrame, ids: DataFrame, arrival_key: list[Column]) -> DataFrame:
    """``first_copy_per_id`` that sorts and moves only events whose id may occur more than once.

    ``ids`` has the id of every event, repeated as often as there, and may have others. Most
    ids occur once; their events are passed on as they are.
    """
    repeated = ids.groupBy(F.xxhash64("event_id").alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = maybe_among(events, F.xxhash64("event_id"), repeated.select("hash"), "repeated")
    single = marked.where(~F.col("repeated")).select("event_id", *_PAYLOAD, "created_at")
    return single.unionByName(first_copy_per_id(marked.where("repeated"), arrival_key))


def dedupe_valid(valid_normalized: DataFrame) -> DataFrame:
    """events_dedup semantics: earliest created_at wins, a null one counts as latest."""
    key = [F.col("created_at").isNull(), F.col("created_at")]
    return first_copy_per_id(valid_normalized, key, with_copies=True)


def clean_events(
    raw: DataFrame,
    as_of: datetime,
    keep_supplied_flag: bool = False,
    where: Column | None = None,
    others: DataFrame | None = None,
) -> DataFrame:
    """The clean events of a landing frame, as the event store keeps them.

    ``as_of`` is the run time: it replaces a missing ``created_at``, so such a
    copy counts as the latest arrival. Rows without an event_id are each their
    own event and gets a new UUID: derived from ``source_position`` when the
    frame has it (so a rerun or a retried task gives the same id), else drawn
    at random before any shuffle. New ids are given before deduplication, so
    one aggregate over one scan serves both kinds of rows.

    ``where`` keeps only the clean events that satisfy it, and deduplicates only ids
    that some valid row satisfying it has: the filter runs in the scan, yet a copy
    that fails it can still win. It needs ``source_position``, as the ids are read
    twice.

    ``others`` are clean events from elsewhere that may share ids with the landing ones;
    they are deduplicated together, so every event moves once.
    """
    valid, _ = split_valid(raw)
    normalized = normalize(valid)
    run_time = F.lit(as_of).cast("timestamp")
    if "source_position" in normalized.columns:
        new_id = name_based_uuid(F.lit("landing"), F.col("source_position"))
    else:
        new_id = F.expr("uuid()")
    # A missing id is replaced before grouping: a fresh id is a group of one.
    identified = normalized.withColumn("event_id", F.coalesce(F.col("event_id"), new_id))
    if others is not None:
        identified = identified.select(*schemas.CLEAN_EVENT_COLUMNS).unionByName(others)
    if where is not None:
        wanted = identified.where(where).select("event_id").distinct()
        identified = identified.join(wanted, "event_id", "left_semi")
    arrival = [F.coalesce(F.col("created_at"), run_time)]
    if "source_position" in identified.columns and where is None:
        ids = raw.select(F.coalesce(F.lower("event_id"), new_id).alias("event_id"))
        events = first_copies(identified, ids, arrival)
    else:
        events = first_copy_per_id(identified, arrival)
    if where is not None:
        events = events.where(where)
    cols = [F.col(c) for c in ["event_id"] + schemas.EVENT_FIELDS]
    if keep_supplied_flag:
        cols.append(F.col("created_at").isNotNull().alias("created_at_supplied"))
    cols.append(F.coalesce(F.col("created_at"), run_time).alias("created_at"))
    return events.select(*cols)


def with_event_date(events: DataFrame) -> DataFrame:
    """Adds ``event_date``, the UTC date of the event time (the store's partition)."""
    return events.withColumn("event_date", utc_date(F.col("timestamp")))
