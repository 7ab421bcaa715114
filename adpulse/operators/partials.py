"""Per-load partial aggregates, folded into the rollups of touched dates.

Every load of events also records, under the same load id, small partial
aggregates of just those events: additive counts and sums per rollup key,
and the distinct (campaign, date, device) and (advertiser, date, campaign)
sets that exact distinct counts need. Refreshing a date then folds the
partials of all loads for that date instead of re-reading its events: the
additive measures sum, the distinct counts are counted over the union of the
per-load sets, so the result equals a recomputation from every stored event
whatever the order, size or rerun of the loads.

An event that a load replaced counts there once less, in every sum and set.

The cost of a refresh follows the batch and the partials of the dates it
touches, not the size of those days' events: a late event for an old date
reads that date's partials, which are a small fraction of its events.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions.ids import packed, unpacked
from adpulse.functions.metrics import ctr, exact_mean, is_click, is_ctv_impression, is_impression
from adpulse.sources.store import DATED, Warehouse


def _additive(events: DataFrame, keys: list) -> DataFrame:
    counted = lambda condition: F.sum(F.when(condition, F.col("sign")).otherwise(0))
    return events.groupBy(*keys).agg(
        counted(is_impression()).alias("impressions"),
        counted(is_click()).alias("clicks"),
        F.sum("sign").alias("events"),
        F.sum(F.when(F.col("sign") > 0, F.col("bid_price")).otherwise(-F.col("bid_price"))).cast(schemas.SPEND).alias("spend"),
        counted(is_ctv_impression()).alias("ctv_impressions"),
    )


def _members(events: DataFrame, *columns: str) -> DataFrame:
    """Sets of members with the events behind each."""
    return events.groupBy(*columns).agg(F.sum("sign").alias("events"))


def record(wh: Warehouse, load_id: str) -> None:
    """Record the partials of the events that ``load_id`` stored and replaced.

    Reads only that load's partitions; rewriting the same load id replaces its
    partials.
    """
    events, gone = wh.load_events(load_id).withColumn("sign", F.lit(1)), wh.replaced()
    if gone is not None:
        gone = gone.where(F.col("load_id") == F.lit(load_id)).withColumn("sign", F.lit(-1))
        events = events.unionByName(gone.select(*events.columns))
    events = (
        events.select(
            "sign",
            "campaign_id",
            "advertiser_id",
            "publisher_id",
            "event_type",
            "content_type",
            packed(F.col("device_id")).alias("device_id"),
            "bid_price",
            F.col("event_date").alias("date"),
            F.date_trunc("hour", "timestamp").alias("hour"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        frames = {
            "daily": _additive(events, ["campaign_id", "date"]),
            "hourly": _additive(events, ["campaign_id", "hour", "date"]),
            "publisher": _additive(events, ["campaign_id", "publisher_id", "date"]),
            "advertiser": _additive(events, ["advertiser_id", "date"]),
            "device_days": _members(events, "campaign_id", "date", "device_id"),
            "advertiser_campaigns": _members(events, "advertiser_id", "date", "campaign_id"),
        }
        wh.write_partials(frames, load_id)
    finally:
        events.unpersist()


def record_missing(wh: Warehouse) -> list[str]:
    """Record partials of loads that have events but none, as a crash between the
    two writes leaves them; returns their load ids."""
    loads = wh.events().select("load_id").distinct()
    recorded = wh.partials().select("load_id").distinct()
    missing = sorted(r.load_id for r in loads.join(recorded, "load_id", "left_anti").collect())
    for load_id in missing:
        record(wh, load_id)
    return missing


def _summed(wh: Warehouse, name: str, keys: list[str], dates: list[dt.date]) -> DataFrame:
    parts = wh.partial(name, dates)
    return parts.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("events").alias("events"),
        F.sum("spend").cast(schemas.SPEND).alias("spend"),
        F.sum("ctv_impressions").alias("ctv_impressions"),
    )


def _current(wh: Warehouse, name: str, keys: list[str], dates: list[dt.date]) -> DataFrame:
    """Sums of the keys that still have events."""
    return _summed(wh, name, keys, dates).where("events > 0")


def _distinct_count(wh: Warehouse, name: str, keys: list[str], member: str, dates: list[dt.date], alias: str):
    return _left(wh, name, [*keys, member], dates).groupBy(*keys).agg(F.count(member).alias(alias))


def _left(wh: Warehouse, name: str, members: list[str], dates: list[dt.date]) -> DataFrame:
    """Members that still have events; devices are packed, as they make up most of what moves."""
    parts = wh.partial(name, dates).withColumn("device_id", packed(F.col("device_id")))
    return parts.groupBy(*members).agg(F.sum("events").alias("events")).where("events > 0")


def folded(wh: Warehouse, name: str, dates: list[dt.date], as_of: dt.datetime) -> DataFrame:
    """Rollup rows of ``dates`` for one rollup table, folded from partials."""
    if name == "campaign_metrics":
        sums = _current(wh, "daily", ["campaign_id", "date"], dates)
        devices = _distinct_count(wh, "device_days", ["campaign_id", "date"], "device_id", dates, "unique_devices")
        rows = sums.join(devices, ["campaign_id", "date"], "left")
        return rows.select(
            "campaign_id",
            "date",
            "impressions",
            "clicks",
            ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
            F.col("spend").alias("total_spend"),
            exact_mean(F.col("spend"), F.col("events")).cast(schemas.PRICE).alias("avg_bid_price"),
            F.coalesce("unique_devices", F.lit(0)).alias("unique_devices"),
            "ctv_impressions",
            F.lit(as_of).cast("timestamp").alias("updated_at"),
        )
    if name == "hourly_stats":
        sums = _current(wh, "hourly", ["campaign_id", "hour"], dates)
        return sums.select("campaign_id", "hour", "impressions", "clicks", "spend")
    if name == "publisher_metrics":
        sums = _current(wh, "publisher", ["campaign_id", "publisher_id", "date"], dates)
        return sums.select(
            "campaign_id",
            "publisher_id",
            "date",
            "impressions",
            "clicks",
            ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
            "spend",
        )
    if name == "advertiser_summary":
        sums = _current(wh, "advertiser", ["advertiser_id", "date"], dates)
        campaigns = _distinct_count(
            wh, "advertiser_campaigns", ["advertiser_id", "date"], "campaign_id", dates, "total_campaigns"
        )
        rows = sums.join(campaigns, ["advertiser_id", "date"], "left")
        return rows.select(
            "advertiser_id",
            "date",
            F.coalesce("total_campaigns", F.lit(0)).alias("total_campaigns"),
            F.col("impressions").alias("total_impressions"),
            F.col("clicks").alias("total_clicks"),
            ctr(F.col("clicks"), F.col("impressions")).alias("overall_ctr"),
            F.col("spend").alias("total_spend"),
        )
    if name == "device_sketches":
        keys = ["campaign_id", "date"]
        if wh.replaced() is None:
            # Every recorded device still has its events, and a sketch takes a repeated one once.
            members = wh.partial("device_days", dates)
        else:
            members = _left(wh, "device_days", [*keys, "device_id"], dates).withColumn("device_id", unpacked(F.col("device_id")))
        return members.groupBy(*keys).agg(F.hll_sketch_agg("device_id").alias("devices"))
    raise ValueError(f"unknown rollup {name}")


_SUMS = {
    "campaign_metrics": "daily", "hourly_stats": "hourly", "publisher_metrics": "publisher", "advertiser_summary": "advertiser",
    "device_sketches": "daily",
}


def emptied(wh: Warehouse, name: str, dates: list[dt.date]) -> DataFrame | None:
    """Keys of one rollup that had events on those dates and have lost them all."""
    if wh.replaced() is None:
        return None
    keys = DATED[name][1]
    return _summed(wh, _SUMS[name], keys, dates).where("events = 0").select(*keys)


def fold(wh: Warehouse, dates: list[dt.date], as_of: dt.datetime, names: tuple[str, ...]) -> None:
    """Merge the folded rows of ``dates`` into the named rollup tables."""
    if not dates:
        return
    for name in names:
        wh.merge_rollup(name, folded(wh, name, dates, as_of), dates, emptied(wh, name, dates))
