"""Devices and publishers whose traffic looks automated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import count_when, is_click, is_impression, utc_date

#: Events of one device in one minute that no person causes.
BURST_EVENTS = 20
#: Hours of one UTC day in which a device may be active before it seems never to sleep.
ACTIVE_HOURS = 22
#: Standard deviations by which clicks may exceed what the whole feed's click rate predicts.
CLICK_DEVIATIONS = 8.0
#: Fewer clicks are never too many.
LEAST_CLICKS = 5
#: Share of a publisher's events that may come from suspicious devices.
SUSPICIOUS_SHARE = 0.5


def _too_many_clicks(rate: float) -> Column:
    """Whether clicks are far above a binomial count at the given rate."""
    shown = F.col("clicks") + F.col("impressions")
    limit = shown * rate + CLICK_DEVIATIONS * F.sqrt(shown * (rate * (1 - rate)))
    return (F.col("clicks") >= LEAST_CLICKS) & (F.col("clicks") > limit)


def _reasons(**tests: Column) -> Column:
    """Names of the tests that hold."""
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))


def invalid_traffic(events: DataFrame) -> DataFrame:
    """Suspicious devices and publishers, with why, and the events and spend in question.

    Columns: kind (`device` or `publisher`), id, reasons, events, impressions, clicks, spend,
    busiest_minute (most events in one minute; null for publishers) and suspicious_share (of a
    publisher's events, those from suspicious devices; null for devices). A device is suspicious
    for a `burst` of events, for being active `around_the_clock`, or for too many `clicks`; a
    publisher for too many `clicks` or an audience of `suspicious_devices`.

    Events are summed by device, publisher and minute before anything else, so that a
    device or publisher with a large part of all traffic is spread over many tasks.
    """
    sums = [F.sum(c).alias(c) for c in ("events", "impressions", "clicks", "spend")]
    minutes = events.groupBy("device_id", "publisher_id", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"), count_when(is_impression()).alias("impressions"),
        count_when(is_click()).alias("clicks"), F.sum("bid_price").alias("spend"),
    ).checkpoint()
    clicks, shown = minutes.agg(F.sum("clicks"), F.sum(F.col("clicks") + F.col("impressions"))).first()
    rate = clicks / shown if shown else 0.0

    hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(minute))")))
    devices = (
        minutes.groupBy("device_id", "minute").agg(*sums)
        .groupBy("device_id", utc_date(F.col("minute")).alias("day"))
        .agg(*sums, F.max("events").alias("busiest_minute"), hours.alias("hours"))
        .groupBy("device_id").agg(*sums, F.max("busiest_minute").alias("busiest_minute"), F.max("hours").alias("hours"))
        .withColumn("reasons", _reasons(
            burst=F.col("busiest_minute") >= BURST_EVENTS, around_the_clock=F.col("hours") >= ACTIVE_HOURS,
            clicks=_too_many_clicks(rate),
        ))
        .where(F.size("reasons") > 0).checkpoint()
    )
    doubtful = (
        minutes.join(devices.select("device_id"), "device_id", "left_semi")
        .groupBy("publisher_id").agg(F.sum("events").alias("doubtful"))
    )
    share = F.coalesce(F.col("doubtful") / F.col("events"), F.lit(0.0))
    publishers = (
        minutes.groupBy("publisher_id").agg(*sums).join(doubtful, "publisher_id", "left").withColumn("suspicious_share", share)
        .withColumn("reasons", _reasons(
            clicks=_too_many_clicks(rate), suspicious_devices=F.col("suspicious_share") > SUSPICIOUS_SHARE
        ))
        .where(F.size("reasons") > 0)
    )
    columns = ["reasons", "events", "impressions", "clicks", F.col("spend").cast("decimal(30,4)").alias("spend")]
    return devices.select(
        F.lit("device").alias("kind"), F.col("device_id").alias("id"), *columns, "busiest_minute",
        F.lit(None).cast("double").alias("suspicious_share"),
    ).unionByName(publishers.select(
        F.lit("publisher").alias("kind"), F.col("publisher_id").alias("id"), *columns,
        F.lit(None).cast("long").alias("busiest_minute"), "suspicious_share",
    ))
