"""Questions that follow devices: shared audiences and credited clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.metrics import is_click, is_impression, utc_date

#: Publishers that may get their places in a reach plan in one round.
AT_ONCE = 50


def _publisher_sets(reached: DataFrame) -> DataFrame:
    """Every set of publishers (a sorted array) that some device has, and how many devices have it."""
    return (
        reached.groupBy("device_id").agg(F.array_sort(F.collect_list("publisher_id")).alias("publishers"))
        .groupBy("publishers").agg(F.count(F.lit(1)).alias("devices"))
    )


def publisher_overlap(events: DataFrame) -> DataFrame:
    """Devices that every two publishers share and reach together.

    Devices with the same set of publishers are counted first, so pairs are made once
    for each distinct set and not for each device.
    """
    reached = events.select("device_id", "publisher_id").distinct()
    sets = _publisher_sets(reached)
    single = reached.groupBy("publisher_id").agg(F.count(F.lit(1)).alias("devices"))
    first = sets.where(F.size("publishers") > 1).select("devices", "publishers", F.posexplode("publishers").alias("at", "publisher_a"))
    later = F.slice("publishers", F.col("at") + 2, F.size("publishers"))
    pairs = (
        first.select("devices", "publisher_a", F.explode(later).alias("publisher_b"))
        .groupBy("publisher_a", "publisher_b").agg(F.sum("devices").alias("shared_devices"))
    )
    return (
        pairs.join(single.toDF("publisher_a", "devices_a"), "publisher_a").join(single.toDF("publisher_b", "devices_b"), "publisher_b")
        .select("publisher_a", "publisher_b", "devices_a", "devices_b", "shared_devices",
                (F.col("devices_a") + F.col("devices_b") - F.col("shared_devices")).alias("combined_devices"))
    )


def reach_plan(events: DataFrame) -> DataFrame:
    """Publishers in the order to book them, each adding the most devices not yet reached.

    Ties go to the smaller publisher_id; the plan ends when every device is reached. A round
    looks at the AT_ONCE publishers with the most new devices. Their order holds up to the
    first one that shares a new device with one before it, as the others can only lose; so
    all before that one get their places together.
    """
    reached = events.select("device_id", "publisher_id").distinct()
    sets = _publisher_sets(reached).checkpoint()
    by_publisher = lambda rows: rows.select(F.explode("publishers").alias("publisher_id"), "devices").groupBy("publisher_id")
    total = sets.agg(F.sum("devices")).first()[0]
    places, reach, left = [], 0, sets
    while best := by_publisher(left).agg(F.sum("devices").alias("n")).orderBy(F.desc("n"), "publisher_id").limit(AT_ONCE).collect():
        leading = F.lit([row["publisher_id"] for row in best])
        found = F.array_sort(F.transform(F.array_intersect("publishers", leading), lambda p: F.array_position(leading, p)))
        shared = left.agg(F.min(F.get(found, F.lit(1)))).first()[0] or len(best) + 1
        for row in best[: shared - 1]:
            reach += row["n"]
            places.append((len(places) + 1, row["publisher_id"], row["n"], reach, reach / total))
        left = sets.where(~F.arrays_overlap("publishers", F.lit([place[1] for place in places])))
    plan = sets.sparkSession.createDataFrame(
        places, "rank int, publisher_id string, new_devices long, reach long, reach_share double"
    )
    return plan.join(by_publisher(sets).agg(F.sum("devices").alias("devices")), "publisher_id").select(
        "rank", "publisher_id", "devices", "new_devices", "reach", "reach_share"
    )


def click_attribution(events: DataFrame) -> DataFrame:
    """Each click with the latest impression of its campaign on its device up to then.

    A campaign's events on one device are handled day by day, so a placeholder device id
    doesn't fill one task; each day starts from the last impression of the days before.
    """
    c = F.col
    keys = ["campaign_id", "device_id"]
    latest_first = F.struct((-F.unix_micros("timestamp")).alias("age"), "publisher_id", "event_id", "timestamp")
    shown = F.when(is_impression(), latest_first)
    rows = events.where(is_impression() | is_click()).select(
        *keys, utc_date(c("timestamp")).alias("day"), "event_id", "timestamp", is_click().alias("click"), shown.alias("shown")
    )
    same_day = Window.partitionBy(*keys, "day").orderBy("timestamp", "click")
    clicks = rows.withColumn("credited", F.min("shown").over(same_day)).where("click")
    earlier_days = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "day").agg(F.min("shown").alias("last")).select(
        *keys, "day", F.min("last").over(earlier_days).alias("carried")
    )
    found = clicks.join(carried, [*keys, "day"]).withColumn("found", F.coalesce("credited", "carried"))
    return found.select(
        c("event_id").alias("click_id"), *keys, c("timestamp").alias("clicked_at"), c("found.event_id").alias("impression_id"),
        c("found.timestamp").alias("impression_at"), c("found.publisher_id").alias("impression_publisher_id"),
    )


def reach_curve(events: DataFrame) -> DataFrame:
    """Per campaign and day since its first event, the devices it has reached so far.

    A device counts on the first day that the campaign reached it, so only daily sums are
    added up along a campaign's days.
    """
    days = events.select("campaign_id", "device_id", "bid_price", utc_date(F.col("timestamp")).alias("date"))
    first = days.groupBy("campaign_id", "device_id").agg(F.min("date").alias("date"))
    new = first.groupBy("campaign_id", "date").agg(F.count(F.lit(1)).alias("new_devices"))
    spent = days.groupBy("campaign_id", "date").agg(F.sum("bid_price").alias("spend"))
    along = Window.partitionBy("campaign_id").orderBy("date")
    return spent.join(new, ["campaign_id", "date"], "left").na.fill(0, ["new_devices"]).select(
        "campaign_id", F.date_diff("date", F.min("date").over(along)).alias("day"), "date", "new_devices",
        F.sum("new_devices").over(along).alias("reach"), F.sum("spend").over(along).cast("decimal(30,4)").alias("cumulative_spend"),
    )


def advertiser_reach(summaries: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Devices that each advertiser reached in its campaigns' flights, estimated from stored summaries.

    `summaries` has a sketch of the devices of every campaign and date. Sketches of any dates and
    campaigns can be merged, and a device in several of them counts once.
    """
    booked = campaigns.select("campaign_id", "advertiser_id", "flight_start", "flight_end")
    in_flight = (F.col("date") >= F.col("flight_start")) & (F.col("flight_end").isNull() | (F.col("date") <= F.col("flight_end")))
    reached = (
        booked.join(summaries, "campaign_id").where(in_flight)
        .groupBy("advertiser_id").agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_reach"))
    )
    counted = booked.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("campaigns"))
    return counted.join(reached, "advertiser_id", "left").na.fill(0, ["approx_reach"])
