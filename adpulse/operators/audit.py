"""Data-quality audits: feed profile, rejections, duplicates, topic offsets,
rollup drift and hourly-to-daily reconciliation.

All are single aggregates or key joins; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse import schemas
from adpulse.functions import validation
from adpulse.functions.metrics import count_when, utc_date


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def feed_profile(raw: DataFrame) -> DataFrame:
    """One-row profile of the raw landing feed, repeats included."""
    n = F.count(F.lit(1))
    et, ct = F.col("event_type"), F.col("content_type")
    any_null = F.lit(False)
    for c in raw.columns:
        any_null = any_null | F.col(c).isNull()
    malformed = F.col("device_id").isNotNull() & ~F.col("device_id").rlike(validation.DEVICE_ID_PATTERN)
    agg = raw.agg(
        n.alias("rows"),
        count_when(et == "impression").alias("_imp"),
        count_when(et == "click").alias("_clk"),
        count_when(et == "bid").alias("_bid"),
        count_when(ct == "ctv").alias("_ctv"),
        count_when(ct == "mobile").alias("_mob"),
        count_when(ct == "desktop").alias("_dsk"),
        F.min("bid_price").alias("min_price"),
        F.max("bid_price").alias("max_price"),
        count_when(any_null).alias("rows_with_null"),
        count_when(malformed).alias("malformed_device_ids"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )
    rows = F.col("rows")
    return agg.select(
        "rows",
        _share(F.col("_imp"), rows).alias("impression_share"),
        _share(F.col("_clk"), rows).alias("click_share"),
        _share(F.col("_bid"), rows).alias("bid_share"),
        _share(rows - F.col("_imp") - F.col("_clk") - F.col("_bid"), rows).alias("other_type_share"),
        _share(F.col("_ctv"), rows).alias("ctv_share"),
        _share(F.col("_mob"), rows).alias("mobile_share"),
        _share(F.col("_dsk"), rows).alias("desktop_share"),
        _share(rows - F.col("_ctv") - F.col("_mob") - F.col("_dsk"), rows).alias("other_content_share"),
        F.col("min_price").cast(schemas.RAW_PRICE).alias("min_price"),
        F.col("max_price").cast(schemas.RAW_PRICE).alias("max_price"),
        "rows_with_null",
        "malformed_device_ids",
        "first_event",
        "last_event",
    )


_ALL = "\u0000all"


def reason_summary(labelled: DataFrame, label_col: str, name: str) -> DataFrame:
    """Rows per label and their share of all rows, from an array of labels per row.

    Each row also carries a hidden "all rows" label, so the total comes out of
    the same aggregate; the share is then computed over the few label rows.
    """
    tagged = labelled.select(F.explode(F.array_union(F.col(label_col), F.array(F.lit(_ALL)))).alias(name))
    counts = tagged.groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    total = F.max(F.when(F.col(name) == _ALL, F.col("_n"))).over(Window.partitionBy())
    return (
        counts.select(name, F.col("_n").alias("_n"), total.alias("_total"))
        .where(F.col(name) != _ALL)
        .select(name, F.col("_n").alias("records"), _share(F.col("_n"), F.col("_total")).alias("share"))
    )


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Rows rejected by each rule, plus 'any' for rows with at least one reason."""
    with_any = validated.select(
        F.when(F.size("reasons") > 0, F.array_union(F.col("reasons"), F.array(F.lit("any"))))
        .otherwise(F.col("reasons"))
        .alias("labels")
    )
    out = reason_summary(with_any, "labels", "reason")
    return out.select("reason", F.col("records").alias("rows"), "share")


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Event ids (UUID form, any case, lower-cased) that arrive more than once,
    with how many distinct payloads and arrival times their copies carry.

    Copies are compared only for ids that repeat, which counting the ids alone finds.
    """
    keyed = raw.where(validation.is_uuid(F.col("event_id"))).withColumn("event_id", F.lower("event_id"))
    repeated = keyed.groupBy("event_id").count().where("count > 1")
    keyed = keyed.join(repeated, "event_id", "left_semi")
    payload = F.struct(*[F.col(c) for c in schemas.EVENT_FIELDS])
    grouped = keyed.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(payload).alias("distinct_payloads"),
        F.count_distinct("created_at").alias("_arrivals"),
        F.max(F.col("created_at").isNull().cast("int")).alias("_null_arrival"),
        F.min("created_at").alias("first_arrival"),
        F.max("created_at").alias("last_arrival"),
    )
    return grouped.select(
        "event_id",
        "copies",
        "distinct_payloads",
        (F.col("_arrivals") + F.col("_null_arrival")).cast("long").alias("distinct_arrivals"),
        "first_arrival",
        "last_arrival",
    )


def topic_offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, records, redeliveries and gaps."""
    grouped = records.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    return grouped.select(
        "kafka_partition",
        "min_offset",
        "max_offset",
        "records",
        "distinct_offsets",
        (F.col("records") - F.col("distinct_offsets")).alias("redelivered"),
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        "first_broker_time",
        "last_broker_time",
    )


_COMPARED = ["impressions", "clicks", "ctr", "total_spend", "avg_bid_price", "unique_devices", "ctv_impressions"]


def rollup_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Classify every (campaign_id, date) of either side as current, stale,
    missing (fresh only) or orphan (stored only); updated_at is ignored."""
    s = stored.select("campaign_id", "date", *[F.col(c).alias(f"s_{c}") for c in _COMPARED], F.lit(True).alias("_s"))
    f = fresh.select("campaign_id", "date", *[F.col(c).alias(f"f_{c}") for c in _COMPARED], F.lit(True).alias("_f"))
    joined = s.join(f, ["campaign_id", "date"], "full_outer")
    same = F.lit(True)
    for c in _COMPARED:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
    status = (
        F.when(F.col("_s").isNull(), F.lit("missing"))
        .when(F.col("_f").isNull(), F.lit("orphan"))
        .when(same, F.lit("current"))
        .otherwise(F.lit("stale"))
    )
    return joined.select(
        "campaign_id",
        "date",
        status.alias("status"),
        F.col("s_impressions").alias("stored_impressions"),
        F.col("f_impressions").alias("fresh_impressions"),
        F.col("s_total_spend").cast(schemas.SPEND).alias("stored_total_spend"),
        F.col("f_total_spend").cast(schemas.SPEND).alias("fresh_total_spend"),
    )


def hourly_daily_reconcile(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per (campaign_id, date) of either table: stored daily values beside the
    sums of the stored hourly rows of that UTC date, and whether they agree."""
    h = hourly.groupBy("campaign_id", utc_date(F.col("hour")).alias("date")).agg(
        F.sum("impressions").alias("hourly_impressions"),
        F.sum("clicks").alias("hourly_clicks"),
        F.sum("spend").alias("hourly_spend"),
    )
    d = daily.select(
        "campaign_id",
        "date",
        F.col("impressions").alias("daily_impressions"),
        F.col("clicks").alias("daily_clicks"),
        F.col("total_spend").alias("daily_spend"),
    )
    joined = d.join(h, ["campaign_id", "date"], "full_outer")
    pairs = [("daily_impressions", "hourly_impressions"), ("daily_clicks", "hourly_clicks"), ("daily_spend", "hourly_spend")]
    consistent = F.lit(True)
    for a, b in pairs:
        consistent = consistent & F.coalesce(F.col(a) == F.col(b), F.lit(False))
    return joined.select(
        "campaign_id",
        "date",
        "daily_impressions",
        "hourly_impressions",
        "daily_clicks",
        "hourly_clicks",
        F.col("daily_spend").cast(schemas.SPEND).alias("daily_spend"),
        F.col("hourly_spend").cast("decimal(30,4)").alias("hourly_spend"),
        consistent.alias("consistent"),
    )
