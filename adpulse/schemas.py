"""Declared schemas of the landing feeds, the event store and the rollup tables.

Every reader applies one of these instead of inferring types, so a file with a
missing or extra column fails loudly rather than changing the plan.
"""

from pyspark.sql import types as T

# Money and rates are exact decimals; counters are 64-bit.
PRICE = T.DecimalType(10, 4)
RAW_PRICE = T.DecimalType(18, 6)
SPEND = T.DecimalType(20, 4)
RATE = T.DecimalType(24, 4)
REPORT_SPEND = T.DecimalType(28, 2)

# The ten fields a producer supplies for one event, in column order.
EVENT_FIELDS = [
    "timestamp",
    "event_type",
    "campaign_id",
    "advertiser_id",
    "publisher_id",
    "content_type",
    "device_id",
    "device_type",
    "bid_price",
    "geo_region",
]

# Bookings: one row per booked campaign.
CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("flight_start", T.DateType()),
        T.StructField("flight_end", T.DateType()),
        T.StructField("budget", SPEND),
    ]
)

LANDING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("publisher_id", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("bid_price", RAW_PRICE),
        T.StructField("geo_region", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

MANUAL_SUBMISSIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
    + [f for f in LANDING_EVENTS.fields if f.name in EVENT_FIELDS]
)

CLEAN_EVENT_COLUMNS = ["event_id"] + EVENT_FIELDS + ["created_at"]

CLEAN_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("publisher_id", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("bid_price", PRICE),
        T.StructField("geo_region", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DAILY_METRICS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("ctr", RATE),
        T.StructField("total_spend", SPEND),
        T.StructField("avg_bid_price", PRICE),
        T.StructField("unique_devices", T.LongType()),
        T.StructField("ctv_impressions", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

HOURLY_STATS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("spend", SPEND),
    ]
)

PUBLISHER_METRICS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("publisher_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("ctr", RATE),
        T.StructField("spend", SPEND),
    ]
)

ADVERTISER_SUMMARY = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("total_campaigns", T.LongType()),
        T.StructField("total_impressions", T.LongType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("overall_ctr", RATE),
        T.StructField("total_spend", SPEND),
    ]
)

INGESTION_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

CTR_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("geo_region", T.StringType()),
        T.StructField("bid_price", PRICE),
        T.StructField("hour_of_day", T.IntegerType()),
    ]
)
