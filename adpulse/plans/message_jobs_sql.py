"""Reference SQL (DuckDB dialect) for the topic jobs.

Topic payloads are checked with DuckDB's own JSON functions: ``json_type``
tells a number from text, so a quoted price is a fault here too. Ids derived
from a record's position are open values and are left NULL.
"""

# One row per distinct position with its parsed fields and broken rules.
TOPIC_PARSED_CTE = r"""
pos AS (
  SELECT kafka_partition, kafka_offset, any_value(payload) AS payload, any_value(broker_time) AS broker_time
  FROM event_messages GROUP BY 1, 2
),
p AS (
  SELECT kafka_partition, kafka_offset, timezone('UTC', broker_time) AS broker_time, payload,
         payload IS NULL OR payload = '' AS null_payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS is_object
  FROM pos
),
f AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract_string(payload, '$.event_id') END AS payload_id,
    CASE WHEN is_object THEN json_type(payload, '$.timestamp') END AS ts_kind,
    CASE WHEN is_object THEN json_extract_string(payload, '$.timestamp') END AS ts_text,
    CASE WHEN is_object THEN json_extract_string(payload, '$.event_type') END AS event_type,
    CASE WHEN is_object THEN json_extract_string(payload, '$.campaign_id') END AS campaign_id,
    CASE WHEN is_object THEN json_extract_string(payload, '$.advertiser_id') END AS advertiser_id,
    CASE WHEN is_object THEN json_extract_string(payload, '$.publisher_id') END AS publisher_id,
    CASE WHEN is_object THEN json_extract_string(payload, '$.content_type') END AS content_type,
    CASE WHEN is_object THEN json_extract_string(payload, '$.device_id') END AS device_id,
    CASE WHEN is_object THEN json_extract_string(payload, '$.device_type') END AS device_type,
    CASE WHEN is_object THEN json_extract_string(payload, '$.geo_region') END AS geo_region,
    CASE WHEN is_object THEN json_type(payload, '$.bid_price') END AS price_kind,
    CASE WHEN is_object THEN json_extract_string(payload, '$.bid_price') END AS price_text
  FROM p
),
g AS (
  SELECT *,
    ts_kind IS NULL OR ts_kind = 'NULL' AS ts_missing,
    CASE WHEN ts_kind = 'VARCHAR'
          AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
         THEN timezone('UTC', try_cast(ts_text AS TIMESTAMPTZ)) END AS ts,
    price_kind IS NULL OR price_kind = 'NULL' AS price_missing,
    coalesce(price_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS price_number
  FROM f
),
h AS (
  SELECT *, CASE WHEN price_number THEN try_cast(price_text AS DECIMAL(38,8)) END AS price FROM g
),
r AS (
  SELECT *,
    CASE WHEN null_payload THEN ['null_payload']
         WHEN NOT is_object THEN ['not_json']
         ELSE list_sort([x FOR x IN [
           CASE WHEN payload_id IS NOT NULL AND NOT regexp_full_match(payload_id,
             '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'bad_event_id' END,
           CASE WHEN ts_missing THEN 'missing_timestamp' END,
           CASE WHEN NOT ts_missing AND ts IS NULL THEN 'bad_timestamp' END,
           CASE WHEN event_type IS NULL OR event_type NOT IN ('impression', 'click', 'bid') THEN 'bad_event_type' END,
           CASE WHEN content_type IS NULL OR content_type NOT IN ('ctv', 'mobile', 'desktop')
                THEN 'bad_content_type' END,
           CASE WHEN campaign_id IS NULL THEN 'missing_campaign_id' END,
           CASE WHEN length(campaign_id) > 50 THEN 'too_long_campaign_id' END,
           CASE WHEN advertiser_id IS NULL THEN 'missing_advertiser_id' END,
           CASE WHEN length(advertiser_id) > 50 THEN 'too_long_advertiser_id' END,
           CASE WHEN publisher_id IS NULL THEN 'missing_publisher_id' END,
           CASE WHEN length(publisher_id) > 50 THEN 'too_long_publisher_id' END,
           CASE WHEN device_id IS NULL THEN 'missing_device_id' END,
           CASE WHEN length(device_id) > 100 THEN 'too_long_device_id' END,
           CASE WHEN device_type IS NULL THEN 'missing_device_type' END,
           CASE WHEN length(device_type) > 50 THEN 'too_long_device_type' END,
           CASE WHEN geo_region IS NULL THEN 'missing_geo_region' END,
           CASE WHEN length(geo_region) > 50 THEN 'too_long_geo_region' END,
           CASE WHEN price_missing THEN 'missing_bid_price' END,
           CASE WHEN NOT price_missing AND NOT price_number THEN 'bad_price' END,
           CASE WHEN price_number AND (price IS NULL OR abs(round(price, 4)) >= 1000000) THEN 'price_out_of_range' END
         ] IF x IS NOT NULL]) END AS reasons
  FROM h
),
v AS (
  SELECT *, lower(payload_id) AS id_key,
         row_number() OVER (PARTITION BY coalesce(lower(payload_id), kafka_partition || ':' || kafka_offset)
                            ORDER BY broker_time, kafka_partition, kafka_offset) AS rn
  FROM r WHERE len(reasons) = 0
),
settled AS (
  SELECT kafka_partition, kafka_offset, broker_time, CASE WHEN rn = 1 THEN 'success' ELSE 'skipped' END AS status
  FROM v
  UNION ALL
  SELECT kafka_partition, kafka_offset, broker_time, 'failed' FROM r WHERE len(reasons) > 0
)"""

MESSAGE_REJECTION_SUMMARY_SQL = f"""
WITH {TOPIC_PARSED_CTE},
total AS (SELECT count(*) AS n FROM r)
SELECT kind, count(*) AS records, count(*) / (SELECT n FROM total) AS share
FROM (SELECT unnest(reasons) AS kind FROM r)
GROUP BY 1
"""

INGESTION_STATUS_COUNTS_SQL = f"""
WITH {TOPIC_PARSED_CTE}
SELECT kafka_partition, date_trunc('hour', broker_time) AS broker_hour, status, count(*) AS records
FROM settled GROUP BY 1, 2, 3
"""

STORED_TOPIC_EVENTS_SQL = f"""
WITH {TOPIC_PARSED_CTE}
SELECT id_key AS event_id, ts AS "timestamp", event_type, campaign_id, advertiser_id, publisher_id,
       content_type, device_id, device_type, CAST(round(price, 4) AS DECIMAL(10,4)) AS bid_price, geo_region,
       broker_time AS created_at, kafka_partition, kafka_offset
FROM v WHERE rn = 1
"""


def _combined_daily_sql() -> str:
    from adpulse.plans.analytics_sql import CLEAN_EVENTS_CTE, DAILY_CAMPAIGN_METRICS_SQL

    manual_src = (
        "(SELECT request_id, NULL AS event_id, \"timestamp\", event_type, campaign_id, advertiser_id, "
        "publisher_id, content_type, device_id, device_type, bid_price, geo_region, submitted_at AS created_at "
        "FROM manual_events)"
    )
    manual_cte = (
        CLEAN_EVENTS_CTE.replace("FROM ad_events", f"FROM {manual_src}")
        .replace("valid AS (\n  SELECT lower(event_id)", "mvalid AS (\n  SELECT request_id, lower(event_id)")
        .split("ranked AS (")[0]
        .rstrip()
        .rstrip(",")
    )
    # Feed rows, topic winners and valid submissions; ids the sources leave open
    # get unique placeholders, which cannot collide with UUIDs.
    union = f"""
{CLEAN_EVENTS_CTE},
{TOPIC_PARSED_CTE},
{manual_cte},
all_events AS (
  SELECT coalesce(event_id, 'feed:' || row_number() OVER ()) AS event_id, "timestamp", event_type, campaign_id,
         advertiser_id, publisher_id, content_type, device_id, device_type, bid_price, geo_region, created_at
  FROM clean
  UNION ALL
  SELECT coalesce(id_key, 'topic:' || kafka_partition || ':' || kafka_offset), ts, event_type, campaign_id,
         advertiser_id, publisher_id, content_type, device_id, device_type, CAST(round(price, 4) AS DECIMAL(10,4)),
         geo_region, broker_time
  FROM v WHERE rn = 1
  UNION ALL
  SELECT 'manual:' || request_id, "timestamp", event_type, campaign_id, advertiser_id, publisher_id, content_type,
         device_id, device_type, bid_price, geo_region, created_at
  FROM mvalid
),
first_copy AS (
  SELECT *, row_number() OVER (
           PARTITION BY event_id
           ORDER BY created_at IS NULL, created_at, "timestamp" NULLS FIRST, event_type NULLS FIRST,
                    campaign_id NULLS FIRST, advertiser_id NULLS FIRST, publisher_id NULLS FIRST,
                    content_type NULLS FIRST, device_id NULLS FIRST, device_type NULLS FIRST,
                    bid_price NULLS FIRST, geo_region NULLS FIRST) AS pick
  FROM all_events
),
combined AS (SELECT * FROM first_copy WHERE pick = 1)"""
    daily_body = DAILY_CAMPAIGN_METRICS_SQL.split("SELECT campaign_id, CAST", 1)[1]
    return f"WITH {union}\nSELECT campaign_id, CAST{daily_body}".replace("FROM clean\nGROUP BY 1, 2", "FROM combined\nGROUP BY 1, 2")


COMBINED_DAILY_METRICS_SQL = _combined_daily_sql()


def _topic_daily_sql() -> str:
    from adpulse.plans.analytics_sql import DAILY_CAMPAIGN_METRICS_SQL

    body = DAILY_CAMPAIGN_METRICS_SQL.split("SELECT campaign_id, CAST", 1)[1]
    body = body.replace("FROM clean\nGROUP BY 1, 2", "FROM topic_events\nGROUP BY 1, 2")
    return f"""WITH {TOPIC_PARSED_CTE},
topic_events AS (
  SELECT ts AS "timestamp", event_type, campaign_id, content_type, device_id,
         CAST(round(price, 4) AS DECIMAL(10,4)) AS bid_price
  FROM v WHERE rn = 1
)
SELECT campaign_id, CAST{body}"""


# Daily rollup of the events the topic ingest stores.
TOPIC_DAILY_METRICS_SQL = _topic_daily_sql()


def _live_dashboard_sql() -> str:
    from adpulse.plans.analytics_sql import CAMPAIGN_DETAIL_SQL

    stored = """(
  SELECT * EXCLUDE (updated_at) FROM fresh
  UNION ALL BY NAME
  SELECT * EXCLUDE (updated_at) FROM (SELECT DISTINCT * FROM campaign_metrics) s
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.campaign_id = s.campaign_id AND f.date = s.date)
)"""
    return f"WITH fresh AS ({COMBINED_DAILY_METRICS_SQL}){CAMPAIGN_DETAIL_SQL.replace('FROM campaign_metrics', f'FROM {stored}')}"


# Campaign details after feed, topic and manual submissions were merged into the stored daily rollup.
LIVE_DASHBOARD_SQL = _live_dashboard_sql()
