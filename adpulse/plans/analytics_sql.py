"""Reference SQL (DuckDB dialect) stating what the read-only jobs return.

Each constant is a standalone query over views named like the tables
(``ad_events``, ``campaign_metrics`` ...). They are written independently of
the Spark plans, with row_number deduplication and integer arithmetic for the
half-away-from-zero rounding, and serve as oracles in the tests.

Open values are not stated: ``updated_at`` is NULL here, and the clean
events' defaulted ``created_at`` is left NULL.
"""

# Valid landing rows, normalized, one row per event id (earliest arrival, a
# missing arrival counting as latest, then smallest values in column order).
CLEAN_EVENTS_CTE = """
valid AS (
  SELECT lower(event_id) AS event_id,
         timezone('UTC', "timestamp") AS "timestamp",
         event_type, campaign_id, advertiser_id, publisher_id, content_type,
         device_id, device_type,
         CAST(round(bid_price, 4) AS DECIMAL(10,4)) AS bid_price,
         geo_region,
         timezone('UTC', created_at) AS created_at
  FROM ad_events
  WHERE "timestamp" IS NOT NULL
    AND event_type IN ('impression', 'click', 'bid')
    AND content_type IN ('ctv', 'mobile', 'desktop')
    AND campaign_id IS NOT NULL AND length(campaign_id) <= 50
    AND advertiser_id IS NOT NULL AND length(advertiser_id) <= 50
    AND publisher_id IS NOT NULL AND length(publisher_id) <= 50
    AND device_id IS NOT NULL AND length(device_id) <= 100
    AND device_type IS NOT NULL AND length(device_type) <= 50
    AND geo_region IS NOT NULL AND length(geo_region) <= 50
    AND bid_price IS NOT NULL AND abs(round(bid_price, 4)) < 1000000
    AND (event_id IS NULL OR regexp_full_match(event_id,
         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY event_id
           ORDER BY created_at IS NULL, created_at, "timestamp" NULLS FIRST, event_type NULLS FIRST,
                    campaign_id NULLS FIRST, advertiser_id NULLS FIRST, publisher_id NULLS FIRST,
                    content_type NULLS FIRST, device_id NULLS FIRST, device_type NULLS FIRST,
                    bid_price NULLS FIRST, geo_region NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM valid WHERE event_id IS NOT NULL
),
clean AS (
  SELECT event_id, "timestamp", event_type, campaign_id, advertiser_id, publisher_id, content_type,
         device_id, device_type, bid_price, geo_region, created_at
  FROM ranked WHERE rn = 1
  UNION ALL
  SELECT event_id, "timestamp", event_type, campaign_id, advertiser_id, publisher_id, content_type,
         device_id, device_type, bid_price, geo_region, created_at
  FROM valid WHERE event_id IS NULL
)"""


def _ctr(clicks: str, imps: str) -> str:
    """clicks / impressions rounded half up to 4 places with integers only."""
    return f"CAST(((20000 * ({clicks}) + ({imps})) // nullif(2 * ({imps}), 0)) / 10000.0 AS DECIMAL(24,4))"


def _mean4(total: str, n: str) -> str:
    """Mean of a 4-place decimal rounded half away from zero to 4 places."""
    s = f"CAST(({total}) * 10000 AS HUGEINT)"
    return f"CAST(sign({s}) * ((2 * abs({s}) + ({n})) // (2 * ({n}))) / 10000.0 AS DECIMAL(10,4))"


def _round2(total: str) -> str:
    """A 4-place decimal rounded half away from zero to 2 places."""
    s = f"CAST(({total}) * 10000 AS HUGEINT)"
    return f"CAST(sign({s}) * ((abs({s}) + 50) // 100) / 100.0 AS DECIMAL(28,2))"


DAILY_CAMPAIGN_METRICS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT campaign_id, CAST("timestamp" AS DATE) AS date,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       {_ctr("count(*) FILTER (WHERE event_type = 'click')", "count(*) FILTER (WHERE event_type = 'impression')")} AS ctr,
       CAST(sum(bid_price) AS DECIMAL(20,4)) AS total_spend,
       {_mean4("sum(bid_price)", "count(*)")} AS avg_bid_price,
       count(DISTINCT device_id) AS unique_devices,
       count(*) FILTER (WHERE event_type = 'impression' AND content_type = 'ctv') AS ctv_impressions,
       CAST(NULL AS TIMESTAMP) AS updated_at
FROM clean
GROUP BY 1, 2
"""

HOURLY_CAMPAIGN_STATS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT campaign_id, date_trunc('hour', "timestamp") AS hour,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       CAST(sum(bid_price) AS DECIMAL(20,4)) AS spend
FROM clean
GROUP BY 1, 2
"""

PUBLISHER_DAILY_METRICS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT campaign_id, publisher_id, CAST("timestamp" AS DATE) AS date,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       {_ctr("count(*) FILTER (WHERE event_type = 'click')", "count(*) FILTER (WHERE event_type = 'impression')")} AS ctr,
       CAST(sum(bid_price) AS DECIMAL(20,4)) AS spend
FROM clean
GROUP BY 1, 2, 3
"""

ADVERTISER_DAILY_SUMMARY_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT advertiser_id, CAST("timestamp" AS DATE) AS date,
       count(DISTINCT campaign_id) AS total_campaigns,
       count(*) FILTER (WHERE event_type = 'impression') AS total_impressions,
       count(*) FILTER (WHERE event_type = 'click') AS total_clicks,
       {_ctr("count(*) FILTER (WHERE event_type = 'click')", "count(*) FILTER (WHERE event_type = 'impression')")} AS overall_ctr,
       CAST(sum(bid_price) AS DECIMAL(20,4)) AS total_spend
FROM clean
GROUP BY 1, 2
"""

CAMPAIGN_REACH_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
daily AS (
  SELECT campaign_id, CAST("timestamp" AS DATE) AS d, count(DISTINCT device_id) AS devices
  FROM clean GROUP BY 1, 2
)
SELECT c.campaign_id, c.reach, d.device_days, c.events
FROM (SELECT campaign_id, count(DISTINCT device_id) AS reach, count(*) AS events FROM clean GROUP BY 1) c
JOIN (SELECT campaign_id, CAST(sum(devices) AS BIGINT) AS device_days FROM daily GROUP BY 1) d
  USING (campaign_id)
"""

IMPRESSION_FREQUENCY_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
per_device AS (
  SELECT campaign_id, device_id, count(*) AS frequency FROM clean WHERE event_type = 'impression' GROUP BY 1, 2
)
SELECT campaign_id, frequency, count(*) AS devices FROM per_device GROUP BY 1, 2
"""

SEGMENT_CTR_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT content_type, device_type, geo_region, CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       {_ctr("count(*) FILTER (WHERE event_type = 'click')", "count(*) FILTER (WHERE event_type = 'impression')")} AS ctr
FROM clean
GROUP BY 1, 2, 3, 4
"""

LATE_ARRIVALS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
late AS (
  SELECT CAST("timestamp" AS DATE) AS date, epoch_us(created_at) - epoch_us("timestamp") AS us
  FROM clean WHERE created_at IS NOT NULL
)
SELECT date, count(*) AS events,
       count(*) FILTER (WHERE us > 3600000000) AS late,
       count(*) FILTER (WHERE us > 86400000000) AS very_late,
       count(*) FILTER (WHERE us < 0) AS early,
       CAST(trunc(max(us) / 1000000.0) AS BIGINT) AS max_lateness_seconds
FROM late GROUP BY 1
"""

CAMPAIGN_LIST_SQL = f"""
SELECT campaign_id,
       CAST(sum(impressions) AS BIGINT) AS total_impressions,
       CAST(sum(clicks) AS BIGINT) AS total_clicks,
       {_ctr("sum(clicks)", "sum(impressions)")} AS overall_ctr,
       {_round2("sum(total_spend)")} AS total_spend
FROM campaign_metrics
GROUP BY 1
ORDER BY 1
"""

CAMPAIGN_DETAIL_SQL = f"""
SELECT campaign_id, min(date) AS start_date, max(date) AS end_date,
       CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       {_ctr("sum(clicks)", "sum(impressions)")} AS ctr,
       {_round2("sum(total_spend)")} AS total_spend,
       {_mean4("sum(avg_bid_price)", "count(avg_bid_price)")} AS avg_daily_bid_price,
       CAST(sum(unique_devices) AS BIGINT) AS total_device_days,
       CAST(sum(ctv_impressions) AS BIGINT) AS ctv_impressions
FROM campaign_metrics
GROUP BY 1
"""

CAMPAIGN_HOURLY_SERIES_SQL = """
SELECT timezone('UTC', hour) AS hour, impressions, clicks, spend
FROM hourly_stats
WHERE campaign_id = 'camp_0000042'
ORDER BY hour
"""

CAMPAIGN_KPIS_SQL = f"""
WITH detail AS ({CAMPAIGN_DETAIL_SQL}),
k AS (
  SELECT *, CASE WHEN impressions > 0
                 THEN CAST(printf('%.1f', ctv_impressions / impressions * 100) AS DOUBLE)
                 ELSE 0.0 END AS ctv_pct
  FROM detail
)
SELECT campaign_id, impressions, clicks, ctr, total_spend, ctv_pct,
       format('{{:,}}', impressions) AS impressions_label,
       format('{{:,}}', clicks) AS clicks_label,
       CASE WHEN ctr IS NULL THEN NULL ELSE CAST(CAST(ctr * 100 AS DECIMAL(30,2)) AS VARCHAR) || '%' END AS ctr_label,
       '$' || format('{{:,.2f}}', total_spend) AS spend_label,
       CASE WHEN impressions > 0 THEN CAST(ctv_pct AS VARCHAR) || '%' ELSE '0%' END AS ctv_label
FROM k
"""

CTV_SPLIT_SQL = f"""
WITH detail AS ({CAMPAIGN_DETAIL_SQL})
SELECT campaign_id, 'CTV' AS segment, ctv_impressions AS impressions FROM detail WHERE impressions > 0
UNION ALL
SELECT campaign_id, 'Non-CTV', impressions - ctv_impressions FROM detail WHERE impressions > 0
"""

CAMPAIGN_LIST_FILTERED_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
listed AS (
  SELECT campaign_id,
         count(*) FILTER (WHERE event_type = 'impression') AS total_impressions,
         count(*) FILTER (WHERE event_type = 'click') AS total_clicks,
         {_ctr("count(*) FILTER (WHERE event_type = 'click')", "count(*) FILTER (WHERE event_type = 'impression')")} AS overall_ctr,
         {_round2("sum(bid_price)")} AS total_spend
  FROM clean
  WHERE content_type = 'ctv' AND CAST("timestamp" AS DATE) BETWEEN DATE '2026-03-05' AND DATE '2026-03-18'
  GROUP BY 1
),
numbered AS (SELECT row_number() OVER (ORDER BY campaign_id) AS rank, * FROM listed)
SELECT * FROM numbered WHERE rank > 10 AND rank <= 60 ORDER BY rank
"""

CAMPAIGN_COMPARISON_SQL = f"""
WITH daily AS ({DAILY_CAMPAIGN_METRICS_SQL})
SELECT date,
       max(impressions) FILTER (WHERE campaign_id = 'camp_0000042') AS camp_0000042,
       max(impressions) FILTER (WHERE campaign_id = 'camp_0001000') AS camp_0001000,
       max(impressions) FILTER (WHERE campaign_id = 'camp_0001001') AS camp_0001001
FROM daily
WHERE campaign_id IN ('camp_0000042', 'camp_0001000', 'camp_0001001')
GROUP BY date
"""

CAMPAIGN_PUBLISHERS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
p AS (
  SELECT publisher_id,
         count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         {_ctr("count(*) FILTER (WHERE event_type = 'click')", "count(*) FILTER (WHERE event_type = 'impression')")} AS ctr,
         CAST(sum(bid_price) AS DECIMAL(20,4)) AS spend
  FROM clean WHERE campaign_id = 'camp_0000042'
  GROUP BY 1
)
SELECT row_number() OVER (ORDER BY spend DESC, publisher_id) AS rank, * FROM p
"""

ADVERTISER_CAMPAIGNS_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
mine AS (SELECT *, CAST("timestamp" AS DATE) AS d FROM clean WHERE advertiser_id = 'adv_00017')
SELECT advertiser_id, campaign_id,
       count(*) FILTER (WHERE event_type = 'impression') AS total_impressions,
       count(*) FILTER (WHERE event_type = 'click') AS total_clicks,
       {_ctr("count(*) FILTER (WHERE event_type = 'click')", "count(*) FILTER (WHERE event_type = 'impression')")} AS overall_ctr,
       CAST(sum(bid_price) AS DECIMAL(20,4)) AS total_spend,
       count(DISTINCT d) AS active_days
FROM mine
GROUP BY GROUPING SETS ((advertiser_id, campaign_id), (advertiser_id))
"""

FEED_PROFILE_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE event_type = 'impression') / count(*) AS impression_share,
       count(*) FILTER (WHERE event_type = 'click') / count(*) AS click_share,
       count(*) FILTER (WHERE event_type = 'bid') / count(*) AS bid_share,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('impression', 'click', 'bid')) / count(*)
         AS other_type_share,
       count(*) FILTER (WHERE content_type = 'ctv') / count(*) AS ctv_share,
       count(*) FILTER (WHERE content_type = 'mobile') / count(*) AS mobile_share,
       count(*) FILTER (WHERE content_type = 'desktop') / count(*) AS desktop_share,
       count(*) FILTER (WHERE content_type IS NULL OR content_type NOT IN ('ctv', 'mobile', 'desktop')) / count(*)
         AS other_content_share,
       min(bid_price) AS min_price, max(bid_price) AS max_price,
       count(*) FILTER (WHERE event_id IS NULL OR "timestamp" IS NULL OR event_type IS NULL OR campaign_id IS NULL
         OR advertiser_id IS NULL OR publisher_id IS NULL OR content_type IS NULL OR device_id IS NULL
         OR device_type IS NULL OR bid_price IS NULL OR geo_region IS NULL OR created_at IS NULL) AS rows_with_null,
       count(*) FILTER (WHERE device_id IS NOT NULL AND NOT regexp_full_match(device_id,
         'dev_[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed_device_ids,
       timezone('UTC', min("timestamp")) AS first_event,
       timezone('UTC', max("timestamp")) AS last_event
FROM ad_events
"""

_RULES = [
    ("bad_event_id", "event_id IS NOT NULL AND NOT regexp_full_match(event_id, "
     "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')"),
    ("missing_timestamp", '"timestamp" IS NULL'),
    ("bad_event_type", "event_type IS NULL OR event_type NOT IN ('impression', 'click', 'bid')"),
    ("bad_content_type", "content_type IS NULL OR content_type NOT IN ('ctv', 'mobile', 'desktop')"),
    ("missing_campaign_id", "campaign_id IS NULL"),
    ("too_long_campaign_id", "length(campaign_id) > 50"),
    ("missing_advertiser_id", "advertiser_id IS NULL"),
    ("too_long_advertiser_id", "length(advertiser_id) > 50"),
    ("missing_publisher_id", "publisher_id IS NULL"),
    ("too_long_publisher_id", "length(publisher_id) > 50"),
    ("missing_device_id", "device_id IS NULL"),
    ("too_long_device_id", "length(device_id) > 100"),
    ("missing_device_type", "device_type IS NULL"),
    ("too_long_device_type", "length(device_type) > 50"),
    ("missing_geo_region", "geo_region IS NULL"),
    ("too_long_geo_region", "length(geo_region) > 50"),
    ("missing_bid_price", "bid_price IS NULL"),
    ("price_out_of_range", "abs(round(bid_price, 4)) >= 1000000"),
]

_REASONS = "list_sort([x FOR x IN [{}] IF x IS NOT NULL])".format(
    ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in _RULES)
)

EVENTS_VALIDATE_SQL = f"""
SELECT event_id, timezone('UTC', "timestamp") AS "timestamp", event_type, campaign_id, advertiser_id,
       publisher_id, content_type, device_id, device_type, bid_price, geo_region,
       timezone('UTC', created_at) AS created_at,
       {_REASONS} AS reasons
FROM ad_events
"""

EVENTS_DEDUP_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT event_id, "timestamp", event_type, campaign_id, advertiser_id, publisher_id, content_type,
       device_id, device_type, bid_price, geo_region, created_at, copies
FROM ranked WHERE rn = 1
"""

REJECTION_SUMMARY_SQL = f"""
WITH v AS (SELECT {_REASONS} AS reasons FROM ad_events),
total AS (SELECT count(*) AS n FROM v),
labels AS (
  SELECT unnest(reasons) AS reason FROM v
  UNION ALL
  SELECT 'any' FROM v WHERE len(reasons) > 0
)
SELECT reason, count(*) AS rows, count(*) / (SELECT n FROM total) AS share
FROM labels GROUP BY 1
"""

CONFLICTING_DUPLICATES_SQL = """
WITH k AS (
  SELECT lower(event_id) AS event_id, timezone('UTC', created_at) AS created_at,
         ("timestamp", event_type, campaign_id, advertiser_id, publisher_id, content_type, device_id,
          device_type, bid_price, geo_region) AS payload
  FROM ad_events
  WHERE regexp_full_match(event_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
)
SELECT event_id, count(*) AS copies,
       count(DISTINCT payload) AS distinct_payloads,
       count(DISTINCT created_at) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) AS distinct_arrivals,
       min(created_at) AS first_arrival, max(created_at) AS last_arrival
FROM k GROUP BY 1 HAVING count(*) > 1
"""

TOPIC_OFFSET_AUDIT_SQL = """
SELECT kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(*) AS records, count(DISTINCT kafka_offset) AS distinct_offsets,
       count(*) - count(DISTINCT kafka_offset) AS redelivered,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       timezone('UTC', min(broker_time)) AS first_broker_time,
       timezone('UTC', max(broker_time)) AS last_broker_time
FROM event_messages GROUP BY 1
"""

ROLLUP_DRIFT_SQL = f"""
WITH fresh AS ({DAILY_CAMPAIGN_METRICS_SQL}),
stored AS (SELECT DISTINCT campaign_id, date, impressions, clicks, ctr, total_spend, avg_bid_price,
                  unique_devices, ctv_impressions FROM campaign_metrics)
SELECT coalesce(s.campaign_id, f.campaign_id) AS campaign_id, coalesce(s.date, f.date) AS date,
       CASE WHEN s.campaign_id IS NULL THEN 'missing'
            WHEN f.campaign_id IS NULL THEN 'orphan'
            WHEN s.impressions IS NOT DISTINCT FROM f.impressions AND s.clicks IS NOT DISTINCT FROM f.clicks
             AND s.ctr IS NOT DISTINCT FROM f.ctr AND s.total_spend IS NOT DISTINCT FROM f.total_spend
             AND s.avg_bid_price IS NOT DISTINCT FROM f.avg_bid_price
             AND s.unique_devices IS NOT DISTINCT FROM f.unique_devices
             AND s.ctv_impressions IS NOT DISTINCT FROM f.ctv_impressions THEN 'current'
            ELSE 'stale' END AS status,
       s.impressions AS stored_impressions, f.impressions AS fresh_impressions,
       CAST(s.total_spend AS DECIMAL(20,4)) AS stored_total_spend,
       CAST(f.total_spend AS DECIMAL(20,4)) AS fresh_total_spend
FROM stored s FULL OUTER JOIN fresh f ON s.campaign_id = f.campaign_id AND s.date = f.date
"""

HOURLY_DAILY_RECONCILE_SQL = """
WITH h AS (
  SELECT campaign_id, CAST(timezone('UTC', hour) AS DATE) AS date,
         CAST(sum(impressions) AS BIGINT) AS hi, CAST(sum(clicks) AS BIGINT) AS hc,
         CAST(sum(spend) AS DECIMAL(30,4)) AS hs
  FROM hourly_stats GROUP BY 1, 2
)
SELECT coalesce(d.campaign_id, h.campaign_id) AS campaign_id, coalesce(d.date, h.date) AS date,
       d.impressions AS daily_impressions, h.hi AS hourly_impressions,
       d.clicks AS daily_clicks, h.hc AS hourly_clicks,
       d.total_spend AS daily_spend, h.hs AS hourly_spend,
       coalesce(d.impressions = h.hi AND d.clicks = h.hc AND d.total_spend = h.hs, false) AS consistent
FROM campaign_metrics d FULL OUTER JOIN h ON d.campaign_id = h.campaign_id AND d.date = h.date
"""

CAMPAIGN_PACING_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
daily AS (
  SELECT campaign_id, CAST("timestamp" AS DATE) AS "date", sum(bid_price) AS spend FROM clean GROUP BY ALL
),
upto AS (
  SELECT a.campaign_id, a."date", a.spend,
         (SELECT sum(b.spend) FROM daily b WHERE b.campaign_id = a.campaign_id AND b."date" <= a."date") AS total
  FROM daily a
),
days AS (
  SELECT coalesce(u.campaign_id, c.campaign_id) AS campaign_id, u."date", c.advertiser_id, c.flight_start, c.flight_end,
         c.campaign_id IS NOT NULL AS booked, coalesce(u.spend, 0) AS spend, coalesce(u.total, 0) AS total, c.budget,
         date_diff('day', c.flight_start, c.flight_end) + 1 AS flight,
         CAST(c.budget * 10000 AS HUGEINT) AS units,
         greatest(0, least(date_diff('day', c.flight_start, u."date") + 1, date_diff('day', c.flight_start, c.flight_end) + 1)) AS elapsed
  FROM upto u FULL JOIN campaigns c ON c.campaign_id = u.campaign_id
)
SELECT campaign_id, "date", advertiser_id, flight_start, flight_end,
       CASE WHEN booked AND "date" IS NOT NULL
            THEN "date" >= flight_start AND (flight_end IS NULL OR "date" <= flight_end) END AS in_flight,
       CAST(spend AS DECIMAL(20,4)) AS spend, CAST(total AS DECIMAL(30,4)) AS cumulative_spend, budget,
       CASE WHEN "date" IS NOT NULL AND flight > 0
            THEN CAST((2 * units * elapsed + flight) // (2 * flight) / 10000.0 AS DECIMAL(20,4)) END AS planned_spend,
       CAST(budget - total AS DECIMAL(30,4)) AS remaining_budget
FROM days"""

ADVERTISER_STATEMENT_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT c.advertiser_id, CAST(date_trunc('month', e."timestamp") AS DATE) AS "month",
       count(DISTINCT e.campaign_id) AS campaigns,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks,
       CAST(sum(bid_price) AS DECIMAL(30,4)) AS total_spend,
       CASE WHEN c.advertiser_id IS NOT NULL THEN CAST(coalesce(sum(bid_price) FILTER (
         CAST(e."timestamp" AS DATE) < flight_start OR CAST(e."timestamp" AS DATE) > flight_end), 0) AS DECIMAL(30,4)) END
         AS out_of_flight_spend,
       CASE WHEN c.advertiser_id IS NOT NULL THEN CAST(coalesce(sum(bid_price) FILTER (
         e.advertiser_id <> c.advertiser_id), 0) AS DECIMAL(30,4)) END AS other_advertiser_spend
FROM clean e LEFT JOIN campaigns c ON c.campaign_id = e.campaign_id
GROUP BY 1, 2"""

PUBLISHER_OVERLAP_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
reached AS (SELECT DISTINCT publisher_id, device_id FROM clean),
single AS (SELECT publisher_id, count(*) AS n FROM reached GROUP BY 1),
shared AS (
  SELECT a.publisher_id AS publisher_a, b.publisher_id AS publisher_b, count(*) AS n
  FROM reached a JOIN reached b ON a.device_id = b.device_id AND a.publisher_id < b.publisher_id GROUP BY 1, 2
)
SELECT publisher_a, publisher_b, a.n AS devices_a, b.n AS devices_b, s.n AS shared_devices, a.n + b.n - s.n AS combined_devices
FROM shared s JOIN single a ON a.publisher_id = publisher_a JOIN single b ON b.publisher_id = publisher_b"""

# Ids that ingest supplies are open, so clicks and impressions are told apart by the rest.
CLICK_ATTRIBUTION_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT k.event_id AS click_id, k.campaign_id, k.device_id, k."timestamp" AS clicked_at, NULL AS impression_id,
       max(i."timestamp") AS impression_at, arg_min(i.publisher_id, (-epoch_us(i."timestamp"), i.publisher_id)) AS impression_publisher_id
FROM (SELECT *, row_number() OVER () AS n FROM clean WHERE event_type = 'click') k
LEFT JOIN clean i ON i.event_type = 'impression' AND i.campaign_id = k.campaign_id AND i.device_id = k.device_id
  AND i."timestamp" <= k."timestamp"
GROUP BY k.n, k.event_id, k.campaign_id, k.device_id, k."timestamp" """

REACH_CURVE_SQL = f"""
WITH {CLEAN_EVENTS_CTE},
e AS (SELECT campaign_id, device_id, bid_price, CAST("timestamp" AS DATE) AS "date" FROM clean),
days AS (SELECT DISTINCT campaign_id, "date" FROM e),
upto AS (
  SELECT d.campaign_id, d."date", count(DISTINCT e.device_id) AS reach, sum(e.bid_price) AS spend, min(e."date") AS start
  FROM days d JOIN e ON e.campaign_id = d.campaign_id AND e."date" <= d."date" GROUP BY ALL
)
SELECT campaign_id, CAST("date" - start AS INTEGER) AS "day", "date",
       reach - lag(reach, 1, 0) OVER (PARTITION BY campaign_id ORDER BY "date") AS new_devices, reach,
       CAST(spend AS DECIMAL(30,4)) AS cumulative_spend
FROM upto"""

# Rejected rows whose types are only misspelt in case or spacing, as events that are not stored yet.
RECOVERED_EVENTS_SQL = f"""
WITH broken AS (
  SELECT * REPLACE (
    translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event_type,
    translate(trim(content_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content_type)
  FROM ad_events WHERE len({_REASONS}) > 0
),
stored AS (WITH {CLEAN_EVENTS_CTE} SELECT event_id FROM clean WHERE event_id IS NOT NULL),
{CLEAN_EVENTS_CTE.replace("FROM ad_events", "FROM broken")}
SELECT *, CAST("timestamp" AS DATE) AS event_date FROM clean WHERE event_id IS NULL OR event_id NOT IN (FROM stored)"""
