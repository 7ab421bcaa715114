"""Reference SQL (DuckDB dialect) for the deterministic results of the writing jobs.

Built from the clean-event and rollup statements of ``analytics_sql``; merges
are written as "stored keys without a fresh row, plus every fresh row".
"""

from adpulse.plans.analytics_sql import (
    CLEAN_EVENTS_CTE,
    DAILY_CAMPAIGN_METRICS_SQL,
    HOURLY_CAMPAIGN_STATS_SQL,
    PUBLISHER_DAILY_METRICS_SQL,
    ADVERTISER_DAILY_SUMMARY_SQL,
)

_DAILY_COLS = (
    "campaign_id, date, impressions, clicks, ctr, total_spend, avg_bid_price, unique_devices, ctv_impressions"
)

UPSERTED_DAILY_SQL = f"""
WITH fresh AS ({DAILY_CAMPAIGN_METRICS_SQL}),
stored AS (SELECT DISTINCT * FROM campaign_metrics)
SELECT {_DAILY_COLS}, CAST(NULL AS TIMESTAMP) AS updated_at FROM fresh
UNION ALL
SELECT {_DAILY_COLS}, timezone('UTC', updated_at) AS updated_at FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.campaign_id = s.campaign_id AND f.date = s.date)
"""

UPSERTED_HOURLY_SQL = f"""
WITH fresh AS ({HOURLY_CAMPAIGN_STATS_SQL}),
stored AS (SELECT DISTINCT campaign_id, timezone('UTC', hour) AS hour, impressions, clicks, spend FROM hourly_stats)
SELECT * FROM fresh
UNION ALL
SELECT * FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.campaign_id = s.campaign_id AND f.hour = s.hour)
"""

REFRESHED_DATE_RANGE_SQL = f"""
WITH fresh AS (
  SELECT * FROM ({DAILY_CAMPAIGN_METRICS_SQL}) d
  WHERE d.date BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'
),
stored AS (SELECT DISTINCT * FROM campaign_metrics)
SELECT {_DAILY_COLS}, CAST(NULL AS TIMESTAMP) AS updated_at FROM fresh
UNION ALL
SELECT {_DAILY_COLS}, timezone('UTC', updated_at) AS updated_at FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.campaign_id = s.campaign_id AND f.date = s.date)
"""

REBUILT_ROLLUP_TOTALS_SQL = f"""
SELECT 'campaign_metrics' AS table_name, count(*) AS rows, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(total_spend) AS DECIMAL(30,4)) AS spend
FROM ({DAILY_CAMPAIGN_METRICS_SQL})
UNION ALL
SELECT 'hourly_stats', count(*), CAST(sum(impressions) AS BIGINT), CAST(sum(clicks) AS BIGINT),
       CAST(sum(spend) AS DECIMAL(30,4))
FROM ({HOURLY_CAMPAIGN_STATS_SQL})
UNION ALL
SELECT 'publisher_metrics', count(*), CAST(sum(impressions) AS BIGINT), CAST(sum(clicks) AS BIGINT),
       CAST(sum(spend) AS DECIMAL(30,4))
FROM ({PUBLISHER_DAILY_METRICS_SQL})
UNION ALL
SELECT 'advertiser_summary', count(*), CAST(sum(total_impressions) AS BIGINT), CAST(sum(total_clicks) AS BIGINT),
       CAST(sum(total_spend) AS DECIMAL(30,4))
FROM ({ADVERTISER_DAILY_SUMMARY_SQL})
"""

# Clean events with a supplied arrival time in (2026-03-10, 2026-03-11]; ids
# of rows that came without one are open, so this statement leaves them NULL.
EXTRACTED_WINDOW_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT *, CAST("timestamp" AS DATE) AS event_date
FROM clean
WHERE created_at > TIMESTAMP '2026-03-10 00:00:00' AND created_at <= TIMESTAMP '2026-03-11 00:00:00'
"""
