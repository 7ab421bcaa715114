"""adpulse: connected-TV ad-event analytics on Spark.

Validates and deduplicates impression, click and bid events, rolls them up into
daily, hourly, publisher and advertiser metrics, keeps those rollups current in
batch or with Structured Streaming however late events arrive, and serves
campaign reports and a click-probability model, all as DataFrames.
"""

__version__ = "0.1.0"
