"""Incremental extraction of events by arrival time.

A window is (low, high] of ``created_at``: consecutive windows are disjoint
and together cover every event with a supplied arrival time, whatever its
event time, so late events are extracted with the window they arrived in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_window(events: DataFrame, low: dt.datetime, high: dt.datetime) -> DataFrame:
    """Events with low < created_at <= high ."""
    return events.where((F.col("created_at") > F.lit(low)) & (F.col("created_at") <= F.lit(high)))
