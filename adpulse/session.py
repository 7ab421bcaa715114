"""Session settings the jobs rely on, and where they may write.

Every bucket in this library is a UTC date or hour, so each job pins the
session time zone to UTC before it builds a plan. Jobs that write tables put
them under the shared folder the cluster names in ``spark.checkpoint.dir``;
nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so dates and hours are UTC buckets.

    JSON payloads may repeat a key, as JSON itself allows; the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Raises when none is configured: job state must live where every executor
    and a restarted driver can reach it.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_warehouse(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named warehouse folder under the shared root."""
    return f"{shared_root(spark)}/adpulse/{name}-{uuid.uuid4().hex[:12]}"


def now_utc() -> datetime:
    """The run time, captured once so every use of it in a plan agrees."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
