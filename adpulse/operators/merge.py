"""Keyed merge (upsert) of DataFrames.

Replaces stored rows whose key has a fresh row and keeps the rest: values are
replaced, never added to, and no stored key is deleted. The anti join shuffles
both sides by key; fresh rows usually cover few partitions, so callers read
only the stored partitions the fresh rows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_keyed(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows without a fresh row for their key, plus every fresh row."""
    kept = stored.join(fresh.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(fresh.select(*stored.columns))
