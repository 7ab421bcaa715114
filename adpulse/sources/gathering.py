"""Bring rows that belong into one folder together before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from adpulse.functions.ids import packed, unpacked

_IDS = ("event_id", "device_id")


def gathered(rows: DataFrame, *folder: str) -> DataFrame:
    """The same rows, gathered by the columns that name their folder; Spark splits a large one over several tasks.

    Ids make up most of an event. They move between machines as bytes, which take half the room.
    Ids that come packed are unpacked here as well.
    """
    ids = [c for c in _IDS if c in rows.columns]
    texts = [c for c in ids if rows.schema[c].dataType == StringType()]
    moved = rows.withColumns({c: packed(rows[c]) for c in texts}).hint("rebalance", *folder)
    return moved.withColumns({c: unpacked(moved[c]) for c in ids})
