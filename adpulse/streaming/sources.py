"""Streaming readers of landing folders.

A landing folder receives files over time; its path may hold wildcards, and
``table_files`` gives one that finds a table whether it is one file or a folder of
part files. ``max_files_per_trigger`` bounds how much one micro-batch takes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from adpulse import schemas
from adpulse.sources.tables import table_path


def table_files(root: str, name: str) -> str:
    """Path from which a stream reads a table of a data folder."""
    return f"{table_path(root, name)}*"


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps as long as its checkpoint.

    Batch numbers start at 0 for every checkpoint, so load ids carry this id: two
    streams into one store never replace each other's loads, and a replayed batch
    replaces its own.
    """
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def topic_record_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Topic records (partition, offset, key, payload, broker time) as a stream."""
    return _reader(spark, schemas.TOPIC_RECORDS, max_files_per_trigger).parquet(folder)


def landing_event_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing events as a stream, each row tagged with its file and row number."""
    from pyspark.sql import functions as F

    stream = _reader(spark, schemas.LANDING_EVENTS, max_files_per_trigger).parquet(folder)
    return stream.withColumn(
        "source_position",
        F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")),
    )
