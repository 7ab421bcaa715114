"""Report rows as JSON objects, null fields kept.

Spark's ``to_json`` drops null fields by default; reports must show them, so
``ignoreNullFields`` is turned off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_json(rows: DataFrame, key: str) -> DataFrame:
    """(key, json) with one JSON object per row holding every column."""
    obj = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.select(F.col(key), obj.alias("json"))


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line to a folder, replacing earlier output."""
    rows.select("json").write.mode("overwrite").text(path)


def read_json_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """(key, json) read back from JSON-lines text."""
    lines = spark.read.text(path).withColumnRenamed("value", "json")
    return lines.select(F.get_json_object("json", f"$.{key}").alias(key), "json")
