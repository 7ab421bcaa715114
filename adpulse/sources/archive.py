"""Archive of event batches as Parquet folders by year, month and day.

Rows are gathered by day before writing, and Spark splits a busy day over
several tasks.

The folders follow the UTC event date, so late events land in their own old
dates. Each batch is written under its own batch id inside the day folders
with a dynamic partition overwrite: writing a batch again replaces its own
files and leaves every other batch's files as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse import schemas
from adpulse.sources.gathering import gathered

ARCHIVE = T.StructType(
    schemas.CLEAN_EVENTS.fields
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def archive_batch(events: DataFrame, path: str, batch_id: str | Column) -> None:
    """Write events under a batch id, or each under the id that a column gives it."""
    d = F.to_date("timestamp")
    rows = events.select(
        *schemas.CLEAN_EVENT_COLUMNS,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.lit(batch_id) if isinstance(batch_id, str) else batch_id).alias("batch_id"),
    )
    (
        gathered(rows, "year", "month", "day")
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day", "batch_id")
        .parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived event with its year, month and day."""
    return spark.read.schema(ARCHIVE).parquet(path).drop("batch_id")
