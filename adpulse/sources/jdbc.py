"""Events to and from a relational database table over JDBC.

The read is split into parallel ranges of a numeric column; Spark's JDBC
source gives each task one range and the outer ranges are open-ended, so rows
on the bounds are neither lost nor read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace the table's rows with ``rows`` (the table is truncated, not dropped)."""
    (
        rows.write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url=url, table=table, properties=properties)
    )


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str],
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column``."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )
