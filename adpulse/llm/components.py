"""Connected components of a large graph, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: columns node, component.

    `links` has two columns of one orderable type; direction and repeats don't
    matter, and rows with a null are ignored. Nodes without a link to another node
    are not returned.

    Large and small stars alternate: first every larger neighbour of a node, then
    every smaller one, is linked to the smallest node known nearby. Each step is a
    minimum by key, combined before the shuffle, and a join; the number of steps
    grows with the logarithm of the longest path. Each step's links are written to
    the checkpoint folder, so a lost executor costs one step at most.
    """
    a, b = links.columns
    links = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct().checkpoint()
    )
    seen = None
    while True:
        both = links.union(links.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low")).withColumn("low", F.least("low", "node"))
        large = (
            both.join(lowest, "node").where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("low").alias("component"))
        )
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(lowest, "node")
        links = (
            small.where(F.col("component") != F.col("low")).select(F.col("component").alias("node"), "low")
            .union(small.select("node", "low")).toDF("node", "component").distinct().checkpoint()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
