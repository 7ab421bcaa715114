"""Stable placement of documents in training shards by a weighted hash tree.

The tree has regions, racks and shards; every leaf has a weight and an inner
node weighs what its leaves weigh together. A document descends the tree: at
each level every child draws an exponential waiting time from a hash of the
document's key and the child's name, divided by the child's weight, and the
shortest wait wins. A child is therefore chosen in proportion to its weight,
and a change of weights moves documents only into or out of the subtrees whose
weights changed. A new region takes documents only into itself.

All of it is column expressions; placement needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A leaf is (shard number, weight); an inner node maps child names to nodes.
Tree = Mapping[str, "Tree | tuple[int, float]"]

ROWS_PER_RUN = 8192


def balanced_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> dict:
    """Equal-weight shards 0..shards-1, dealt to racks and racks to regions in order."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        region = tree.setdefault(f"region{rack // racks_per_region}", {})
        region.setdefault(f"rack{rack}", {})[f"shard{shard}"] = (shard, 1.0)
    return tree


def grown_tree(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """The tree with one more shard, in a region of its own: no existing node
    changes its weight, so documents move only into the new shard."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {f"shard{shard}": (shard, weight)}}}


def weight_of(node) -> float:
    """A leaf's own weight, or the sum over the leaves below."""
    return node[1] if isinstance(node, tuple) else sum(weight_of(child) for child in node.values())


def _wait(key: Column, path: str, weight: float) -> Column:
    """Exponential draw with rate `weight` from the hash of key and node path."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11).cast("double")
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(weight)


def shard_column(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard that `key` descends to. Nodes of weight zero take nothing.

    A null key descends like any other value: nulls share one shard.
    """
    children = [(name, node) for name, node in tree.items() if weight_of(node) > 0]
    if not children:
        raise ValueError("a hash tree needs at least one shard with a positive weight")
    below = [
        F.lit(node[0]) if isinstance(node, tuple) else shard_column(key, node, f"{path}/{name}")
        for name, node in children
    ]
    if len(children) == 1:
        return below[0]
    draws = F.array(*[
        F.struct(_wait(key, f"{path}/{name}", weight_of(node)).alias("wait"), F.lit(i).alias("child"))
        for i, (name, node) in enumerate(children)
    ])
    return F.element_at(F.array(*below), F.array_min(draws)["child"] + 1) if all(
        isinstance(node, tuple) for _, node in children
    ) else _branch(F.array_min(draws)["child"], below)


def _branch(child: Column, below: list[Column]) -> Column:
    """The subtree of the chosen child; the others are not evaluated."""
    chosen = F.when(child == 0, below[0])
    for i, column in enumerate(below[1:], start=1):
        chosen = chosen.when(child == i, column)
    return chosen


def number_within(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """Add `slot`: 0, 1, 2, ... within each value of `group`, without gaps.

    A group is numbered in runs of about ROWS_PER_RUN rows (chosen by a hash of
    `key`), each in a task of its own, and a run starts where the counts of the
    runs before it end. `rows` is the number of rows of df; equal keys share a run.
    """
    runs = max(1, rows // (16 * ROWS_PER_RUN))
    df = df.withColumn("_run", F.pmod(F.xxhash64(key, F.lit("run")), F.lit(runs)))
    starts = (
        df.groupBy(group, "_run").agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_start", F.sum("_rows").over(Window.partitionBy(group).orderBy("_run")) - F.col("_rows"))
        .drop("_rows")
    )
    others = [c for c in df.columns if c not in (group, "_run", key)]
    place = F.row_number().over(Window.partitionBy(group, "_run").orderBy(key, *others))
    return (
        df.withColumn("_place", place).join(starts, [group, "_run"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_run", "_start", "_place")
    )


def shard_documents(docs: DataFrame, tree: Tree, new_shard: int) -> DataFrame:
    """One row per document: where it lies, and where it would with one more shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has none),
    text_crc32, shard, grown_shard and slot, the document's place in its shard.
    Only doc_id decides the shard, so equal texts under different ids part and
    a text may change without moving. Rows that repeat a doc_id share a shard and
    get slots of their own. An empty table gives an empty result; columns other
    than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_column(F.col("doc_id"), tree).alias("shard"),
        shard_column(F.col("doc_id"), grown_tree(tree, new_shard)).alias("grown_shard"),
    )
    return number_within(placed, "shard", "doc_id", docs.count())
