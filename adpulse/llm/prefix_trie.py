"""Trie of shared conversation prefixes, measured along an Euler tour.

A node is a sequence of turns with which some conversation starts. Every node has two arcs,
one that enters it and one that leaves it; each arc knows the next one of a walk around the
trie. The walk is ranked in two steps: tasks join the arcs that follow one another among their
own, then the joined pieces double their reach until they know how far the end is. Running
totals at the arcs' positions then give every subtree's leaves and savings, whatever its
depth or size: the total at the leaving arc less that before the entering one.

No step holds a conversation, the children of a node or its members in one task: totals run
over ranges of the sorted rows and are joined up, and rows that ask for one common row do so
in groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMBINED = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}
_GROUPS = 64
#: Conversation ids joined into one text before they are sent on.
_PIECE = 1000
#: Bits that a generated id has for the row within its partition.
_ROW_BITS = 33


def _in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """rows with `range`, the task that has them when all are sorted in a unique order."""
    return rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()


def running(placed: DataFrame, by: list[str], order: list[str], **totals: tuple) -> DataFrame:
    """Rows of _in_ranges(..., *by, *order) with running totals within `by`.

    `totals` names each new column and gives its function (F.sum or F.bit_xor) and column. A
    group may span many ranges: each adds up its own rows, and then those of the ranges before.
    """
    here = Window.partitionBy(*by, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*by, "range").agg(*[f(c).alias(n) for n, (f, c) in totals.items()]).select(
        *by, "range", *[F.coalesce(f(n).over(before), F.lit(0)).alias(f"before_{n}") for n, (f, _) in totals.items()]
    )
    local = placed.select("*", *[f(c).over(here).alias(n) for n, (f, c) in totals.items()])
    return local.join(ranges, [*by, "range"]).select(
        *placed.columns, *[_COMBINED[f](F.col(n), F.col(f"before_{n}")).alias(n) for n, (f, _) in totals.items()]
    )


def _look_up(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Left join of rows with the one row of `found` for their key, which may be the same for most rows."""
    asking = rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(_GROUPS)))
    answers = asking.select(key, "group").distinct().join(found, key)
    return asking.join(answers, [key, "group"], "left").drop("group")


def _hashed_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    """conv_id, turn, tokens and two hashes of what was said."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"), F.monotonically_increasing_id().alias("tie"), F.lit(1).alias("one"),
    ).checkpoint()


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, prefix, parent and tokens of every hashed turn; `prefix` names the turns up to it.

    A prefix's name is the xor of two 64-bit hashes of its turns, each taken with its place.
    """
    order = ["turn", "a", "b", "tie"]
    placed = running(_in_ranges(turns, "conv_id", *order), ["conv_id"], order, depth=(F.sum, "one"))
    hashed = placed.select("conv_id", "range", "depth", "tokens", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"))
    upto = running(hashed, ["conv_id"], ["depth"], x=(F.bit_xor, "a"), y=(F.bit_xor, "b"))
    name = lambda depth, x, y: F.when(depth > 0, F.concat_ws("/", depth, x, y)).otherwise("root")
    d, x, y = F.col("depth"), F.col("x"), F.col("y")
    above = name(d - 1, x.bitwiseXOR(F.col("a")), y.bitwiseXOR(F.col("b")))
    return upto.select("conv_id", "depth", "tokens", name(d, x, y).alias("prefix"), above.alias("parent")).checkpoint()


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node, with an id that follows its smallest member."""
    root = conversations.agg(
        F.lit("root").alias("prefix"), F.min("conv_id").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"), F.lit(0).cast("long").alias("tokens"), F.lit(None).cast("string").alias("parent"),
    ).where("n_convs > 0")
    others = prefixes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("tokens").alias("tokens"), F.min("parent").alias("parent"),
    )
    ordered = root.unionByName(others).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    return ordered.withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """nodes with parent_id, parent_conv_id, first_child, n_children and the next sibling."""
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    placed = _look_up(nodes, parents, "parent").withColumn("range", F.shiftright("id", _ROW_BITS)).checkpoint()
    children = placed.where("parent_id IS NOT NULL").groupBy("parent_id", "range").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    following = Window.partitionBy("parent_id").orderBy("range")
    later = children.select("parent_id", "range", F.lead("first").over(following).alias("later"))
    families = children.groupBy(F.col("parent_id").alias("id")).agg(F.min("first").alias("first_child"), F.sum("n").alias("n_children"))
    here = Window.partitionBy("parent_id", "range").orderBy("id")
    siblings = placed.withColumn("next", F.lead("id").over(here)).join(later, ["parent_id", "range"], "left")
    return siblings.withColumn("next", F.coalesce("next", "later")).drop("range", "later", "prefix", "parent").join(families, "id", "left")


def _join_arcs(arcs: pa.Table) -> pa.Table:
    """For each arc the first of the arcs here that lead to it, and its distance from that one."""
    arcs = arcs.sort_by("arc")
    arc, follows = arcs["arc"].to_numpy(), arcs["next"].fill_null(-1).to_numpy()
    at = np.minimum(np.searchsorted(arc, follows), len(arc) - 1)
    inside = arc[at] == follows
    back = np.arange(len(arc))
    back[at[inside]] = np.flatnonzero(inside)
    distance = (back != np.arange(len(arc))).astype(np.int64)
    while (back[back] != back).any():
        distance += distance[back]
        back = back[back]
    return arcs.append_column("head", pa.array(arc[back])).append_column("distance", pa.array(distance)).append_column("last", pa.array(~inside))


def _ranked(arcs: DataFrame) -> DataFrame:
    """arcs (arc, next, ...) with `position`, the arc's distance from the end of the walk, negative."""
    schema = StructType([*arcs.schema.fields]).add("head", "long").add("distance", "long").add("last", "boolean")
    pieces = arcs.groupBy(F.shiftright("arc", _ROW_BITS + 1)).applyInArrow(_join_arcs, schema).checkpoint()
    reach = pieces.where("last").select("head", F.col("next").alias("goal"), (F.col("distance") + 1).alias("length")).checkpoint()
    for _ in range(reach.count().bit_length()):
        further = reach.select(F.col("head").alias("at"), F.col("goal").alias("next_goal"), F.col("length").alias("more"))
        # A piece that has reached the end asks for a number that no piece has, its own for each.
        asking = reach.withColumn("at", F.coalesce("goal", -1 - F.col("head")))
        reach = asking.join(further, "at", "left").select(
            "head", F.col("next_goal").alias("goal"), (F.col("length") + F.coalesce("more", F.lit(0))).alias("length")
        ).checkpoint()
    return pieces.join(reach.select("head", "length"), "head").withColumn("position", F.col("distance") - F.col("length")).select(*arcs.columns, "position")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """id, n_leaves and saved_tokens of every node's subtree."""
    walk = nodes.select("id", F.explode(F.array(
        F.struct(
            (2 * F.col("id")).alias("arc"), F.coalesce(2 * F.col("first_child"), 2 * F.col("id") + 1).alias("next"),
            F.col("first_child").isNull().cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved"),
        ),
        F.struct(
            (2 * F.col("id") + 1).alias("arc"), F.coalesce(2 * F.col("next"), 2 * F.col("parent_id") + 1).alias("next"),
            F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved"),
        ),
    )).alias("a")).select("id", "a.*")
    summed = running(_in_ranges(_ranked(walk).checkpoint(), "position"), [], ["position"], leaves=(F.sum, "leaf"), savings=(F.sum, "saved"))
    enters = F.col("arc") % 2 == 0
    within = lambda total, own: F.sum(F.when(enters, F.col(own) - F.col(total)).otherwise(F.col(total)))
    return summed.groupBy("id").agg(within("leaves", "leaf").alias("n_leaves"), within("savings", "saved").alias("saved_tokens"))


def _id_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node, up to _PIECE of them."""
    for batch in batches:
        rows = zip(batch["prefix"].to_pylist(), batch["conv_id"].to_pylist(), strict=True)
        pieces = []
        for prefix, members in groupby(rows, lambda r: r[0]):
            ids = [i for _, i in members]
            pieces += [(prefix, ids[i], ",".join(map(str, ids[i : i + _PIECE]))) for i in range(0, len(ids), _PIECE)]
        for i in range(0, len(pieces), _PIECE):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pieces[i : i + _PIECE], strict=True)], ["prefix", "first", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's ids, piece by piece."""
    pieces = (row for batch in batches for row in zip(batch["prefix"].to_pylist(), batch["ids"].to_pylist(), strict=True))
    for prefix, ids in groupby(pieces, lambda p: p[0]):
        digest = hashlib.sha256(next(ids)[1].encode())
        for _, more in ids:
            digest.update(b"," + more.encode())
        yield pa.record_batch({"prefix": [prefix], "ends_sha256": [digest.hexdigest()]})


def _end_digests(ends: DataFrame) -> DataFrame:
    """prefix and ends_sha256 of the nodes at which conversations end."""
    pieces = ends.repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id").mapInArrow(_id_pieces, "prefix string, first long, ids string")
    return pieces.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(_id_digests, "prefix string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None) -> DataFrame:
    """Every sequence of turns with which conversations start, with what sharing it saves.

    `turns` has conv_id, turn, role and text; `conversations` may add conv_ids without turns;
    `tokens` is the size of a turn (default: the bytes of its text). Turns are taken in the order
    of `turn`, null first, ties in a fixed order of their content; repeated rows are turns of their
    own. Null roles and texts count as empty, and rows without a conv_id are ignored. Other
    columns are not read. Without conversations there are no nodes.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves and saved_tokens of the node with all below it, ends_sha256 (digest of the sorted,
    comma-joined ids of conversations that end here). The root has depth 0.
    """
    said = _hashed_turns(turns, F.octet_length("text") if tokens is None else tokens)
    prefixes = _prefixes(said)
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    last = prefixes.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    ends = ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("prefix", F.lit("root")).alias("prefix")).checkpoint()
    nodes = _nodes(prefixes, ends)
    related = _with_relatives(nodes).checkpoint()
    digests = nodes.select("id", "prefix").join(_end_digests(ends), "prefix").drop("prefix")
    return related.join(_subtrees(related), "id").join(digests, "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
