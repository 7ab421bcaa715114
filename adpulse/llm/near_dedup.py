"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is summarised by PERMUTATIONS minima. Bands
of a few minima give the candidates: documents that agree in a whole band meet. Of every minimum only the low BITS bits are kept, packed into longs; the
bits in which two signatures agree, corrected for agreement by chance, estimate
the similarity, and pairs far below the threshold are dropped. The rest are
compared on their full shingle sets, so every reported link is exact. Bands are so
short that a pair right at the threshold fails to meet in any band, or is dropped by
its estimate, less than once in a million times.

Large groups don't make all their pairs. Documents with equal shingle sets are one
node from the start. In every band bucket each document is first compared with one
document only, the smallest. Buckets that this leaves in more than one component are
then compared in full, block by block inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.text_arrays import mix, shingle_sets, span_hashes, text_chunks, word_spans

SHINGLE_WORDS = 5
PERMUTATIONS = 128
#: Share of the pairs right at the threshold that may fail to meet in any band.
MISSED = 1e-6
BITS = 4
#: Standard errors that an estimate may lie below the threshold.
SLACK = 5
#: Ids that are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Documents of a bucket that are compared with as many others at a time, and the
#: shingles that they may have together. Larger blocks are copied to fewer tasks.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1_000_000

_SEEDS = np.random.default_rng(128).integers(1, 2**32 - 1, (2, PERMUTATIONS), dtype=np.uint32)
_SEEDS[1] |= 1


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """(doc ids, shingle sets) of batches with the columns doc_id and text."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            starts, ends, bounds = word_spans(data, offsets)
            sets = shingle_sets(span_hashes(data, starts, ends, fold=True), bounds, SHINGLE_WORDS)
            yield batch.column(0).slice(first, len(sets)), sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """PERMUTATIONS minima of each non-empty set, one row per set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), PERMUTATIONS), np.uint32)
    for i, (flip, factor) in enumerate(_SEEDS.T):
        out[:, i] = np.minimum.reduceat((values ^ flip) * factor, starts)
    return out


def pack(low: np.ndarray) -> np.ndarray:
    """The low BITS bits of the minima, packed into 64-bit values."""
    per_long = 64 // BITS
    low = (low & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(len(low), -1, per_long)
    return np.bitwise_or.reduce(low << (np.arange(per_long, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def rows_per_band(threshold: float) -> int:
    """Minima in a band: as many as let no more than MISSED of the pairs at `threshold` escape."""
    fitting = [n for n in range(1, PERMUTATIONS + 1) if (1 - threshold**n) ** (PERMUTATIONS // n) <= MISSED]
    return max(fitting, default=1)


def band_keys(low: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key for each band of `size` minima."""
    bands = PERMUTATIONS // size
    rows = low[:, : bands * size].astype(np.uint64).reshape(len(low), bands, size)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(low), 1))
    for i in range(size):
        keys = mix(keys + rows[:, :, i])
    return keys


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.astype(np.int64, copy=False).ravel() if values.dtype == np.int64 else values.view(np.int64).ravel())
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), flat)


def signatures(docs: DataFrame, band_size: int) -> DataFrame:
    """doc_id, n_shingles, and for non-empty sets set_id (two longs), bits and bands."""

    def sign(batches):
        for ids, sets in _sets_of(batches):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            columns = [ids, pa.array(sizes, pa.int64())]
            if len(full):
                low = minima([sets[i] for i in full])
                set_id = np.array([[mix(s).sum(), mix(s + np.uint64(1)).sum()] for s in sets if len(s)], np.uint64)
                at = np.full(len(sets), -1)
                at[full] = np.arange(len(full))
                rows = pa.array(at, mask=at < 0)
                columns += [_lists(np.ascontiguousarray(x)).take(rows) for x in (set_id, pack(low), band_keys(low, band_size))]
            else:
                columns += [pa.nulls(len(sets), pa.list_(pa.int64()))] * 3
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bits", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_id array<long>, bits array<long>, bands array<long>"
    )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two sets from their packed bits.

    A minimum whose low bits differ is found by folding the bits of its XOR into
    one; unequal minima agree by chance once in 2**BITS times.
    """
    ones = sum(1 << i for i in range(0, 64, BITS))
    ones -= (ones >> 63) << 64

    def unequal(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        folded = differ
        for i in range(1, BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(differ, i))
        return F.bit_count(folded.bitwiseAND(F.lit(ones)))

    misses = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, x: total + x)
    return F.lit(1.0) - misses / F.lit(PERMUTATIONS * (1 - 2.0**-BITS))


def _may_link(threshold: float) -> Column:
    """Pairs (a, b) whose sizes and estimate allow a similarity of `threshold`."""
    by_chance = 2.0**-BITS
    agree = threshold + (1 - threshold) * by_chance
    error = (agree * (1 - agree) / PERMUTATIONS) ** 0.5 / (1 - by_chance)
    sizes = F.least("a.n_shingles", "b.n_shingles") >= F.greatest("a.n_shingles", "b.n_shingles") * (threshold - 1e-9)
    return sizes & (estimated_similarity(F.col("a.bits"), F.col("b.bits")) >= threshold - SLACK * error)


def shingles_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """doc_id and `shingles`, the sorted hashes of the full set, for the distinct `ids`."""
    ids = ids.toDF("doc_id").distinct().checkpoint()
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def keep_sets(batches):
        for found, sets in _sets_of(batches):
            yield pa.RecordBatch.from_arrays(
                [found, pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "shingles"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
        .mapInArrow(keep_sets, f"doc_id {kind}, shingles binary").dropDuplicates(["doc_id"]).checkpoint()
    )


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of doc ids that reach `percent` on their full shingle sets."""

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (a, b))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = shingles_of(pairs.select(F.explode(F.array("a", "b"))), docs)
    return (
        pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
        .select("a", "b", "a_set", "b_set").mapInArrow(compare, f"a {kind}, b {kind}")
    )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    fresh = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    counts = np.diag([float(len(s)) for s in sets]).astype(np.float32)
    np.fill_diagonal(counts, 0)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        counts += has @ has.T
    return counts


def links_in_blocks(met: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the documents of each `band` as all links within it would.

    A band's documents are dealt into blocks, and every two blocks meet in one task,
    which compares full sets and returns at most one link for each document. So memory
    is bounded, and a large group doesn't put out its pairs.
    """
    def link(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles").combine_chunks()]
        sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, True)
        lowest, before = np.arange(len(sets)), None
        while before is None or (lowest != before).any():
            before, lowest = lowest, np.where(linked, lowest, len(sets)).min(axis=1)
        ids = group.column("doc_id").combine_chunks()
        joined = np.flatnonzero(lowest != np.arange(len(sets)))
        return pa.table({"a": ids.take(pa.array(lowest[joined])), "b": ids.take(pa.array(joined))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = shingles_of(met.select("doc_id"), docs)
    weighed = met.join(sets.select("doc_id", (F.octet_length("shingles") / 8).alias("size")), "doc_id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    sized = met.join(weighed.groupBy("band").agg(blocks.alias("blocks")), "band")
    own, other = F.pmod(F.xxhash64("doc_id", "band"), F.col("blocks")).cast("int"), F.col("other")
    dealt = (
        sized.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "doc_id")
    )
    return (
        dealt.join(sets, "doc_id")
        .groupBy("band", "i", "j").applyInArrow(link, f"a {kind}, b {kind}").distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs.

    Words are runs of non-space characters with A-Z lowered. Documents are linked
    when 100 * intersection >= percent * union of their sets of distinct 5-word
    shingles; component_id is the smallest doc_id that links reach, and the document
    of that id is the one kept. A text of one to four words has one shingle, the
    whole sequence. A null or blank text has none and is linked with nothing, so it
    is kept. Rows that repeat a doc_id count as one document. A null doc_id is linked
    with nothing and kept. An empty table gives an empty result; columns other than
    doc_id and text are ignored.
    """
    signed = signatures(docs, rows_per_band(percent / 100)).checkpoint()
    first = signed.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("doc_id").alias("first"))
    first = first.where(F.col("first").isNotNull()).checkpoint()
    nodes = signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    traits = nodes.select("doc_id", "n_shingles", "bits")

    banded = nodes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = banded.join(shared.drop("n"), "band").checkpoint()

    def likely(pairs: DataFrame) -> DataFrame:
        found = pairs.join(traits.alias("a"), F.col("x") == F.col("a.doc_id")).join(
            traits.alias("b"), F.col("y") == F.col("b.doc_id")
        )
        return found.where(_may_link(percent / 100)).select(F.col("x").alias("a"), F.col("y").alias("b")).checkpoint()

    to_hub = met.where("doc_id != hub").select(F.col("hub").alias("x"), F.col("doc_id").alias("y")).distinct()
    links = confirmed(likely(to_hub), docs, percent).checkpoint()

    groups = connected_components(links)
    placed = (
        met.join(groups.toDF("doc_id", "group"), "doc_id", "left")
        .join(groups.toDF("hub", "hub_group"), "hub", "left")
        .select("band", "doc_id", "hub", F.coalesce("group", "doc_id").alias("group"),
                F.coalesce("hub_group", "hub").alias("hub_group"))
    ).checkpoint()
    outside = placed.where(F.col("group") != F.col("hub_group")).select("band").distinct()
    mixed = placed.join(outside, "band", "left_semi").select("band", "doc_id")
    mixed = mixed.join(mixed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 2"), "band", "left_semi")
    # The groups found so far stand for their links: one for each document.
    links = groups.union(links_in_blocks(mixed.checkpoint(), docs, percent)).toDF("a", "b")

    component = connected_components(links).toDF("first", "component")
    member = signed.select("doc_id", "n_shingles", "set_id").join(first, "set_id", "left").join(component, "first", "left")
    reached = F.coalesce("component", "first", "doc_id")
    return member.select("doc_id", "n_shingles", reached.alias("component_id"),
                         F.coalesce(F.col("doc_id") == reached, F.lit(True)).alias("kept"))
