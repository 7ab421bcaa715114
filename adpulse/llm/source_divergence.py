"""How far the vocabularies of a language's sources lie apart, and by which words.

Words are counted in tasks by length: up to 8 bytes are one unsigned integer, up to 16 are
two, and these are sorted by radix, 16 bits at a time, and counted as runs. Longer words go
to buckets whose widths double, and are sorted there as bytes. Every number is an exact
integer.

The words that a language keeps are then dealt into blocks. Each block meets the totals of
the language's sources, and returns its share of every comparison and its own best words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import text_chunks, word_spans

#: Documents of a language that must have a word for it to count.
LEAST_DOCUMENTS = 3
#: Words reported for each source.
TOP_WORDS = 200
#: Kept words that one block holds, about.
BLOCK_WORDS = 100_000
#: Cells of a table of words and sources that are worked on at once.
_CELLS = 1 << 20

#: A-Z become a-z; all but letters and bytes of non-ASCII characters become a space.
_WORD_BYTES = np.full(256, 32, np.uint8)
_WORD_BYTES[97:123] = _WORD_BYTES[65:91] = np.arange(97, 123)
_WORD_BYTES[128:] = np.arange(128, 256)


def radix_order(*columns: np.ndarray) -> np.ndarray:
    """Stable order of rows by unsigned columns, the first of which counts most."""
    order = np.arange(len(columns[0]))
    for column in reversed(columns):
        for shift in range(0, 8 * column.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to 8 bytes of each word as an integer that sorts like the bytes; data ends with 8 spare ones."""
    at_every_byte = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    unused = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    kept = np.where(lengths > 0, ~np.uint64(0) << np.minimum(unused, np.uint64(63)), np.uint64(0))
    return at_every_byte[np.minimum(starts, len(data) - 8)].astype(np.uint64) & kept


def _count_runs(order: np.ndarray, text: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row of each run of equal rows in that order, with the run's length and number of texts."""
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([(c := column[order])[1:] != c[:-1] for column in columns])
    first = np.flatnonzero(new)
    texts = text[order]
    new[1:] |= texts[1:] != texts[:-1]
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(new.astype(np.int64), first)


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[place]))


def _word_counts(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(group, word, occurrences, texts) of the words of some texts, a length class at a time."""
    data = _WORD_BYTES[data]
    starts, ends, before = word_spans(data, offsets)
    text = np.repeat(np.arange(len(group)), np.diff(before))
    lengths, groups, data = ends - starts, group[text], np.append(data, np.zeros(8, np.uint8))
    lower, most = 0, int(lengths.max(initial=0))
    for upper in [8] + [2**k for k in range(4, max(most - 1, 1).bit_length() + 1)]:
        chosen = np.flatnonzero((lengths > lower) & (lengths <= upper))
        s, n, g, t = starts[chosen], lengths[chosen], groups[chosen], text[chosen]
        lower = upper
        if not len(chosen):
            continue
        if upper <= 16:
            words = [_packed(data, s + i, n - i) for i in range(0, upper, 8)]
            order = radix_order(g, *words)
        else:
            words = [np.array([data[a : a + b].tobytes() for a, b in zip(s, n, strict=True)])]
            order = np.argsort(words[0], kind="stable")
            order = order[radix_order(g[order])]
        one, count, texts = _count_runs(order, t, g, *words)
        yield g[one], _strings(data, s[one], n[one]), count, texts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        pairs = lang.indices.to_numpy().astype(np.int64) * (len(source.dictionary) + 1) + source.indices.to_numpy()
        _, row, group = np.unique(pairs, return_index=True, return_inverse=True)
        group = group.astype(np.uint32)
        for first, data, offsets in text_chunks(batch["text"]):
            for g, word, count, texts in _word_counts(data, offsets, group[first : first + len(offsets) - 1]):
                at = pa.array(row[g])
                yield pa.record_batch({
                    "lang": batch["lang"].take(at), "source": batch["source"].take(at), "word": word,
                    "n": pa.array(count), "texts": pa.array(texts),
                })


def kept_words(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, word and `counts` (source, n) of the words that enough documents of a language have."""
    counted = docs.mapInArrow(_count_batches, "lang string, source string, word string, n long, texts long")
    return (
        counted.repartition("lang", "word").groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
        .groupBy("lang", "word").agg(F.sum("texts").alias("texts"), F.collect_list(F.struct("source", "n")).alias("counts"))
        .where(F.col("texts") >= least_documents).select("lang", "word", "counts")
    )


def scaled_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), by long division so that nothing overflows."""
    whole, rest = np.zeros_like(count), count + 1
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // total, rest % total
    return whole + 1


def _compare(key, words: pa.Table, sources: pa.Table) -> pa.Table:
    """A block's share of the comparisons of every two sources, and the best words that it has for each source."""
    lang, names = sources["lang"][0].as_py() if len(sources) else None, sources["source"].combine_chunks()
    total = sources["total"].to_numpy()
    n_kept = sources["n_kept"].to_numpy()[:1].sum()
    apart = np.zeros((len(names), len(names)), np.int64)
    best: list[list[tuple[int, str]]] = [[] for _ in range(len(names))]
    step = max(_CELLS // max(len(names), 1), 1)
    for at in range(0, len(words), step):
        part = words.slice(at, step)
        lists = part["counts"].combine_chunks()
        row, cells = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
        count = np.zeros((len(part), len(names)), np.int64)
        count[row, pc.index_in(cells.field("source"), names).to_numpy()] = cells.field("n").to_numpy()
        share = scaled_share(count, total + n_kept)
        for i in range(len(names)):
            apart[:, i] += ((share - share[:, i : i + 1]) ** 2 // share[:, i : i + 1]).sum(axis=0)
        whole = scaled_share(count.sum(axis=1), total.sum() + n_kept)[:, None]
        gain = np.where((count > 0) & (share > whole), (share - whole) ** 2 // whole, -1)
        for i in range(len(names)):
            column = gain[:, i]
            least = max(np.partition(column, -TOP_WORDS)[-TOP_WORDS], 0) if len(column) > TOP_WORDS else 0
            found = np.flatnonzero(column >= least)
            found = zip(column[found].tolist(), part["word"].take(pa.array(found)).to_pylist(), strict=True)
            best[i] = sorted([*best[i], *found], key=lambda f: (-f[0], f[1].encode()))[:TOP_WORDS]
    rows = [(names[i], "pair", names[j], apart[i, j]) for i in range(len(names)) for j in range(len(names)) if i != j]
    rows += [(names[i], "term", word, value) for i, found in enumerate(best) for value, word in found]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.table({
        "lang": pa.array([lang] * len(rows), pa.string()), "source": pa.array(map(str, columns[0]), pa.string()),
        "part": pa.array(columns[1], pa.string()), "item": pa.array(map(str, columns[2]), pa.string()),
        "value": pa.array(map(int, columns[3]), pa.int64()),
    })


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Distance of every two sources of a language, and the words that set a source apart.

    A word is a run of letters or non-ASCII characters, with A-Z lower-cased. Each language
    keeps the words of at least `least_documents` of its documents; repeated rows count as
    documents of their own. A kept word's share in a source or language is p = 1 + floor(10**9 *
    (count + 1) / (all counts + number of kept words)), and two shares p and q are
    floor((p - q)**2 / q) apart.

    Columns: lang, source, part, item, value, rank. Part `pair` has the sum over all kept words
    for each other source (0 if the language keeps none), part `term` the TOP_WORDS words of
    the source that are most above the language. Ranks start at 1, largest value first, ties
    by item. Null columns count as ''. A source without words is compared like any other; an
    empty table gives no rows. Only lang, source and text of `docs` are read.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    words = kept_words(docs, least_documents).checkpoint()
    blocks = math.ceil(words.count() / block_words) or 1
    totals = words.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source")).agg(F.sum("c.n").alias("total"))
    sources = (
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
        .join(words.groupBy("lang").agg(F.count(F.lit(1)).alias("n_kept")), "lang", "left").na.fill(0)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    dealt = words.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
    parts = dealt.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        _compare, "lang string, source string, part string, item string, value long"
    )
    values = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_WORDS))
