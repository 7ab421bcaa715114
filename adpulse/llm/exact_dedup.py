"""Exact duplicates, found by merging sorted runs of text digests up a tree.

Texts count as equal when they are the same after all white space is deleted. Every
partition of the corpus starts as a run: its distinct digests in order, each with the
best document that has it and the number of its copies. Runs then pass through
binomial rounds. In round k a holder keeps the digests whose k-th bit is its own and
sends the others to the partner whose number differs in that bit; both merge what they
hold. After the last round every digest is with one holder. One shuffle does
LEVELS such rounds at once, so a holder merges up to 2**LEVELS runs.

A merge compares whole digests and keeps the smallest entry of each, so a text with
millions of copies is one entry for each run from the start. The answers go back to the
runs, again one for each run and digest, and from there to the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct texts that one holder has after the last round, about.
RUN_ROWS = 50_000
#: Rounds that one shuffle does at once.
LEVELS = 2
_SPACE = " \t\n\x0b\x0c\r"
_DIGEST = 32
#: An entry as bytes in the order of preference: digest, fewest-first complement of the
#: characters, whether doc_id is missing, doc_id, row.
_ENTRY = np.dtype([("digest", f"V{_DIGEST}"), ("short", ">u4"), ("missing", "u1"), ("doc_id", ">u8"), ("row", ">u8")])
_SIGN = np.uint64(1 << 63)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    """Entries one after the other; joined as plain bytes, since numpy would turn the numbers' byte order."""
    return np.concatenate([part.view(f"V{_ENTRY.itemsize}") for part in parts]).view(_ENTRY)


def _digests(docs: DataFrame) -> DataFrame:
    """row (unique), run (its partition), doc_id, chars and digest of every document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.char_length(text).alias("chars"), F.unhex(F.sha2(F.translate(text, _SPACE, ""), 256)).alias("digest"),
    ).withColumn("run", F.shiftright("row", 33)).checkpoint()


def _first_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.zeros(len(batch), _ENTRY)
    entries["digest"] = np.frombuffer(b"".join(batch["digest"].to_pylist()), f"V{_DIGEST}")
    entries["short"] = np.uint32(2**32 - 1) - batch["chars"].to_numpy().astype(np.uint32)
    entries["missing"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ _SIGN
    entries["row"] = batch["row"].to_numpy()
    return entries


def _merged(entries: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest entry of each digest, in order, with the sum of its copies.

    The stable sort finds the runs that lie one after the other and merges them.
    """
    order = np.argsort(entries.view(f"S{_ENTRY.itemsize}"), kind="stable")
    entries, copies = entries[order], copies[order]
    words = np.ascontiguousarray(entries["digest"]).view(np.uint64).reshape(-1, _DIGEST // 8)
    first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]).any(axis=1)]))
    return entries[first], np.add.reduceat(copies, first)


def _runs(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(holder, entries, copies) of what a task received, merged; in parts of about `most` entries if given."""
    entries, copies, holder = [], [], 0
    for batch in batches:
        if not len(batch):
            continue
        holder = batch["holder"][0].as_py()
        if "entry" in batch.schema.names:
            entries.append(np.frombuffer(b"".join(batch["entry"].to_pylist()), _ENTRY))
            copies.append(batch["copies"].to_numpy())
        else:
            entries.append(_first_entries(batch))
            copies.append(np.ones(len(batch), np.int64))
        if most and sum(map(len, entries)) >= most:
            yield holder, *_merged(_joined(entries), np.concatenate(copies))
            entries, copies = [], []
    if entries:
        yield holder, *_merged(_joined(entries), np.concatenate(copies))


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of equal size as a binary column."""
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.itemsize).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(rows.tobytes())])


def _pass_on(shift: int, levels: int):
    """Merge the runs of a holder, and name the holder that each entry goes to next."""
    mask = ((1 << levels) - 1) << shift

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for holder, entries, copies in _runs(batches, 8 * RUN_ROWS):
            bits = np.ascontiguousarray(entries["digest"]).view(">u4")[:: _DIGEST // 4].astype(np.int64)
            yield pa.record_batch({
                "holder": pa.array((holder & ~mask) | (bits & mask), pa.int32()),
                "entry": _binary(entries), "copies": pa.array(copies),
            })

    return merge


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of a last holder that several documents have, each with the document that stays."""
    for _, entries, copies in _runs(batches):
        entries, copies = entries[copies > 1], copies[copies > 1]
        ids = (entries["doc_id"].astype(np.uint64) ^ _SIGN).view(np.int64)
        yield pa.record_batch({
            "digest": _binary(np.ascontiguousarray(entries["digest"])),
            "keep_row": pa.array(entries["row"].astype(np.int64)),
            "keep_id": pa.array(ids, mask=entries["missing"] == 1),
            "group_size": pa.array(copies),
        })


def _kept(rows: DataFrame, run_rows: int) -> DataFrame:
    """digest, keep_row, keep_id and group_size of every text that several documents have."""
    rounds = max(2 * LEVELS, math.ceil(math.log2(max(rows.count() / run_rows, 1))))
    runs = rows.withColumn("holder", F.col("run").bitwiseAND((1 << rounds) - 1).cast("int"))
    for shift in range(0, rounds, LEVELS):
        merge = _pass_on(shift, min(LEVELS, rounds - shift))
        runs = runs.mapInArrow(merge, "holder int, entry binary, copies long").repartitionById(1 << rounds, F.col("holder"))
    return runs.mapInArrow(_settle, "digest binary, keep_row long, keep_id long, group_size long")


def mark_copies(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """For every document the one that stays of its copies: doc_id, keep_id, group_size, kept, text_sha256.

    The document with the most characters stays, then the one with the smallest doc_id; a
    missing doc_id comes last. Exactly one row of a group is kept, also where rows are
    repeated. A null text counts as empty, and all texts without a visible character are
    equal. An empty table gives no rows. Only doc_id and text of `docs` are read.
    text_sha256 is the digest of the text without white space.
    """
    rows = _digests(docs.select("doc_id", "text"))
    asked = rows.select("run", "digest").distinct()
    answers = asked.join(_kept(rows, run_rows), "digest")
    return rows.join(answers, ["run", "digest"], "left").select(
        "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_row", "row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
