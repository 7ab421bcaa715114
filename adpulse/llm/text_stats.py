"""Counts over whole texts that quality rules and classifiers work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.llm.text_arrays import span_hashes, text_chunks, windows, word_spans

REPEAT_WORDS = 5

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_capitals", "n_digits", "n_marks",
    "n_lines", "n_dup_lines", "n_repeat_words",
)


def _table(characters: str) -> np.ndarray:
    flags = np.zeros(256, np.uint8)
    flags[list(characters.encode())] = 1
    return flags


_SYMBOLS = _table("#*$%&|<>")
_CAPITALS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _table("0123456789")
_MARKS = _table(".,;:!?'\"()-")
#: Bytes that begin a code point of a word: not white space, not a continuation byte.
_WORD_CHARS = np.ones(256, np.uint8)
_WORD_CHARS[[32, *range(9, 14), *range(0x80, 0xC0)]] = 0


def _per_text(flags: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of bytes of each text that a table marks."""
    if not len(data):
        return np.zeros(len(offsets) - 1, np.int64)
    sums = np.add.reduceat(flags[data], np.minimum(offsets[:-1], len(data) - 1), dtype=np.int64)
    return np.where(np.diff(offsets) > 0, sums, 0)


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each text inside a run of REPEAT_WORDS words that the text has twice or more."""
    runs, before = windows(words, bounds, REPEAT_WORDS)
    found = np.zeros(len(bounds) - 1, np.int64)
    for i, (a, b) in enumerate(zip(before[:-1], before[1:], strict=True)):
        ordered = np.sort(runs[a:b])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            again = np.isin(runs[a:b], twice)
            covered = np.zeros(len(again) + REPEAT_WORDS - 1, bool)
            for shift in range(REPEAT_WORDS):
                covered[shift : shift + len(again)] |= again
            found[i] = covered.sum()
    return found


def _lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many of them equal an earlier one."""
    breaks = np.flatnonzero(data == 10)
    filled = np.diff(offsets) > 0
    starts = np.sort(np.concatenate([offsets[:-1][filled], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:][filled]]))
    texts = np.searchsorted(offsets, np.minimum(starts, ends), "right") - 1
    texts = np.where(starts > ends, -1, texts)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends, texts = starts[has_word], ends[has_word], texts[has_word]
    if not len(starts):
        return np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1, np.int64)
    lines = np.rec.fromarrays([texts, span_hashes(data, starts, ends)], names="text,line")
    order = np.lexsort((lines.line, lines.text))
    text, line = lines.text[order], lines.line[order]
    again = (text[1:] == text[:-1]) & (line[1:] == line[:-1])
    count = lambda of: np.bincount(of, minlength=len(offsets) - 1)
    return count(texts), count(text[1:][again])


def counts_of(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The COUNTS of each text of a chunk, in their order."""
    starts, ends, bounds = word_spans(data, offsets)
    lines, again = _lines(data, offsets, starts)
    return [
        np.diff(bounds),
        *(_per_text(flags, data, offsets) for flags in (_WORD_CHARS, _SYMBOLS, _CAPITALS, _DIGITS, _MARKS)),
        lines, again,
        _repeated_words(span_hashes(data, starts, ends), bounds),
    ]


def with_counts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns `keep` and the COUNTS of the whole text of every row.

    A null text counts as empty: every count is 0. `keep` may not name a count.
    """

    def count(batches):
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(len(keep))):
                columns = [c.slice(first, len(offsets) - 1) for c in batch.columns[: len(keep)]]
                columns += [pa.array(c, pa.int64()) for c in counts_of(data, offsets)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, *COUNTS])

    schema = docs.select(*keep).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return docs.select(*keep, text).mapInArrow(count, schema)
