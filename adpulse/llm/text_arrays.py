"""Words, lines and shingles of whole text columns as numpy arrays.

An Arrow string column is one run of UTF-8 bytes with offsets. These helpers
work on that run directly, so a task handles millions of words without a Python
object for each. Memory follows the chunk: a few dozen bytes for each byte of
text in it. A chunk holds whole documents and about CHUNK_BYTES of text, or one
longer document.

A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_BLOCK = 1 << 17
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), _BLOCK + 1)
_CODES = np.random.default_rng(2027).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of successive chunks of a string column.

    A null text counts as empty. Offsets are relative to the chunk's bytes.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one to one)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _prefix_sums(data: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of code * base**position over the bytes before each position in `at` (ascending)."""
    out = np.empty(len(at), np.uint64)
    before, scale = np.uint64(0), np.uint64(1)
    cuts = np.searchsorted(at, np.arange(0, len(data) + _BLOCK + 1, _BLOCK))
    sums = np.zeros(_BLOCK + 1, np.uint64)
    for i, start in enumerate(range(0, len(data) + 1, _BLOCK)):
        block = data[start : start + _BLOCK]
        np.cumsum(codes[block] * _UP[: len(block)], out=sums[1 : len(block) + 1])
        lo, hi = cuts[i], cuts[i + 1]
        out[lo:hi] = before + scale * sums[at[lo:hi] - start]
        before = before + scale * sums[len(block)]
        scale = scale * _UP[_BLOCK]
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of each span of bytes; spans ascend and don't overlap.

    With `fold`, A-Z counts as a-z.
    """
    codes = _FOLDED if fold else _CODES
    with np.errstate(over="ignore"):
        sums = _prefix_sums(data, codes, ends) - _prefix_sums(data, codes, starts)
        far = _powers(int(_DOWN[_BLOCK]), len(data) // _BLOCK + 1)
        return mix(sums * _DOWN[starts % _BLOCK] * far[starts // _BLOCK])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of words before it."""
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words within a text, and the number of runs before each text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    before = np.concatenate([[0], np.cumsum(counts)])
    if len(words) < size:
        return np.zeros(0, np.uint64), before
    with np.errstate(over="ignore"):
        runs = words[: len(words) - size + 1].copy()
        for i in range(1, size):
            runs *= np.uint64(0xD6E8FEB86659FD93)
            runs += words[i : len(words) - size + 1 + i]
        runs = mix(runs)
    text = np.repeat(np.arange(len(counts)), counts)
    return runs[np.arange(before[-1]) - before[text] + bounds[text]], before


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer than `size` words, but at least one, has its whole word
    sequence as its only shingle.
    """
    runs, before = windows(words, bounds, size)
    sets = [np.unique(runs[a:b]) for a, b in zip(before[:-1], before[1:], strict=True)]
    counts = np.diff(bounds)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole, _ = windows(words[bounds[i] : bounds[i + 1]], np.array([0, counts[i]]), int(counts[i]))
        sets[i] = mix(whole + np.uint64(counts[i]))
    return sets


def text_groups(texts: list[str | None], chars: int = 2_000_000) -> Iterator[list[str | None]]:
    """Successive groups of texts of about `chars` characters, or one longer text."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group
