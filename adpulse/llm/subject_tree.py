"""A tree that brings documents on one subject together, whatever the size of the corpus.

A document is sketched as a short vector: the rarity of each of its words, added with
a sign to one of SIZE numbers. The tree halves a sample of the sketches again and again
between two means. Its leaves, from left to right, get shares of the range from 0 to 1
as large as their text, and a document lies at a chance place in its leaf's share. So
equal parts of the range hold about equally much text, and a subject with more text
than fits one part, or one text with very many copies, spreads over several.
"""

from __future__ import annotations

import numpy as np

SIZE = 256
DEPTH = 12
#: Fewer sampled documents are not halved any more.
LEAST_DOCS = 16
STEPS = 6
#: Sampled documents that are copied at a time, and from which two means are learnt.
BLOCK = 4096
#: Words that every document is credited with, as a short one costs some work too.
PRIOR_WORDS = 50


def sketches(texts: np.ndarray, terms: np.ndarray, rarity: np.ndarray, count: int) -> np.ndarray:
    """One vector of unit length for each of `count` texts from the (text, term) of every word."""
    weights = np.where(terms // SIZE % 2, 1, -1) * rarity[terms]
    sums = np.bincount(texts * SIZE + terms % SIZE, weights=weights, minlength=count * SIZE)
    sums = sums.reshape(count, SIZE).astype(np.float32)
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _halves(rows: np.ndarray) -> tuple[np.ndarray, float]:
    """Direction and limit that part the rows by the nearer of two means."""
    centre = rows.mean(axis=0)
    away = rows - centre
    direction = away[np.argmax((away**2).sum(axis=1))]
    for _ in range(STEPS):
        direction = away.T @ (away @ direction)
        direction /= max(float(np.linalg.norm(direction)), 1e-12)
    limit = float(centre @ direction)
    for _ in range(STEPS):
        right = rows @ direction > limit
        if right.all() or not right.any():
            break
        a, b = rows[~right].mean(axis=0), rows[right].mean(axis=0)
        direction, limit = b - a, float(b @ b - a @ a) / 2
    return direction, limit


class SubjectTree:
    """Places for documents, learnt from the sketches and numbers of words of a sample."""

    def __init__(self, sample: np.ndarray, words: np.ndarray):
        self.directions = np.zeros((2**DEPTH - 1, SIZE), np.float32)
        self.limits = np.zeros(2**DEPTH - 1, np.float32)
        parts = [(0, np.arange(len(sample)))]
        while parts:
            node, rows = parts.pop()
            if node < len(self.limits) and len(rows) >= LEAST_DOCS:
                some = sample[rows[:: len(rows) // BLOCK + 1]].astype(np.float32)
                self.directions[node], self.limits[node] = _halves(some)
                blocks = np.array_split(rows, len(rows) // BLOCK + 1)
                right = np.concatenate([sample[b] @ self.directions[node] for b in blocks]) > self.limits[node]
                parts += [(2 * node + 1, rows[~right]), (2 * node + 2, rows[right])]
        leaves = np.concatenate([self._leaves(b) for b in np.array_split(sample, len(sample) // BLOCK + 1)])
        text = np.bincount(leaves, weights=words + PRIOR_WORDS, minlength=2**DEPTH)
        self.ends = np.cumsum(text) / max(1.0, text.sum())
        self.shares = np.diff(self.ends, prepend=0)

    def _leaves(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            right = np.einsum("ij,ij->i", rows, self.directions[node]) > self.limits[node]
            node = 2 * node + 1 + right
        return node - len(self.limits)

    def places(self, rows: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Place of each sketch between 0 and 1; `chance`, from 0 to 1, is that within its leaf."""
        leaf = self._leaves(rows)
        return self.ends[leaf] - self.shares[leaf] * (1 - chance)
