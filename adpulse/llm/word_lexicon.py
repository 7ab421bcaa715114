"""A compact lexicon: words and their token ids in a minimal acyclic automaton.

Words that share endings share states, so the automaton is far smaller than a list.
Every edge carries the number of words that sort before those behind it; the sum
along a word's path is its number, which finds its ids. That makes the automaton a
transducer from words to id sequences.

The automaton is a few flat arrays in one file. Tasks map the file into memory, so
the processes of a machine share it.
"""

from __future__ import annotations

import numpy as np


def compile_lexicon(entries: dict[bytes, bytes], path: str) -> None:
    """Write the automaton of `entries` (word to packed 32-bit ids) to a file.

    Words are added in order. Once no later word can change a state, it is replaced by
    an equal one if there is any (same ending words, same edges).
    """
    words = sorted(word for word in entries if word)
    known: dict[tuple, int] = {}
    edges: list[tuple[int, int, int]] = []  # (state * 256 + byte, target, words before)
    behind: list[int] = []  # words that end at or after a state
    final: list[bool] = []
    open_states: list[list] = [[False, []]]  # along the last word: [is a word's end, [(byte, state)]]

    def close(depth: int) -> None:
        while len(open_states) > depth:
            ends, out = open_states.pop()
            key = (ends, tuple(out))
            if key not in known:
                known[key] = state = len(behind)
                count = int(ends)
                for byte, target in out:
                    edges.append((state * 256 + byte, target, count))
                    count += behind[target]
                behind.append(count)
                final.append(ends)
            if open_states:
                last = open_states[-1][1]
                last[-1] = (last[-1][0], known[key])

    before = b""
    for word in words:
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        close(shared + 1)
        for byte in word[shared:]:
            open_states[-1][1].append((byte, -1))
            open_states.append([False, []])
        open_states[-1][0] = True
        before = word
    close(0)

    edges.sort()
    ids = [entries[word] for word in words]
    table = np.array(edges, np.int64).reshape(-1, 3)
    bounds = np.cumsum([0, *map(len, ids)], dtype=np.int64)
    head = np.array([len(table), len(final), len(words), len(behind) - 1], np.int64)
    with open(path, "wb") as out:
        for part in (head, table[:, 0], table[:, 1], table[:, 2], np.array(final, np.int64), bounds):
            out.write(np.ascontiguousarray(part).tobytes())
        out.write(b"".join(ids))


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.uint8, "r"))
        n_edges, n_states, n_words, self.root = data[:32].view(np.int64).tolist()
        at = 8 * np.cumsum([4, n_edges, n_edges, n_edges, n_states, n_words + 1])
        self.keys, self.targets, self.skips, self.final, self.bounds = (
            data[a:b].view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)
        )
        self.ids = data[at[-1] :]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Number of each word in the lexicon, -1 if it isn't there."""
        lengths = np.array([len(w) for w in words], np.int64)
        return self.walk(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)

    def walk(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Numbers of the words at `starts`: all walk the automaton together, one byte a step."""
        number = np.zeros(len(starts), np.int64)
        if not len(self.keys):
            return number - 1
        state = np.full(len(starts), self.root, np.int64)
        alive, step = np.flatnonzero(lengths > 0), 0
        number[lengths == 0] = -1
        while len(alive):
            key = state[alive] * 256 + text[starts[alive] + step].astype(np.int64)
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[edge] == key
            number[alive[~found]] = -1
            alive, edge = alive[found], edge[found]
            number[alive] += self.skips[edge]
            state[alive] = self.targets[edge]
            step += 1
            done = lengths[alive] == step
            ended = alive[done]
            number[ended[self.final[state[ended]] == 0]] = -1
            alive = alive[~done]
        return number

    def ids_of(self, number: int) -> bytes:
        """Packed ids of the word with this number."""
        return self.ids[self.bounds[number] : self.bounds[number + 1]].tobytes()

    def ids_at(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(all ids of the lexicon, start, number of ids) of the words with these numbers."""
        return self.ids.view("<u4"), self.bounds[numbers] // 4, (self.bounds[numbers + 1] - self.bounds[numbers]) // 4
