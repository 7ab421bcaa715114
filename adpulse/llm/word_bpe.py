"""Encoding and decoding with a word-level BPE vocabulary, at corpus scale.

The vocabulary file is that of the tokenizers library: white space separates words
and is dropped, text is normalised and lower-cased, each word is split by a pattern
and every piece merges on its own. So a text's ids are its words' ids in a row, and
each distinct word of a batch is encoded once.

Frequent pieces are looked up in a compiled lexicon; unseen ones are merged exactly:
short ones together as a matrix, long ones with a queue, so a word of a million
characters takes n log n steps. Texts stay arrays of bytes throughout.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import unicodedata
import uuid

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from adpulse.llm.text_arrays import span_hashes, text_chunks, word_spans
from adpulse.llm.word_lexicon import Lexicon, compile_lexicon

#: Frequent words of the corpus that are compiled; the rest are merged when they occur.
LEXICON_WORDS = 50_000

#: White space as Unicode defines it, which is what the vocabulary's normaliser splits at.
_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")

#: Up to this letter, every Unicode version has the same classes and lower-case forms.
LAST_LATIN = "\u024f"

MATRIX_SYMBOLS = 48

#: Marks that may close a word and are then a piece of their own.
CLOSING_MARKS = ".,;:!?"

#: Bytes that don't occur in words of ASCII and Latin-1 letters (whose second byte
#: follows 0xC3; the signs for times and divided by are no letters).
ODD = np.ones(256, bool)
ODD[[*range(65, 91), *range(97, 123), 0xC3, *range(0x80, 0xC0)]] = False
ODD[[0x97, 0xB7]] = True

#: Lower case of the bytes of such words.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[0x80:0x9F] += 32
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> list[str]:
    """The printable letter by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, the others for the letters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def pack(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids).astype("<u4").tobytes()


class WordBpe:
    """A vocabulary's tables. Small enough to travel with every task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**vocabulary, **self.special}.items()}
        # The vocabulary's own rules for splitting, without its merges.
        self.rules = json.dumps(spec | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}})
        self.pattern = next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        )
        letters, end = byte_letters(), model["end_of_word_suffix"]
        self.letter_bytes = {letter: byte for byte, letter in enumerate(letters)}
        self.symbols = np.array([vocabulary[c] for c in letters])
        self.last_symbols = np.array([vocabulary[c + end] for c in letters])
        self.width = len(vocabulary)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges])
        made = np.array([vocabulary[a + b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        order = order[np.concatenate([[True], np.diff(pairs[order]) != 0])]
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int32), made[order].astype(np.int32)
        self._rank_of = None

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table, or -1."""
        key = left.astype(np.int64) * self.width + right
        row = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[row] == key) & (left >= 0) & (right >= 0), row, -1)

    def merge_together(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids one after the other, their number) of short pieces of a text.

        Each piece is a row of a matrix, and all do their next merge together.
        """
        width, rows = int(lengths.max()), np.arange(len(lengths))
        column = np.arange(width + 1)
        filled = column < lengths[:, None]
        ids = np.where(filled, self.symbols[text[np.minimum(starts[:, None] + column, len(text) - 1)]], -1).astype(np.int32)
        ids[rows, lengths - 1] = self.last_symbols[text[starts + lengths - 1]]
        found = self._look_up(ids[:, :-1], ids[:, 1:])
        rank, made = np.where(found >= 0, self.ranks[found], NO_RANK), self.made[found]
        out, active = ids.copy(), rows
        while len(active):
            row = np.arange(len(active))
            at = rank.argmin(axis=1)
            can = rank[row, at] < NO_RANK
            if not can.all():
                out[active[~can]] = ids[~can]
                active, ids, rank, made, at = active[can], ids[can], rank[can], made[can], at[can]
                row = row[: len(active)]
            if not len(active):
                break
            merged = made[row, at]
            # What stands right of the merged pair moves one place to the left.
            moved = column[:-1] > at[:, None]
            ids[:, :-1] = np.where(moved, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ids[row, at] = merged
            for pairs, end in ((rank, NO_RANK), (made, 0)):
                pairs[:, :-1] = np.where(moved[:, :-1], pairs[:, 1:], pairs[:, :-1])
                pairs[:, -1] = end
            for place in (at - 1, at):
                ok = (place >= 0) & (place < width)
                r, p = row[ok], place[ok]
                found = self._look_up(ids[r, p], ids[r, p + 1])
                rank[r, p] = np.where(found >= 0, self.ranks[found], NO_RANK)
                made[r, p] = self.made[found]
        real = out >= 0
        return out[real], real.sum(axis=1)

    def merge_long(self, piece: bytes) -> bytes:
        """Packed ids of one piece of any length: the lowest-ranked merge comes from a queue."""
        ids = self.symbols[np.frombuffer(piece, np.uint8)].tolist()
        ids[-1] = int(self.last_symbols[piece[-1]])
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        if self._rank_of is None:
            self._rank_of = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.made.tolist(), strict=True), strict=True))
        rank_of, width, queue = self._rank_of, self.width, []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (hit := rank_of.get(ids[i] * width + ids[after[i]])):
                queue.append((hit[0], i, ids[i], ids[after[i]], hit[1]))

        for i in range(len(ids) - 1):
            offer(i)
        heapq.heapify(queue)
        while queue:
            _, i, left, right, made = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            fresh, queue = queue, []
            offer(before[i])
            offer(i)
            for item in queue:
                heapq.heappush(fresh, item)
            queue = fresh
        return pack([i for i in ids if i >= 0])

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece, by exact merging."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        ids, sizes = self.merge_spans(text, np.cumsum(lengths) - lengths, lengths)
        packed, ends = pack(ids), (4 * np.cumsum(sizes)).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def merge_spans(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids one after the other, their number) of pieces of a text, by exact merging."""
        sizes, order, found = np.zeros(len(starts), np.int64), [], []
        for low, high in ((1, 6), (7, 9), (10, 12), (13, 16), (17, 24), (25, MATRIX_SYMBOLS)):
            group = np.flatnonzero((lengths >= low) & (lengths <= high))
            for part in np.split(group, range(20_000, len(group), 20_000)):
                if len(part):
                    ids, sizes[part] = self.merge_together(text, starts[part], lengths[part])
                    order.append(part)
                    found.append(ids)
        for i in np.flatnonzero(lengths > MATRIX_SYMBOLS).tolist():
            found.append(np.frombuffer(self.merge_long(text[starts[i] : starts[i] + lengths[i]].tobytes()), "<u4"))
            sizes[i] = len(found[-1])
            order.append([i])
        if not found:
            return np.zeros(0, np.uint32), sizes
        order = np.concatenate(order)
        at = np.empty(len(sizes), np.int64)
        at[order] = np.cumsum(sizes[order]) - sizes[order]
        return spans(np.concatenate(found).astype(np.uint32), at, sizes), sizes


def spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans of an array, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class Encoder:
    """Encodes texts; remembers about `memory` distinct words between chunks.

    Words are told apart by a 64-bit hash. Those of Latin-1 letters, with a closing
    mark or without, are split and merged as arrays; the others one by one.
    """

    def __init__(self, bpe: WordBpe, lexicon: Lexicon | None = None, memory: int = 600_000):
        self.bpe, self.lexicon, self.memory = bpe, lexicon, memory
        self.rules: Tokenizer | None = None
        self.find = regex.compile(bpe.pattern).findall
        self.special = re.compile("(" + "|".join(map(re.escape, bpe.special)) + ")") if bpe.special else None
        self.marks = np.full(256, -1)
        for mark in CLOSING_MARKS.encode():
            self.marks[mark] = bpe.last_symbols[mark]
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pieces(self, word: str) -> list[bytes | int]:
        """What of a word merges on its own; special tokens are ids already."""
        if self.special and "<|" in word and self.special.search(word):
            parts = self.special.split(word)
            return [x for part in parts if part for x in ([self.bpe.special[part]] if part in self.bpe.special else self.pieces(part))]
        text = unicodedata.normalize("NFC", word)
        if max(text) <= LAST_LATIN:
            return [piece.encode() for piece in self.find(text.lower())]
        return self.pieces_by_rules(word)

    def pieces_by_rules(self, word: str) -> list[bytes]:
        """Pieces by the vocabulary's own rules, for letters on which Unicode versions differ."""
        if self.rules is None:
            self.rules = Tokenizer.from_str(self.bpe.rules)
        split = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(word))
        return [bytes(map(self.bpe.letter_bytes.__getitem__, piece)) for piece, _ in split]

    def merge_spans(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, their number) of pieces, from the lexicon or merged."""
        if not self.lexicon or not len(starts):
            return self.bpe.merge_spans(text, starts, lengths)
        number = self.lexicon.walk(text, starts, lengths)
        unseen = number < 0
        merged, merged_sizes = self.bpe.merge_spans(text, starts[unseen], lengths[unseen])
        at, sizes = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
        held, held_at, sizes[~unseen] = self.lexicon.ids_at(number[~unseen])
        sizes[unseen] = merged_sizes
        at[~unseen] = held_at
        at[unseen] = len(held) + np.cumsum(merged_sizes) - merged_sizes
        return spans(np.concatenate([held, merged]), at, sizes), sizes

    def learn_plain(self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, their number) of words of Latin-1 letters with at most one closing mark."""
        mark = np.where(lengths > 1, self.marks[text[starts + lengths - 1]], -1)
        marked = mark >= 0
        text, cores = LOWER[text], lengths - marked
        _, first, which = np.unique(span_hashes(text, starts, starts + cores), return_index=True, return_inverse=True)
        ids, sizes = self.merge_spans(text, starts[first], cores[first])
        at, core_sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        # Every word takes one id more than its letters; the place stays empty without a mark.
        whole = np.full(int(core_sizes.sum()) + len(starts), -1, np.int64)
        ends = np.cumsum(core_sizes + 1) - 1
        letters = np.ones(len(whole), bool)
        letters[ends] = False
        whole[letters] = spans(ids, at, core_sizes)
        whole[ends] = mark
        return whole[whole >= 0].astype(np.uint32), core_sizes + marked

    def learn_others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, their number) of words of any kind."""
        split = [[p for part in _SPACE.split(word) if part for p in self.pieces(part)] for word in words]
        pieces = list({p for parts in split for p in parts if isinstance(p, bytes)})
        lengths = np.array([len(p) for p in pieces], np.int64)
        ids, sizes = self.merge_spans(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths, lengths)
        packed, ends = pack(ids), (4 * np.cumsum(sizes)).tolist()
        known: dict = {p: packed[a:b] for p, a, b in zip(pieces, [0, *ends], ends, strict=False)}
        known.update({i: pack([i]) for i in self.bpe.special.values()})
        found = [b"".join(map(known.__getitem__, parts)) for parts in split]
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(f) // 4 for f in found], np.int64)

    def learn(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Remember the ids of new words: their hashes, and where one of each stands."""
        lengths = ends - starts
        text, at = spans(data, starts, lengths), np.cumsum(lengths) - lengths
        odd = ODD[text]
        last = at + lengths - 1
        odd[last[(lengths > 1) & (self.marks[text[last]] >= 0)]] = False
        plain = ~np.logical_or.reduceat(odd, at)
        ids, sizes = (self.learn_plain(text, at[plain], lengths[plain]) if plain.any() else (self.ids[:0], self.sizes[:0]))
        others = [text[a : a + n].tobytes().decode() for a, n in zip(at[~plain], lengths[~plain], strict=True)]
        more, more_sizes = self.learn_others(others) if others else (self.ids[:0], self.sizes[:0])
        new_sizes = np.concatenate([sizes, more_sizes])
        new_starts = len(self.ids) + np.cumsum(new_sizes) - new_sizes
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        place = np.searchsorted(self.words, words[order])
        by_hash = np.argsort(words[order], kind="stable")
        insert = lambda old, new: np.insert(old, place[by_hash], new[by_hash])
        self.starts, self.sizes = insert(self.starts, new_starts), insert(self.sizes, new_sizes)
        self.words = insert(self.words, words[order])
        self.ids = np.concatenate([self.ids, ids, more])

    def encode_chunk(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Packed ids of each text of a chunk."""
        starts, ends, bounds = word_spans(data, offsets)
        if len(self.words) > self.memory:
            self.forget()
        words, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        row = np.searchsorted(self.words, words)
        new = np.ones(len(words), bool)
        inside = row < len(self.words)
        new[inside] = self.words[row[inside]] != words[inside]
        if new.any():
            self.learn(words[new], data, starts[first[new]], ends[first[new]])
            row = np.searchsorted(self.words, words)
        row = row[which]
        sizes = self.sizes[row]
        packed = pack(spans(self.ids, self.starts[row], sizes))
        cuts = (4 * np.concatenate([[0], np.cumsum(sizes)])[bounds]).tolist()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; null counts as empty."""
        chunks = text_chunks(pa.array(texts, pa.string()))
        return [ids for _, data, offsets in chunks for ids in self.encode_chunk(data, offsets)]


class Decoder:
    """Turns ids back into text: the vocabulary's tokens with a space between them."""

    def __init__(self, bpe: WordBpe):
        self.tokens = np.array([bpe.tokens.get(i, "") for i in range(max(bpe.tokens) + 1)], object)

    def decode(self, ids: bytes) -> str:
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")])


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """The most frequent words of all texts, at most `most`.

    Words of equal or nearly equal frequency are taken together or not at all, so a
    small table of how many words have which frequency gives the limit, and no more
    than `most` words reach the driver.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''")
    level = F.floor(F.log2("n") * 16).alias("level")
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("word", level).persist(StorageLevel.DISK_ONLY)
    levels = counted.groupBy("level").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect()
    taken, least = 0, None
    for row in levels:
        taken += row["words"]
        if taken > most:
            break
        least = row["level"]
    found = [] if least is None else [row["word"] for row in counted.where(F.col("level") >= least).collect()]
    counted.unpersist()
    return found


def ship_lexicon(docs: DataFrame, bpe: WordBpe, count: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of docs and send the file to every executor; returns its name."""
    encoder = Encoder(bpe)
    pieces = sorted({p for word in frequent_words(docs, count) for p in encoder.pieces(word) if isinstance(p, bytes)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    compile_lexicon(dict(zip(pieces, bpe.merge(pieces), strict=True)), path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_documents(docs: DataFrame, vocabulary: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """doc_id and `ids`, the token ids of the whole text as little-endian unsigned 32-bit integers.

    `vocabulary` is the path of the vocabulary file on the driver. A null or blank text
    has no ids. One row comes back for every row, whatever repeats; columns other than
    doc_id and text are ignored.
    """
    bpe = WordBpe(vocabulary)
    name, shared = ship_lexicon(docs, bpe, lexicon_words), docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(batches):
        encoder = Encoder(shared.value, Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                ids = pa.array(encoder.encode_chunk(data, offsets), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ids)), ids], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The columns of `encoded` and `decoded`, the text of its `ids`."""
    shared = encoded.sparkSession.sparkContext.broadcast(WordBpe(vocabulary))

    def decode(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [decoder.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
