"""Packing documents into training sequences with related documents side by side.

Documents are cut into full windows; what is left of each is a tail. A window is
then filled from a seed, the longest unused tail, and its nearest unused neighbours
by BM25 over an inverted index, so that a sequence holds texts on one subject instead
of chance neighbours. When no neighbour fits, the next one is cut to fill the window
exactly, and its rest stays available. Only the last sequence of a shard has padding.

The index is sharded: each shard indexes and packs about SHARD_TOKENS tokens of whole
documents, so a task's memory is bounded. Before that, one shuffle brings documents on
the same subject together from all over the corpus, in the order of a subject tree. How
rare a word is, and how long documents are, is counted over the whole corpus first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.subject_tree import SIZE, SubjectTree, sketches
from adpulse.llm.text_arrays import span_hashes, text_chunks, word_spans
from adpulse.llm.word_bpe import Encoder, WordBpe

WINDOW = 2048
SEPARATOR = 1
SHARD_TOKENS = 1 << 21
#: Text of a task, about one shard; in a corpus of more than MOST_TASKS times that, tasks hold several.
TASK_BYTES = 1 << 22
MOST_TASKS = 10_000
#: Documents from which the subject tree is learnt.
SAMPLE_DOCS = 1 << 16

#: Words are counted and indexed by the low bits of their hash.
TERMS = 1 << 18
#: A seed asks for its heaviest terms, as they decide the ranking.
QUERY_TERMS = 32
K1, B = 1.2, 0.75


class Corpus(NamedTuple):
    """Weight of every term by its rarity among all documents, and the size of the corpus."""

    rarity: np.ndarray
    mean_words: float
    rows: int
    text_bytes: int


def word_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every word of a chunk."""
    starts, ends, bounds = word_spans(data, offsets)
    terms = (span_hashes(data, starts, ends, fold=True) % np.uint64(TERMS)).astype(np.int64)
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), terms


def term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of every distinct term of each text of a chunk."""
    texts, terms = word_terms(data, offsets)
    keys, counts = np.unique(texts * TERMS + terms, return_counts=True)
    return keys // TERMS, keys % TERMS, counts


def corpus_statistics(docs: DataFrame) -> Corpus:
    """Count terms, words, documents and bytes.

    Tasks return one sum for each term, so what reaches the driver is bounded by TERMS.
    """

    def count(batches):
        found = np.zeros(TERMS + 3, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                _, terms, counts = term_counts(data, offsets)
                found[:TERMS] += np.bincount(terms, minlength=TERMS)
                found[TERMS:] += int(counts.sum()), len(offsets) - 1, len(data)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(TERMS + 3, np.int64)
    found[sums.column("term").to_numpy()] = sums.column("n").to_numpy()
    words, rows, text_bytes = found[TERMS:].tolist()
    rarity = np.log(1 + (rows - found[:TERMS] + 0.5) / (found[:TERMS] + 0.5))
    return Corpus(rarity.astype(np.float32), max(1.0, words / max(1, rows)), rows, text_bytes)


def by_subject(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """doc_id and text of all rows, dealt out and sorted so that related documents are close."""
    context = docs.sparkSession.sparkContext
    rarity = context.broadcast(corpus.rarity)

    def sketch(batches):
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                texts, terms = word_terms(data, offsets)
                rows = sketches(texts, terms, rarity.value, len(offsets) - 1).astype(np.float16)
                words = np.bincount(texts, minlength=len(rows))
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(words)], ["sketch", "words"])

    some = docs.select("text").sample(min(1.0, SAMPLE_DOCS / max(1, corpus.rows)), seed=1)
    found = some.mapInArrow(sketch, "sketch binary, words long").toArrow()
    sample = np.frombuffer(b"".join(found.column("sketch").to_pylist()), np.float16).reshape(-1, SIZE)
    tree = context.broadcast(SubjectTree(sample, found.column("words").to_numpy()))

    def place(batches):
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                rows = sketches(*word_terms(data, offsets), rarity.value, len(part))
                places = tree.value.places(rows, part.column("chance").to_numpy())
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(places)], ["doc_id", "text", "place"])

    # The chance comes from the row itself, so that a task that runs again sends it to the same place.
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    tasks = min(MOST_TASKS, corpus.text_bytes // TASK_BYTES + 1)
    kind = docs.schema["doc_id"].dataType.simpleString()
    placed = docs.select("doc_id", "text", chance.alias("chance")).mapInArrow(place, f"doc_id {kind}, text string, place double")
    dealt = placed.repartitionById(tasks, F.floor(F.col("place") * tasks).cast("int"))
    return dealt.sortWithinPartitions("place").select("doc_id", "text")


class Index:
    """BM25 postings of one shard's documents."""

    def __init__(self, texts: list[pa.Array], rarity: np.ndarray, mean_words: float):
        docs, terms, counts, first = [], [], [], 0
        for column in texts:
            for start, data, offsets in text_chunks(column):
                d, t, c = term_counts(data, offsets)
                docs.append(d + first + start), terms.append(t), counts.append(c)
            first += len(column)
        doc, term, count = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (docs, terms, counts))
        length = np.bincount(doc, weights=count, minlength=first)
        weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[doc] / mean_words))
        self.size, self.of_doc = first, np.searchsorted(doc, np.arange(first + 1))
        self.terms, self.weights = term, weight
        order = np.argsort(term, kind="stable")
        self.posted, self.posted_weights = doc[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(TERMS + 1))

    def neighbours(self, doc: int, free: np.ndarray) -> np.ndarray:
        """The free documents, nearest to `doc` first; ties and strangers in input order."""
        a, b = self.of_doc[doc], self.of_doc[doc + 1]
        terms = self.terms[a:b]
        if b - a > QUERY_TERMS:
            terms = terms[np.argpartition(-self.weights[a:b], QUERY_TERMS)[:QUERY_TERMS]]
        scores = np.zeros(self.size)
        for term in terms.tolist():
            posted = slice(self.starts[term], self.starts[term + 1])
            scores[self.posted[posted]] += self.posted_weights[posted]
        candidates = np.flatnonzero(free)
        return candidates[np.argsort(-scores[candidates], kind="stable")]


def pack_shard(lengths: np.ndarray, index: Index) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of a shard's documents."""
    pieces, sequence = [], 0
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - WINDOW + 1, WINDOW):
            pieces.append((doc, start, WINDOW, sequence, 0))
            sequence += 1
    left = lengths % WINDOW
    at = lengths - left
    free = left > 0
    for seed in np.argsort(-left, kind="stable").tolist():
        if not free[seed]:
            continue
        free[seed] = False
        pieces.append((seed, int(at[seed]), int(left[seed]), sequence, 0))
        filled = int(left[seed])
        near = index.neighbours(seed, free)
        sizes = left[near]
        while filled < WINDOW and len(near):
            fits = np.flatnonzero(sizes <= WINDOW - filled)
            take = int(fits[0]) if len(fits) else 0
            doc, size = int(near[take]), min(int(sizes[take]), WINDOW - filled)
            pieces.append((doc, int(at[doc]), size, sequence, filled))
            filled += size
            at[doc] += size
            left[doc] -= size
            free[doc] = left[doc] > 0
            near, sizes = np.delete(near, take), np.delete(sizes, take)
        sequence += 1
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Sequences of at most WINDOW tokens that hold every token of every document once.

    Returns one row per piece: doc_id, start (the document's tokens before it), length,
    ids (packed little-endian 32-bit), doc_tokens, sequence_id and offset in the
    sequence. A document is its token ids and a closing SEPARATOR, so a null or empty text
    has one token. Repeated rows are packed each for itself; an empty table gives an
    empty result; columns other than doc_id and text are ignored.
    """
    context = docs.sparkSession.sparkContext
    corpus = corpus_statistics(docs)
    shared = context.broadcast((WordBpe(vocabulary), corpus.rarity, corpus.mean_words))
    end = SEPARATOR.to_bytes(4, "little")

    def pack(batches):
        bpe, rarity, mean_words = shared.value
        encoder, sequences = Encoder(bpe), TaskContext.get().partitionId() << 32
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def close(doc_ids: list[pa.Array], texts: list[pa.Array], ids: list[bytes]):
            lengths = np.array([len(i) // 4 for i in ids])
            pieces = pack_shard(lengths.copy(), Index(texts, rarity, mean_words))
            doc, start, length, sequence, offset = (np.array(x) for x in zip(*pieces, strict=True))
            cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
            yield from pa.Table.from_arrays([
                pa.concat_arrays(doc_ids).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(cut, pa.binary()),
                pa.array(lengths[doc]), pa.array(sequence + sequences), pa.array(offset),
            ], names).to_batches()
            return int(sequence.max()) + 1

        doc_ids, texts, ids, tokens = [], [], [], 0
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                encoded = [i + end for i in encoder.encode_chunk(data, offsets)]
                doc_ids.append(batch.column(0).slice(first, len(encoded)))
                texts.append(batch.column(1).slice(first, len(encoded)))
                ids += encoded
                tokens += sum(map(len, encoded)) // 4
                if tokens >= SHARD_TOKENS:
                    sequences += yield from close(doc_ids, texts, ids)
                    doc_ids, texts, ids, tokens = [], [], [], 0
        if ids:
            yield from close(doc_ids, texts, ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_subject(docs, corpus).mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
