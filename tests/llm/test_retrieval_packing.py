"""Packing: every token once, full windows, related texts together."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm.retrieval_packing import SEPARATOR, WINDOW, pack_documents
from adpulse.llm.subject_tree import SIZE, SubjectTree
from adpulse.llm.word_bpe import Encoder, WordBpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pieces_by(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[r[key]].append(r)
    return groups


def test_every_token_lies_in_one_piece(documents, odd_texts):
    texts = odd_texts + ["some words " * n for n in (10, 1023, 1024, 2000)]
    rows = pack_documents(documents(texts).withColumn("ids", F.lit(1)), VOCABULARY).collect()
    expected = Encoder(WordBpe(VOCABULARY)).encode(texts)
    for doc, pieces in pieces_by(rows, "doc_id").items():
        ids = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start))
        assert ids == expected[doc] + SEPARATOR.to_bytes(4, "little")
        assert {4 * p.doc_tokens for p in pieces} == {len(ids)}
    sequences = pieces_by(rows, "sequence_id").values()
    for pieces in sequences:
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= WINDOW
    assert len({r.doc_id for r in rows}) == len(texts)


@pytest.mark.parametrize("partitions", [1, 40])
def test_neighbours_share_a_subject(documents, partitions):
    rng = random.Random(1)
    subjects = [[f"{a}{b}" for b in "abcdefghij"] for a in ("ka", "lo", "mi", "nu")]
    texts = [" ".join(rng.choice(subjects[i % 4]) for _ in range(150)) for i in range(80)]
    rows = pack_documents(documents(texts).repartition(partitions), VOCABULARY).collect()
    together = [{r.doc_id % 4 for r in pieces} for pieces in pieces_by(rows, "sequence_id").values()]
    assert sum(len(s) == 1 for s in together) > len(together) / 2


def test_subjects_lie_together_and_many_copies_spread():
    rng = np.random.default_rng(1)
    subject = np.concatenate([np.repeat(np.arange(8), 100), np.full(800, 8)])
    noise = 0.02 * rng.normal(size=(len(subject), SIZE)) * (subject < 8)[:, None]
    rows = (np.eye(9, SIZE)[subject] + noise).astype(np.float32)
    order = rng.permutation(len(rows))
    subject, rows = subject[order], rows[order]
    places = SubjectTree(rows, np.full(len(rows), 100)).places(rows, rng.random(len(rows)))
    assert all(np.ptp(places[subject == s]) < 0.07 for s in range(8))
    assert np.histogram(places, 16, (0, 1))[0].max() < 150


def test_repeated_rows_and_empty_table(documents):
    docs = documents([(1, "a b"), (1, "a b"), (None, None)])
    rows = pack_documents(docs, VOCABULARY).collect()
    assert sorted(r.length for r in rows) == [1, 3, 3]
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
