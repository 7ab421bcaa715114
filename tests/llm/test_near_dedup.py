"""Near-duplicates against a comparison of every two documents."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from adpulse.llm import near_dedup
from adpulse.llm.components import connected_components


def brute_force(texts: dict) -> dict:
    """doc_id -> (set size, smallest linked id), comparing all pairs."""
    def shingles(text):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_equal_brute_force(documents, odd_texts):
    rng = random.Random(5)
    texts = list(odd_texts)
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 60, 300]))]
        texts += [edited(base, rng.choice([0, 0, 1, 2, 4, 8]), rng) for _ in range(rng.choice([1, 2, 12]))]
    texts += ["One two THREE four five six", "one two three four five six", "one two three four"]
    docs = documents(texts).withColumn("kept", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == brute_force(dict(enumerate(texts)))


def test_large_group_of_borderline_copies(documents):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    texts = [edited(base, rng.choice([1, 2, 3]), rng) for _ in range(300)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(documents(texts)).collect()}
    assert got == brute_force(dict(enumerate(texts)))


def test_bands_miss_hardly_any_pair_at_the_threshold():
    for percent in (80, 85):
        size = near_dedup.rows_per_band(percent / 100)
        assert (1 - (percent / 100) ** size) ** (near_dedup.PERMUTATIONS // size) <= 1e-6


def test_estimate_is_close_to_the_true_similarity(spark):
    rng = np.random.default_rng(1)
    common, a, b = (np.unique(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in (800, 100, 100))
    low = near_dedup.minima([np.concatenate([common, a]), np.concatenate([common, b])])
    packed = [[int(x) for x in row.view(np.int64)] for row in near_dedup.pack(low)]
    row = spark.createDataFrame([tuple(packed)], "a array<long>, b array<long>")
    found = row.select(near_dedup.estimated_similarity(F.col("a"), F.col("b"))).first()[0]
    assert abs(found - 0.8) < 0.15


def test_repeated_rows_null_ids_and_empty_table(documents):
    docs = documents([(3, "a b c"), (3, "a b c"), (None, "a b c"), (4, "x y")])
    rows = near_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows if r.doc_id) == [(3, 3, True), (3, 3, True), (4, 4, True)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}
