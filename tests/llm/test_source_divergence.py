"""Divergence of sources against a plain count with exact integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from adpulse.llm import jobs, source_divergence

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain(rows, top):
    """Result rows of (text, lang, source) rows."""
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang].add(source)
        docs[lang].update(set(words))
        counts[lang, source].update(words)
    out = set()
    for lang, sources in groups.items():
        kept = [w for w, n in docs[lang].items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        by_source = {s: shares(counts[lang, s]) for s in sources}
        for s, p in by_source.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), o.encode()) for o, q in by_source.items() if o != s]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode()) for w in kept if counts[lang, s][w] and p[w] > whole[w]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(found), 1)}
    return out


def test_equals_a_plain_count_over_several_blocks(spark, sf0001, monkeypatch):
    docs = jobs.table(spark, sf0001, "documents")
    rows = [(r.text, r.lang, r.source) for r in docs.collect()]
    expected = plain(rows, source_divergence.TOP_WORDS)
    assert {tuple(r) for r in jobs.divergence_of_sources(spark, sf0001).collect()} == expected
    assert {tuple(r) for r in source_divergence.source_divergence(docs.repartition(5), block_words=700).collect()} == expected


def test_odd_texts_nulls_and_ties(spark, odd_texts):
    words = ["Ab" * n for n in (1, 4, 5, 8, 9, 40, 3000)] + ["É日本", "x\x00y", "a-b_c`d{e"]
    texts = [*odd_texts, *[" ".join(words[i % 3:]) for i in range(12)], "only once"]
    rows = [(t, [None, "en", "de"][i % 3], [None, "", "a", "b"][i % 4]) for i, t in enumerate(texts)] + [(None, "xx", "a"), ("b", "xx", "c")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS word", "2 AS `n.x`")
    out = source_divergence.source_divergence(docs)
    assert {tuple(r) for r in out.collect()} == plain(rows, source_divergence.TOP_WORDS)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_radix_order_and_long_division():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 5, 1000).astype(np.uint32), rng.integers(0, 2**63, 1000).astype(np.uint64) * np.uint64(2)
    assert (source_divergence.radix_order(a, b) == np.lexsort((b, a))).all()
    counts = rng.integers(0, 10**14, 100)
    assert source_divergence.scaled_share(counts, 10**15 + 7).tolist() == [1 + 10**9 * (c + 1) // (10**15 + 7) for c in counts.tolist()]
