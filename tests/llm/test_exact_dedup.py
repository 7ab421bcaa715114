"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from adpulse.llm import exact_dedup, jobs


def plain(rows):
    """{doc_id: (keep_id, group_size, sha256)} by grouping in memory."""
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    return {
        doc: (min(members)[1], len(members), hashlib.sha256(key.encode()).hexdigest())
        for key, members in groups.items() for _, doc in members
    }


def test_equals_plain_grouping_in_every_number_of_rounds(spark, documents, odd_texts):
    texts = odd_texts + [f"text {i % 37}{' ' * (i % 5)}" for i in range(600)] + ["a b", "ab", "a b", "A b"]
    rows = [(7 * i - 50, t) for i, t in enumerate(texts)]
    expected = plain(rows)
    for run_rows in (50_000, 4):
        out = exact_dedup.mark_copies(documents(rows).repartition(13), run_rows).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in out} == expected
        assert len(out) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) for r in out)


def test_repeated_rows_missing_ids_and_empty_table(spark, documents):
    rows = documents([(None, "a long  text"), (3, "a long text"), (3, "a long text"), (None, "only"), (-4, None), (9, " ")])
    out = exact_dedup.mark_copies(rows.withColumn("digest", F.lit(1)).withColumn("row.x", F.lit(2))).collect()
    by_text = defaultdict(list)
    for r in out:
        by_text[r.text_sha256].append((r.doc_id, r.keep_id, r.group_size, r.kept))
    assert sorted(map(len, by_text.values())) == [1, 2, 3]
    assert all(sum(kept for *_, kept in members) == 1 for members in by_text.values())
    assert (9, 9, 2, True) in sum(by_text.values(), []) and (None, None, 1, True) in sum(by_text.values(), [])
    assert (3, None, 3, False) in sum(by_text.values(), [])
    assert exact_dedup.mark_copies(rows.limit(0)).count() == 0


def test_job_covers_the_whole_table(spark, sf0001):
    docs = [tuple(r) for r in jobs.table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    out = jobs.exact_duplicates(spark, sf0001).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in out} == plain(docs)
