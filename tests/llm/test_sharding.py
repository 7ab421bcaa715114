"""Placement by the weighted hash tree."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from adpulse.llm.sharding import balanced_tree, grown_tree, shard_column, shard_documents


def test_sizes_checksums_and_gapless_slots(documents, odd_texts):
    docs = documents(odd_texts).withColumn("shard", F.lit("clash"))
    rows = shard_documents(docs, balanced_tree(4), new_shard=4).collect()
    texts = {i: t or "" for i, t in enumerate(odd_texts)}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 4)
    for shard, count in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))


def test_weights_decide_shares_and_confine_moves(spark):
    keys = spark.range(20_000)
    tree = {"a": {"r": {"0": (0, 1.0), "1": (1, 3.0)}}, "b": {"r": {"2": (2, 4.0)}}}
    heavier = {"a": tree["a"], "b": {"r": {"2": (2, 8.0)}}}
    rows = keys.select(
        shard_column(F.col("id"), tree).alias("now"), shard_column(F.col("id"), heavier).alias("then"),
        shard_column(F.col("id"), grown_tree(tree, 3, 2.0)).alias("grown"),
    ).collect()
    shares = Counter(r.now for r in rows)
    assert abs(shares[0] / 20_000 - 1 / 8) < 0.02 and abs(shares[2] / 20_000 - 1 / 2) < 0.02
    assert all(r.then in (r.now, 2) for r in rows)
    assert all(r.grown in (r.now, 3) for r in rows)
    assert abs(sum(r.grown == 3 for r in rows) / 20_000 - 0.2) < 0.02


def test_repeated_rows_and_empty_table(documents):
    twice = documents([(7, "same"), (7, "same"), (None, None)])
    rows = shard_documents(twice, balanced_tree(2), 2).collect()
    assert len(rows) == 3
    assert len({(r.shard, r.slot) for r in rows}) == 3
    assert shard_documents(twice.limit(0), balanced_tree(2), 2).count() == 0
