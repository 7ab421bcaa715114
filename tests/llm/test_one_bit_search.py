"""One-bit codes against exact search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from adpulse.llm import one_bit_search
from adpulse.llm.one_bit_search import encode, nearest, rotation, squared_distance_bounds

SCHEMA = "vec_id long, embedding array<float>"


def exact(vectors: np.ndarray, ids: np.ndarray, query: int, k: int) -> list[int]:
    away = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
    away[ids == query] = np.inf
    return ids[np.lexsort((ids, away))][: min(k, len(ids) - 1)].tolist()


def test_recall_with_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(one_bit_search, "VECTORS_PER_BLOCK", 300)
    monkeypatch.setattr(one_bit_search, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(1500, 24)) + rng.normal(size=(10, 24))[rng.integers(0, 10, 1500)] * 3).astype(np.float32)
    vectors[100:160] = vectors[100]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA).withColumn("rank", F.lit("clash"))
    found: dict = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        true = np.sqrt(((vectors[r.vec_id].astype(float) - vectors[r.query_id]) ** 2).sum())
        assert abs(r.score - true) < 1e-12
    right = [len(set(found[q]) & set(exact(vectors.astype(float), np.arange(1500), q, 10))) for q in range(0, 1500, 20)]
    assert np.mean(right) >= 9.5
    assert found[100] == list(range(101, 111)), "ties go to the smaller id"


def test_bounds_hold():
    rng = np.random.default_rng(4)
    vectors, queries = rng.normal(size=(2000, 64)), rng.normal(size=(20, 64))
    centre, turn = vectors.mean(axis=0), rotation(64)
    low, high = squared_distance_bounds(*encode(vectors, centre, turn), queries, centre, turn)
    true = ((queries[:, None] - vectors[None]) ** 2).sum(axis=2)
    assert ((low <= true) & (true <= high)).mean() > 0.999


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [1.0, None]),
            (6, [float("inf"), 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (8, [])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [(r.query_id, r["rank"], r.vec_id) for r in nearest(table, F.lit(True)).collect()]
    assert sorted(found) == [(0, 1, 1), (1, 1, 0)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest(table.where("vec_id = 2"), F.lit(True)).count() == 0
