"""The corpus pipeline over the odd and the ordinary documents."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages_keep_columns_and_only_lose_documents(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for step, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(step)))
        kept = spark.read.parquet(str(tmp_path / str(step)))
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= docs.count()
        assert kept.select("doc_id").subtract(docs.select("doc_id")).count() == 0
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_copies_that_share_four_fifths_of_their_shingles_go(spark, documents):
    words = [f"w{i}" for i in range(104)]
    copy = words[:93] + [f"new{i}" for i in range(11)]  # 89 shared shingles of 111
    other = words[:90] + [f"other{i}" for i in range(14)]  # 86 of 114 with the first
    docs = documents([" ".join(words), " ".join(copy), " ".join(other)])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
