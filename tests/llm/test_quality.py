"""Text statistics, outlier rules and the rule ensemble."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from adpulse.llm import rule_ensemble
from adpulse.llm.robust_rules import judge
from adpulse.llm.text_stats import with_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> dict:
    text, words = text or "", WORD.findall(text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
    }


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_counts_equal_a_plain_count(documents, odd_texts):
    rng = random.Random(1)
    texts = odd_texts + ["a\nb\na\n\n a\n", "#x\n#x\n#x", "a b c d e a b c d e f", "a a a a a a a"]
    texts += ["\n".join(rng.choice(["x y", "z", "", "x y z a b"]) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    got = {r.doc_id: r for r in with_counts(documents(texts), ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        expected = counts(text)
        assert {name: got[i][name] for name in expected} == expected, text


def test_outliers_go_and_clean_documents_stay(documents, odd_texts):
    rng = random.Random(2)
    clean = [prose(rng, rng.randint(20, 300)) for _ in range(300)]
    junk = [" ".join(f"{w}$$$%%%&&&" for w in prose(rng, 80).split()) for _ in range(30)]
    docs = documents(clean + junk + odd_texts).withColumn("x", F.lit(0)).withColumn("part", F.lit("clash"))
    rows = {r.doc_id: r for r in judge(docs).collect()}
    assert len(rows) == len(clean + junk + odd_texts)
    assert all(rows[i].kept for i in range(300))
    assert not any(rows[i].kept or rows[i].base_failed for i in range(300, 330))
    assert rows[330].base_failed and rows[330].distance is None
    assert judge(docs.limit(0)).count() == 0


def test_small_groups_are_judged_together(spark, documents):
    rng = random.Random(3)
    few = documents([prose(rng, 50) for _ in range(5)], lang=None, source=None)
    assert all(r.kept and r.distance is None for r in judge(few).collect())


def test_rules_learn_held_out_labels(documents, odd_texts):
    rng = random.Random(4)
    texts = [prose(rng, 60) if i % 3 else prose(rng, 60).upper() for i in range(400)] + odd_texts
    docs = documents(texts).withColumn("symbols", F.lit("clash"))
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = rule_ensemble.fit_on(docs, labels, "quality", F.col("doc_id") < 300)
    assert model.weights
    rows = {r.doc_id: r.score for r in rule_ensemble.scored(docs, model, ["doc_id"]).collect()}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in rows.values())
    assert all((rows[i] >= 0.5) == (i % 3 != 0) for i in range(300, 400))


def test_labels_of_one_kind(documents):
    docs = documents(["a b", "c d"])
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    for known in (labels, labels.limit(0)):
        model = rule_ensemble.fit_on(docs, known, "quality", F.lit(True))
        assert not model.weights
        assert rule_ensemble.scored(docs, model, ["doc_id"]).where("score between 0 and 1").count() == 2
