"""Language identification on held-out and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from adpulse.llm.language_id import fit_languages, identify

# Invented languages: each has its own syllables, so that most words are unseen.
SYLLABLES = {"aa": ["ka", "to", "mi", "ne"], "bb": ["schu", "ver", "ung", "ach"], "cc": ["éa", "ou", "que", "ti"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 5))) for _ in range(words))


def test_held_out_accuracy_and_odd_texts(spark, documents, odd_texts):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(300)]
    rows = [(i, text(rng, lang, rng.randint(2, 40)), lang) for i, lang in enumerate(langs)]
    rows += [(1000 + i, t, None) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    model = fit_languages(docs, F.col("doc_id") < 200)
    found = {r.doc_id: r for r in identify(docs, model, ["doc_id"]).collect()}
    assert len(found) == len(rows)
    assert sum(found[i].lang_pred == langs[i] for i in range(200, 300)) >= 98
    for i, odd in enumerate(odd_texts):
        lettered = any(c.isalpha() for c in odd or "")
        assert (found[1000 + i].lang_pred != "und") == lettered
        assert 0 <= found[1000 + i].score <= 1


def test_unseen_words_back_off(spark):
    docs = spark.createDataFrame([(1, "kato kato", "aa"), (2, "schuver", "bb")], "doc_id long, text string, lang string")
    model = fit_languages(docs, F.lit(True))
    assert "toka" not in model.words
    assert model.word_scores("katokato").argmax() == 0 and model.word_scores("verschu").argmax() == 1


def test_every_part_of_long_words_is_learnt(spark):
    docs = spark.createDataFrame([(1, "ab" * 50_000 + "c", "aa"), (2, "𐐨𐐩x", "bb")], "doc_id long, text string, lang string")
    model = fit_languages(docs, F.lit(True))
    grams = {gram for framed in (" " + "ab" * 4 + "abc ", " 𐐨𐐩x ") for n in range(1, 5) for i in range(len(framed) - n + 1)
             if (gram := framed[i : i + n]) != " "}
    assert set(model.grams) == grams


def test_nothing_to_learn_from(documents):
    docs = documents(["some text"], lang=None)
    model = fit_languages(docs, F.lit(True))
    assert (model.languages, model.words, model.grams) == ((), {}, {})
    assert identify(docs, model, ["doc_id"]).first().lang_pred == "und"
    assert identify(docs.limit(0), model, ["doc_id"]).count() == 0
