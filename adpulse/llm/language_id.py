"""Language identification: words first, shorter and shorter letter runs for unseen words.

A model has, for every language, the log frequency of its known words and of letter
n-grams. A text's score for a language is the sum over its words. A word that the
model knows counts with its own frequency. For another, each place in the word is
scored by the longest n-gram known that ends there, backing off letter by letter. An
n-gram counts with an n-th of its log frequency, as each letter lies in n of them. A
letter that no language has seen says nothing.

The model is learnt from a bounded number of documents for each language and has a
bounded number of entries, so it travels with every task; scoring reads whole texts.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import text_groups

#: Labelled documents of one language that a model learns from at most.
TRAINING_DOCS = 5_000
#: Most frequent words of a language that the model knows.
KNOWN_WORDS = 20_000
#: Most frequent n-grams of a language of each length.
KNOWN_GRAMS = 5_000
LONGEST_GRAM = 4
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")
#: Distinct words whose scores a task remembers.
MEMORY = 300_000


@dataclass(frozen=True)
class LanguageModel:
    """Rows of known words and n-grams in `scores`, which has a column for each of `languages`.

    A word's scores are its log frequencies; an n-gram's are an n-th of them.
    """

    languages: tuple[str, ...]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def entries(self, word: str) -> list[int]:
        """Row of the word itself if it is known, else of the longest known n-gram that ends
        at each place of it. N-grams are taken from the word between two spaces."""
        if word in self.words:
            return [self.words[word]]
        framed, grams, found = f" {word} ", self.grams, []
        for end in range(2, len(framed) + 1):
            for start in range(max(0, end - LONGEST_GRAM), end):
                if (row := grams.get(framed[start:end])) is not None:
                    found.append(row)
                    break
        return found

    def word_scores(self, word: str) -> np.ndarray:
        """Log-likelihood of a lower-case word of letters in each language."""
        return self.scores[self.entries(word)].sum(axis=0)


def _log_shares(counts: pa.Table, languages: tuple[str, ...]) -> tuple[list[str], np.ndarray]:
    """Entries of a table (lang, entry, n), and the logs of their shares of each language's
    total, with half a count for unseen ones."""
    coded = counts.column("entry").combine_chunks().dictionary_encode()
    found = np.full((len(coded.dictionary), len(languages)), 0.5)
    column = pc.index_in(counts.column("lang"), pa.array(languages, pa.string())).to_numpy()
    found[coded.indices.to_numpy(), column] += counts.column("n").to_numpy()
    return coded.dictionary.to_pylist(), np.log(found / found.sum(axis=0))


def _top(entries: DataFrame, key: list[str], most: int) -> pa.Table:
    """The most frequent entries of each language (and length), ties in entry order."""
    counted = entries.groupBy("lang", *key, "entry").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", *key).orderBy(F.desc("n"), "entry"))
    return counted.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "entry", "n").toArrow()


def fit_languages(docs: DataFrame, learn: Column) -> LanguageModel:
    """Learn from the text and non-null lang of the documents that `learn` selects.

    At most about TRAINING_DOCS documents of each language are read, chosen by a hash
    of their id. Without any, the model has no language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & learn)
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), {}, {}, np.zeros((0, 0)))
    parts = F.create_map(*[F.lit(x) for lang in languages for x in (lang, -(-sizes[lang] // TRAINING_DOCS))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("learn")), parts[F.col("lang")]) == 0)
    words = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("entry"))
        .groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")).persist()
    )
    framed = F.concat(F.lit(" "), F.col("entry"), F.lit(" "))
    size = F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size")
    # A look-ahead finds overlapping n-grams in one pass. Half a letter from outside the basic plane becomes "?".
    every = F.regexp_extract_all("framed", F.concat(F.lit("(?=(.{"), F.col("size"), F.lit("}))")))
    grams = words.select("lang", "n", framed.alias("framed"), size).select("lang", "n", "size", F.explode(every).alias("entry"))
    grams = grams.where((F.col("entry") != " ") & ~F.contains("entry", F.lit("?")))
    known_words, word_logs = _log_shares(_top(words, [], KNOWN_WORDS), languages)
    known_grams, gram_logs = _log_shares(_top(grams, ["size"], KNOWN_GRAMS), languages)
    words.unpersist()
    lengths = np.array([len(gram) for gram in known_grams]).reshape(-1, 1)
    return LanguageModel(
        languages, {word: row for row, word in enumerate(known_words)},
        {gram: row for row, gram in enumerate(known_grams, len(known_words))}, np.vstack([word_logs, gram_logs / lengths]),
    )


class Scorer:
    """Scores texts and remembers distinct words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((MEMORY + 1, len(model.languages) + 1))

    def learn(self, words: set[str]) -> None:
        """Remember each word's scores and, in the last column, its runs of letters."""
        if len(self.rows) + len(words) > len(self.scores):
            self.rows.clear()
            self.scores = np.zeros((max(MEMORY, len(words)) + 1, self.scores.shape[1]))
        first, entries, counts, letters = len(self.rows), [], [], []
        entries_of, known, before = self.model.entries, self.model.scores, 0
        for row, word in enumerate(words, first):
            self.rows[word] = row
            runs = _LETTERS.findall(word.lower())
            for run in runs:
                entries.extend(entries_of(run))
            counts.append(len(entries) - before)
            before = len(entries)
            letters.append(len(runs))
        new, ends = self.scores[first : len(self.rows)], np.cumsum(counts)
        sums = np.vstack([np.zeros(known.shape[1]), np.cumsum(known[np.array(entries, np.int64)], axis=0)])
        new[:, :-1] = sums[ends] - sums[ends - counts]
        new[:, -1] = letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        split = [text.split() if text else [] for text in texts]
        every = set().union(*split)
        fresh = every - self.rows.keys()
        if len(self.rows) + len(fresh) > len(self.scores):
            fresh = every
        if fresh:
            self.learn(fresh)
        langs, scores = [], []
        for words in split:
            total = self.scores[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))].sum(axis=0)
            if not total[-1] or not self.model.languages:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(total[:-1].argmax())
            langs.append(self.model.languages[best])
            scores.append(1 / math.fsum(np.exp(np.maximum(total[:-1] - total[best], -700.0))))
        return langs, scores


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """`keep` with `lang_pred` and `score` for every document, from its text alone.

    A text that is null or has no letter is `und` with score 0. The score is the
    probability of the language among those learnt; ties go to the first by name.
    Repeated rows are judged alike, an empty table gives an empty result, and columns
    other than text and `keep` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            first = 0
            for texts in text_groups(batch.column(len(keep)).to_pylist()):
                langs, scores = scorer.predict(texts)
                columns = [c.slice(first, len(texts)) for c in batch.columns[: len(keep)]]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], [*keep, "lang_pred", "score"]
                )
                first += len(texts)

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*[F.col(c) for c in keep], F.col("text").alias("_text")).mapInArrow(predict, schema)
