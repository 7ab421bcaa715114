"""From raw documents to training sequences, one stage after the other.

Each stage takes (session, documents, data folder) and works on all that the one
before it kept. All but the last return documents with the columns they got.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import jobs, language_id, line_dedup, near_dedup, retrieval_packing, rule_ensemble
from adpulse.session import shared_root

#: A text whose likeliest language is less probable than this is in no language we know.
SURE_OF_LANGUAGE = 0.5
#: Documents that share this percentage of their word shingles are copies of each other.
NEAR_COPY_PERCENT = 80
#: Most text that passes between the JVM and Python at once. Each side holds several batches.
BATCH_BYTES = "4m"


def _bound_batches(spark: SparkSession) -> None:
    """Keep batches small for the session, so that the memory of a stage doesn't follow the length of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def _whole_rows(docs: DataFrame) -> DataFrame:
    """doc_id, text and `row` with all columns, which then can't clash with new ones."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, learnt from the labels, don't reject."""
    _bound_batches(spark)
    labels = jobs.table(spark, folder, "labels")
    model = rule_ensemble.fit_on(docs, labels, "quality", jobs.fold(5) != 0)
    return rule_ensemble.scored(_whole_rows(docs), model, ["row"]).where(F.col("score") >= jobs.GOOD_SCORE).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters in a language that the model knows; a missing `lang` is filled in."""
    _bound_batches(spark)
    model = language_id.fit_languages(docs, jobs.fold(3) != 1)
    found = language_id.identify(_whole_rows(docs), model, ["row"])
    sure = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= SURE_OF_LANGUAGE))
    return sure.select(*[
        F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns
    ])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated lines; those with nothing else go."""
    cut = line_dedup.remove_repeated_lines(_whole_rows(docs))
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.char_length("text")).cast("long")
    new = {"text": F.col("text"), "n_chars": length}
    return left.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _bound_batches(spark)
    copies = near_dedup.near_duplicates(docs, NEAR_COPY_PERCENT).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 2048 tokens, related documents together."""
    _bound_batches(spark)
    return retrieval_packing.pack_documents(docs, jobs.vocabulary_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Each stage's result is written to the shared folder and read again, so that the
    next one doesn't compute it anew and a lost executor costs one stage at most.
    """
    docs = jobs.table(spark, folder, "documents")
    kept = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    for step, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{kept}/{step}")
        docs = spark.read.parquet(f"{kept}/{step}")
    return STAGES[-1][1](spark, docs, folder)
