"""Corpus jobs: each takes (session, data folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    one_bit_search,
    retrieval_packing,
    robust_rules,
    rule_ensemble,
    sharding,
    source_divergence,
    word_bpe,
)

SHARDS = 16
GOOD_SCORE = 0.3


def vocabulary_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(parts: int) -> Column:
    """Which of `parts` equal parts a document belongs to, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 16 shards, and say where one more shard would put it."""
    docs = table(spark, folder, "documents")
    return sharding.shard_documents(docs, sharding.balanced_tree(SHARDS), new_shard=SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 5-word shingles are at least 0.85 similar."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality by rules learnt from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    model = rule_ensemble.fit_on(docs, table(spark, folder, "labels"), "quality", fold(5) != 0)
    return rule_ensemble.scored(docs, model, ["doc_id"]).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by base rules and by its distance from its language and source."""
    return robust_rules.judge(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier run of the corpus."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    encoded = word_bpe.encode_documents(table(spark, folder, "documents"), vocabulary_file())
    return word_bpe.decode_documents(encoded, vocabulary_file()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, related documents together."""
    pieces = retrieval_packing.pack_documents(table(spark, folder, "documents"), vocabulary_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document by a model learnt from two thirds of them."""
    docs = table(spark, folder, "documents")
    model = language_id.fit_languages(docs, fold(3) != 1)
    return language_id.identify(docs, model, ["doc_id"]).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    return one_bit_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text but for white space."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def divergence_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set them apart."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
