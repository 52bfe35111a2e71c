"""Jobs that apply the operators to a folder of tables.

Each takes the session and the folder, reads whole tables, and returns one row per
input row (the vector search: per neighbour).  Tokenizer files lie in the folder
that the environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import (filter_audit, language_model, main_text, mixture, near_duplicates, records,
                          repeated_spans, repetition, token_counts, toxicity, trie_bpe, vector_search)
from wordtide.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back, and digest each one's ids."""
    out = new_work_dir(spark, "token-records")
    records.write_sequences(_table(spark, folder, "documents"), out,
                            tokenizer_file("byte_bpe_50k.json"))
    return records.read_sequences(spark, out).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, and which one of the group stays."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, to plan context lengths."""
    return token_counts.token_counts(_table(spark, folder, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixture.mixture(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere."""
    return repeated_spans.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents say too much twice."""
    return repetition.repetition(_table(spark, folder, "documents"))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = trie_bpe.bpe_round_trip(_table(spark, folder, "documents"),
                                    tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled ones."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def language_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled as good."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return language_model.quality(_table(spark, folder, "documents"), good)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, without what its site repeats on every page."""
    return main_text.main_text(_table(spark, folder, "pages"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes, for every order in which they could run."""
    return filter_audit.filter_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
