"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the one before it kept and the
folder of tables.  Its result is written as Parquet and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm import (language_model, mixture, near_duplicates, queries, repeated_spans,
                          trie_bpe)
from wordtide.llm.blocks import store


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the texts labelled as good finds unlikely."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    return language_model.without_poor_texts(docs, good)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 200 bytes or more that occur elsewhere."""
    return repeated_spans.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its share of the mix asks for."""
    return mixture.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with the text decoded from them."""
    return trie_bpe.bpe_round_trip(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
