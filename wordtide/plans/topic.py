"""Questions about the input topic: decoding, tokens, counts and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import changelog, sketches, tokens, topics
from wordtide.sources.tables import TOPIC_RECORD, read_table

# Name of the chat input topic inside the topic table.
INPUT_TOPIC = "msg-in"


def input_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the input topic, earliest first position, declared schema."""
    return tokens.topic_records(read_table(spark, tables_dir, "topic_input"), INPUT_TOPIC)


def read_input_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the input topic with the broker's record schema."""
    return input_records(spark, tables_dir).select(*TOPIC_RECORD.fieldNames())


def decode_topic_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition``, ``offset``, ``content``: payload bytes decoded as UTF-8."""
    return tokens.decode_payload(input_records(spark, tables_dir))


def split_message_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece between single spaces, empty ones included, with its position."""
    return tokens.message_pieces(decode_topic_payload(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch count of every word in the input topic."""
    return tokens.topic_word_count(input_records(spark, tables_dir))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, words, distinct words and empty pieces of the input topic."""
    return tokens.vocabulary_stats(input_records(spark, tables_dir))


def token_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, null and undecodable payloads, words read."""
    return tokens.partition_token_stats(input_records(spark, tables_dir))


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition of both topics: offset range, records, null values."""
    cols = ["topic", "partition", "offset", "value"]
    both = (read_table(spark, tables_dir, "topic_input").select(*cols)
            .unionByName(read_table(spark, tables_dir, "topic_changelog").select(*cols)))
    return topics.offset_ranges(both)


def running_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog a counting stream with one micro-batch per UTC day would emit."""
    records = input_records(spark, tables_dir)
    daily = tokens.tokens(
        records.select(changelog.utc_day("timestamp").alias("batch_day"),
                       tokens.decode_utf8("value").alias("content")),
        keep=("batch_day",))
    return changelog.running_totals(daily, "batch_day")


def changelog_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals packed as the changelog's compact JSON records."""
    return changelog.pack_totals(word_count(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word total and estimated distinct words, in bounded memory."""
    words = tokens.tokens(tokens.decode_payload(input_records(spark, tables_dir), keep=()))
    return sketches.approx_vocabulary(words)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heaviest words of the input topic from one bounded-memory pass."""
    words = tokens.tokens(tokens.decode_payload(input_records(spark, tables_dir), keep=()))
    return sketches.heavy_hitters(words)


__all__ = ["read_input_topic", "decode_topic_payload", "split_message_tokens", "word_count",
           "vocabulary_size", "token_reconciliation", "topic_offset_ranges",
           "running_count_changelog", "changelog_json_records", "approx_vocabulary_size",
           "approx_top_words"]
