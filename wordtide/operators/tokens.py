"""Tokenising and counting words.

The counting job decodes each payload, splits it at every U+0020 space, drops
the empty pieces left by leading, trailing or repeated spaces and counts every
occurrence.  Counting is a partial-plus-final hash aggregate, so a very common
word is summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import (count_pieces, count_words, decode_utf8,
                                     is_valid_utf8, split_on_space)


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic (exact name)."""
    return records.filter(F.col("topic") == topic)


def decode_payload(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Drop the record envelope: ``keep`` columns plus the text in ``content``."""
    return records.select(*keep, decode_utf8("value").alias("content"))


def message_pieces(messages: DataFrame, text_col: str = "content",
                   keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per piece between spaces, empty pieces included, with its position."""
    return messages.select(*keep, F.posexplode(split_on_space(text_col)).alias("pos", "word"))


def explode_tokens(messages: DataFrame, text_col: str = "content",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece between spaces; a null text gives no rows."""
    return messages.select(*keep, F.explode(split_on_space(text_col)).alias("word"))


def drop_empty_tokens(pieces: DataFrame) -> DataFrame:
    """Remove the empty pieces left by leading, trailing or repeated spaces."""
    return pieces.filter(F.col("word") != "")


def tokens(messages: DataFrame, text_col: str = "content",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence (non-empty piece); null text gives none."""
    return drop_empty_tokens(explode_tokens(messages, text_col, keep))


def word_count(messages: DataFrame, text_col: str = "content") -> DataFrame:
    """``word``, ``word_count``: occurrences of every distinct word."""
    return (tokens(messages, text_col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("word_count")))


def topic_word_count(records: DataFrame) -> DataFrame:
    """Word counts over topic records, decoding each payload first."""
    return word_count(decode_payload(records, keep=()))


def vocabulary_stats(records: DataFrame) -> DataFrame:
    """One row: records read, words, distinct words and empty pieces dropped.

    One pass: every record yields its pieces (a null payload one null piece),
    and a single aggregate counts records by their first piece.
    """
    pieces = (decode_payload(records, keep=())
              .select(F.posexplode_outer(split_on_space("content")).alias("pos", "word")))
    word = F.col("word")
    return pieces.agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("n_records"),
        F.count(F.when(word != "", 1)).alias("n_tokens"),
        F.count_distinct(F.when(word != "", word)).alias("n_words"),
        F.count(F.when(word == "", 1)).alias("n_empty_pieces"))


def partition_token_stats(records: DataFrame) -> DataFrame:
    """Per topic partition: records, null and undecodable payloads, words read.

    Words are counted per record as runs of non-space characters, so nothing is
    exploded; summed over partitions ``n_tokens`` equals the total word count.
    """
    text = decode_utf8("value")
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.count(F.when(~is_valid_utf8("value"), 1)).alias("n_bad_utf8"),
        F.sum(count_words(text)).cast("long").alias("n_tokens"))


__all__ = ["topic_records", "decode_payload", "message_pieces", "explode_tokens",
           "drop_empty_tokens", "tokens", "word_count",
           "topic_word_count", "vocabulary_stats", "partition_token_stats", "count_pieces"]
