"""The word-count changelog: packing totals, parsing records, and reading it.

Changelog values are running totals, not deltas, so the state of a word is its
last record in (timestamp, partition, offset) order, even when a restarted
counting run publishes a lower total.  Malformed records are set aside with a
reason rather than stopping the reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.wire import (COUNT_FIELD, REJECT_REASONS, WORD_FIELD, changelog_value,
                                     parsed_changelog)

# Changelog records are applied in this order.
RECORD_ORDER = ("timestamp", "partition", "offset")

_MICROS_PER_DAY = 86_400_000_000


def pack_totals(totals: DataFrame) -> DataFrame:
    """``word``, ``word_count`` plus ``value``, the record's JSON bytes."""
    return totals.select("word", "word_count",
                         changelog_value("word", "word_count").alias("value"))


def to_json_record(df: DataFrame) -> DataFrame:
    """Pack all columns of each row into one compact JSON object, ``value``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def parse_json_record(records: DataFrame) -> DataFrame:
    """``word``, ``word_count`` of each record's JSON, null where it has none.

    Lenient, for trusted records; ``classify_records`` is the strict reader.
    """
    schema = f"{WORD_FIELD} string, {COUNT_FIELD} bigint"
    parsed = F.from_json(F.col("value").cast("string"), schema, {"allowSingleQuotes": "false"})
    return records.select(parsed[WORD_FIELD].alias("word"), parsed[COUNT_FIELD].alias("word_count"))


def require_key(df: DataFrame, key: str = "word") -> DataFrame:
    """Skip records without the key (a null key counts as missing)."""
    return df.filter(F.col(key).isNotNull())


def classify_records(records: DataFrame, quoted_counts: bool = False) -> DataFrame:
    """Add ``reason`` (null when accepted), ``word`` and ``word_count``."""
    return parsed_changelog(records, quoted_counts=quoted_counts)


def accepted_records(records: DataFrame) -> DataFrame:
    """Accepted records with their envelope columns, ``word`` and ``word_count``."""
    return (classify_records(records).filter(F.col("reason").isNull())
            .drop("reason"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that are not accepted, with the first ``reason`` that applies."""
    return classify_records(records).filter(F.col("reason").isNotNull())


def reason_counts(records: DataFrame) -> DataFrame:
    """``reason``, ``n_records`` and ``share`` of all records, per reject reason.

    One aggregate over every record: the total and each reason's count are
    conditional counts, unpivoted afterwards, so nothing is joined.
    """
    reason = F.col("reason")
    counts = parsed_changelog(records.select("value")).agg(
        F.count(F.lit(1)).alias("n_all"),
        *[F.count(F.when(reason == r, 1)).alias(r) for r in REJECT_REASONS])
    stacked = counts.select("n_all", F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_records"))
        for r in REJECT_REASONS])).alias("r"))
    return (stacked.filter(F.col("r.n_records") > 0)
            .select("r.reason", "r.n_records",
                    (F.col("r.n_records") / F.col("n_all")).alias("share")))


def order_key(cols: tuple[str, ...] = RECORD_ORDER) -> Column:
    """The record order as one comparable struct."""
    return F.struct(*[F.col(c) for c in cols])


def latest_per_key(df: DataFrame, key: str = "word", value: str = "word_count",
                   order: tuple[str, ...] = RECORD_ORDER) -> DataFrame:
    """Collapse a changelog to its current state: the last value per key wins.

    ``max_by`` keeps one value per key in each task before the shuffle, so a
    key seen in every micro-batch never lands whole in one task.
    """
    return (df.groupBy(key)
            .agg(F.max_by(F.col(value), order_key(order)).alias(value)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def running_totals(tokens_by_batch: DataFrame, batch_col: str) -> DataFrame:
    """The changelog a batch-per-``batch_col`` counting stream would emit.

    Words are counted per (batch, word) first, so each word has at most one
    row per batch before the running sum orders its batches.
    """
    per_batch = tokens_by_batch.groupBy(batch_col, "word").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("word").orderBy(batch_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_batch.select(batch_col, "word", F.sum("n").over(w).cast("long").alias("word_count"))


def count_resets(accepted: DataFrame, chunk_micros: int = 3_600_000_000) -> DataFrame:
    """Accepted records whose total is lower than the word's previous record.

    A word can appear in every micro-batch ever published, so its records are
    not ordered in one task.  They are cut into time chunks (an hour by
    default) and ordered within each chunk; the first record of a chunk also
    carries the chunk's last total, and a second, much smaller ordering over
    one row per chunk hands each chunk the last total of the one before.
    """
    micros = F.unix_micros(F.col("timestamp"))
    rec = accepted.select("word", "timestamp", "partition", "offset", "word_count",
                          (micros - F.pmod(micros, F.lit(chunk_micros))).alias("chunk"))
    in_chunk = Window.partitionBy("word", "chunk").orderBy(*RECORD_ORDER)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordered = rec.select("*", F.lag("word_count").over(in_chunk).alias("previous_count"),
                         F.row_number().over(in_chunk).alias("position"),
                         F.last("word_count").over(whole_chunk).alias("last_count"))
    cols = ["word", "partition", "offset", "previous_count", "word_count"]
    inside = ordered.filter(F.col("previous_count").isNotNull()).select(*cols)
    across = Window.partitionBy("word").orderBy("chunk")
    firsts = (ordered.filter(F.col("position") == 1)
              .select("word", "partition", "offset", "word_count",
                      F.lag("last_count").over(across).alias("previous_count")))
    return (inside.unionByName(firsts.select(*cols))
            .filter(F.col("word_count") < F.col("previous_count")))


def resent_records(records: DataFrame) -> DataFrame:
    """Records repeating, byte for byte, an earlier value of the same topic partition.

    The first offset of each repeated value is found by a hash aggregate
    (which also absorbs values repeated very often), then joined back to the
    records on (topic, partition, value); only repeated values take part in
    the join, and adaptive execution splits a join partition that one very
    common value makes large.
    """
    key = ["topic", "partition", "value"]
    valued = records.filter(F.col("value").isNotNull()).select(*key, "offset")
    firsts = (valued.groupBy(*key)
              .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
              .filter(F.col("last_offset") > F.col("first_offset"))
              .drop("last_offset"))
    return (valued.join(firsts, key)
            .filter(F.col("offset") > F.col("first_offset"))
            .select("partition", "offset", "first_offset"))
