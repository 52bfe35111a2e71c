"""The edit-aware index: word counts of what the chat says now.

The plain count adds up created messages for good.  This job follows edits as well.  A
table keeps the latest text of every message.  When a newer one arrives, the words of
the old text are taken out of the index and those of the new one are added, as signed
changes.  A message that is delivered again, or late, changes nothing.

Each micro-batch commits its word changes first and its messages second.  If the job
stops in between, the replayed batch finds the table as it was, computes the same
changes, and adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from wordtide.operators.messages import collector_accounts, drop_own_messages
from wordtide.operators.tokens import tokens
from wordtide.sources.store import FoldedStore
from wordtide.streaming import with_trigger

MESSAGE = StructType([
    StructField("message_id", LongType()), StructField("written_at", TimestampType()),
    StructField("received_at", TimestampType()), StructField("content", StringType())])
WORD_CHANGE = StructType([StructField("word", StringType()), StructField("change", LongType())])
# The latest event of a message is the greatest in this order; a null text comes first.
_NEWEST = ("written_at", "received_at", "content")


def latest_messages(rows: DataFrame) -> DataFrame:
    """The latest text of each message, created or edited."""
    return rows.groupBy("message_id").agg(F.max(F.struct(*_NEWEST)).alias("m")).select("message_id", "m.*")


def summed_changes(rows: DataFrame) -> DataFrame:
    """One row per word whose changes do not cancel out."""
    return rows.groupBy("word").agg(F.sum("change").alias("change")).where("change <> 0")


class MessageTable(FoldedStore):
    """The latest text of every message."""

    def __init__(self, path: str):
        super().__init__(path, MESSAGE, latest_messages, sorted_by="message_id")


class WordTally(FoldedStore):
    """A word index kept by signed changes; a word that is no longer used has no row."""

    def __init__(self, path: str):
        super().__init__(path, WORD_CHANGE, summed_changes)

    def read(self, spark: SparkSession) -> DataFrame:
        """The index now: ``word``, ``word_count``."""
        return self.entries(spark).select("word", F.col("change").alias("word_count"))


def apply_messages(spark: SparkSession, events: DataFrame, batch_id: int,
                   messages: MessageTable, index: WordTally) -> None:
    """Bring the table of messages and the index up to date with one batch of events."""
    batch = latest_messages(events.withColumn("written_at", F.coalesce("edited_at", "created_at"))).persist()
    try:
        # Ids grow with time, so their range leaves most files of the table unopened.
        ids = batch.agg(F.min("message_id").alias("low"), F.max("message_id").alias("high")).first()
        known = messages.entries(spark, F.col("message_id").between(ids.low, ids.high)).select(
            "message_id", F.struct(*_NEWEST).alias("old"))
        newer = (batch.select("message_id", F.struct(*_NEWEST).alias("new")).join(known, "message_id", "left")
                 .where(F.col("old").isNull() | (F.col("new") > F.col("old"))))
        texts = newer.select(F.inline(F.array(
            F.struct(F.col("old.content").alias("content"), F.lit(-1).cast("long").alias("change")),
            F.struct(F.col("new.content").alias("content"), F.lit(1).cast("long").alias("change")))))
        index.write_batch(spark, batch_id, tokens(texts, keep=("change",)))
        messages.write_batch(spark, batch_id, newer.select("message_id", "new.*"))
    finally:
        batch.unpersist()


def start_edit_aware_index(spark: SparkSession, events: DataFrame, bots: DataFrame,
                           messages: MessageTable, index: WordTally, checkpoint: str,
                           trigger: dict | None = None, query_name: str | None = None,
                           compact_every: int | None = None) -> StreamingQuery:
    """Keep ``index`` true to the latest texts of a stream of chat events.

    The collector's own messages are left out.  ``compact_every`` so many batches, both
    tables are compacted into new snapshots.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_messages(spark, batch, batch_id, messages, index)
        if compact_every and (batch_id + 1) % compact_every == 0:
            index.compact(spark)
            messages.compact(spark)

    counted = drop_own_messages(events, collector_accounts(bots))
    writer = counted.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()
