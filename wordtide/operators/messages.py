"""Chat-side filters: which gateway events become input-topic records.

The collector must not count its own messages, so they are dropped by account
id (never by display name, which humans may copy).  Other bots, the staging
collector and events without an author all stay.  Only newly created messages
are published; edits are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.text import encode_utf8

CREATE_EVENT = "MESSAGE_CREATE"
COLLECTOR_ROLE = "collector"
PROD_DEPLOYMENT = "prod"


def collector_accounts(bots: DataFrame, role: str = COLLECTOR_ROLE,
                       deployment: str = PROD_DEPLOYMENT) -> DataFrame:
    """Account ids of the collector deployment whose messages are its own."""
    return (bots.filter((F.col("role") == role) & (F.col("deployment") == deployment))
            .select(F.col("account_id")))


def drop_own_messages(events: DataFrame, own_accounts: DataFrame) -> DataFrame:
    """Every event except those whose ``author_id`` is one of ``own_accounts``.

    An anti join keeps events with a null author.  The account list is a
    handful of rows, so Spark broadcasts it and the events are not shuffled.
    """
    return events.join(own_accounts, events["author_id"] == own_accounts["account_id"],
                       "left_anti")


def created_messages(events: DataFrame) -> DataFrame:
    """Only ``MESSAGE_CREATE`` events; edits are never published."""
    return events.filter(F.col("event_type") == CREATE_EVENT)


def publishable_messages(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Created messages not written by the collector, as they reach the topic."""
    return drop_own_messages(created_messages(events), collector_accounts(bots))


def encode_payload(messages: DataFrame, text_col: str = "content") -> DataFrame:
    """``message_id``, ``channel_id`` and the text as UTF-8 bytes in ``value``."""
    return messages.select("message_id", "channel_id",
                           encode_utf8(text_col).alias("value"))


def ingest_outcomes(events: DataFrame, bots: DataFrame) -> DataFrame:
    """Number of events per ingest outcome.

    Outcomes, tested in order: ``edit`` (not a create), ``own_message``
    (written by the collector), ``null_content`` (published as a null value)
    and ``published``.
    """
    own = collector_accounts(bots).withColumn("is_own", F.lit(True))
    tagged = events.join(own, events["author_id"] == own["account_id"], "left")
    outcome = (F.when(F.col("event_type") != CREATE_EVENT, "edit")
               .when(F.col("is_own").isNotNull(), "own_message")
               .when(F.col("content").isNull(), "null_content")
               .otherwise("published"))
    return (tagged.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_events")))


def created_and_last_edit(events: DataFrame) -> DataFrame:
    """``message_id``, ``author_id``, ``before`` and ``after`` of every edited message.

    ``before`` is the created text and ``after`` the latest edit (latest
    ``edited_at``, then ``received_at``).  One aggregate per message id over a
    single scan; messages without both a create and an edit are left out.
    """
    is_create = F.col("event_type") == CREATE_EVENT
    per_message = events.groupBy("message_id").agg(
        F.max_by(F.struct("author_id", "content"),
                 F.when(is_create, F.col("received_at"))).alias("c"),
        F.max(F.when(is_create, True)).alias("has_create"),
        F.max(F.when(~is_create, F.struct("edited_at", "received_at", "content"))).alias("e"))
    return (per_message.filter(F.col("has_create") & F.col("e").isNotNull())
            .select("message_id", "c.author_id", F.col("c.content").alias("before"),
                    F.col("e.content").alias("after")))


def with_conversations(msgs: DataFrame, silence_micros: int = 30 * 60 * 1_000_000) -> DataFrame:
    """Messages with ``started_at``, when their channel's conversation began.

    Messages of a channel belong together until more than ``silence_micros`` pass without
    one.  A busy channel is never ordered as a whole: its messages are ordered within each
    UTC hour, and one row per hour carries the last message and the start of the running
    conversation over to the next.
    """
    at = F.unix_micros("created_at")
    hours = msgs.select("*", at.alias("_at"), F.floor(at / 3_600_000_000).alias("_hour"))
    times = hours.select("channel_id", "_hour", "_at").distinct()
    channel = Window.partitionBy("channel_id").orderBy("_hour")
    inside = Window.partitionBy("channel_id", "_hour").orderBy("_at")
    gaps = times.withColumn("_before", F.lag("_at").over(inside))
    edges = gaps.groupBy("channel_id", "_hour").agg(
        F.min("_at").alias("first"), F.max("_at").alias("last"),
        F.max(F.when(F.col("_at") - F.col("_before") > silence_micros, F.col("_at"))).alias("break"))
    joined = edges.withColumn("_apart", F.coalesce(
        F.col("first") - F.lag("last").over(channel) > silence_micros, F.lit(True)))
    # The start of the conversation that is running when the hour begins to speak.
    starts = joined.withColumn("_begun", F.coalesce("break", F.when(F.col("_apart"), F.col("first"))))
    earlier = channel.rowsBetween(Window.unboundedPreceding, -1)
    running = starts.select("channel_id", "_hour", F.when(F.col("_apart"), F.col("first")).otherwise(
        F.last("_begun", ignorenulls=True).over(earlier)).alias("_running"))
    own = F.max(F.when(F.col("_at") - F.col("_before") > silence_micros, F.col("_at"))).over(inside)
    begun = (gaps.withColumn("_own", own).join(running, ["channel_id", "_hour"])
             .select("channel_id", "_hour", "_at",
                     F.timestamp_micros(F.coalesce("_own", "_running")).alias("started_at")))
    return hours.join(begun, ["channel_id", "_hour", "_at"]).drop("_hour", "_at")


def delay_micros(events: DataFrame) -> DataFrame:
    """Events with ``delay``: microseconds from posting to reception."""
    return events.withColumn(
        "delay", F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("created_at")))
