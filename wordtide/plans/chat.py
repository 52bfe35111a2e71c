"""Questions about chat messages before they reach the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions import text
from wordtide.operators import changelog, cloud, messages, tokens
from wordtide.session import new_work_dir
from wordtide.sources.tables import read_table
from wordtide.sources.topics import FileTopic
from wordtide.streaming.ingest import MESSAGE_IDS, delivered

# Name of the input topic the ingest job appends to.
INPUT_TOPIC = "msg-in"
# Words per server (or channel) in the per-group rankings.
GUILD_TOP = 10
HOUR_MICROS = 3_600_000_000
# Words that tell what a conversation was about.
TOPIC_WORDS = 5


def _events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "chat_events"), read_table(spark, tables_dir, "bots")


def drop_own_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chat event except the collector's own, all columns unchanged."""
    events, bots = _events(spark, tables_dir)
    return messages.drop_own_messages(events, messages.collector_accounts(bots))


def chat_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over created messages not written by the collector."""
    events, bots = _events(spark, tables_dir)
    return tokens.word_count(messages.publishable_messages(events, bots))


def chat_tag_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-50 cloud of the chat, computed in one batch.

    The same answer the live chain reaches after consuming every event: counts
    over created messages not written by the collector, words over the keyword
    cap left out, fonts scaled from 18 to 72.  Useful to backfill or check the
    live index.
    """
    counts = chat_word_count(spark, tables_dir).withColumnRenamed("word_count", "metric")
    return cloud.tag_cloud(cloud.keyword_guard(counts))


def guild_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used words per server (``guild_id``), ranked 1 to 10."""
    events, bots = _events(spark, tables_dir)
    words = tokens.tokens(messages.publishable_messages(events, bots), keep=("guild_id",))
    counts = words.groupBy("guild_id", "word").count().withColumnRenamed("count", "metric")
    top = cloud.top_per_group(counts, "guild_id", GUILD_TOP)
    return top.select("guild_id", "rank", "word", top["metric"].alias("word_count"))


def channel_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used words per channel, ranked 1 to 10.

    One busy channel can hold a large share of all messages; the per-task
    group limit keeps it from landing whole in one task.
    """
    events, bots = _events(spark, tables_dir)
    words = tokens.tokens(messages.publishable_messages(events, bots), keep=("channel_id",))
    counts = words.groupBy("channel_id", "word").count().withColumnRenamed("count", "metric")
    top = cloud.top_per_group(counts, "channel_id", GUILD_TOP)
    return top.select("channel_id", "rank", "word", top["metric"].alias("word_count"))


def hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per UTC hour of posting, for trend panels beside the cloud."""
    events, bots = _events(spark, tables_dir)
    micros = F.unix_micros(F.col("created_at"))
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))
    words = tokens.tokens(messages.publishable_messages(events, bots).select(
        hour.alias("hour"), "content"), keep=("hour",))
    return words.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("word_count"))


def edit_word_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words gained and lost by edits, which the live count never sees.

    For every counted message with at least one edit, the words of its latest
    edit count +1 and those of its created text -1; ``word_delta`` is the sum
    per word over all such messages, non-zero ones only.
    """
    events, bots = _events(spark, tables_dir)
    pairs = messages.drop_own_messages(messages.created_and_last_edit(events),
                                       messages.collector_accounts(bots))
    # Each pair becomes two signed texts, so both sides are tokenised in one pass.
    signed = pairs.select(F.inline(F.array(
        F.struct(F.col("before").alias("text"), F.lit(-1).alias("d")),
        F.struct(F.col("after").alias("text"), F.lit(1).alias("d")))))
    return (tokens.tokens(signed, "text", keep=("d",)).groupBy("word")
            .agg(F.sum("d").cast("long").alias("word_delta"))
            .filter(F.col("word_delta") != 0))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of posting: events, events received over an hour late, longest delay.

    The delays decide how long a watermark on posting time would have to be.
    """
    events = messages.delay_micros(read_table(spark, tables_dir, "chat_events"))
    day = changelog.utc_day("created_at")
    return events.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("delay") > HOUR_MICROS, 1)).alias("n_late"),
        F.max(F.floor(F.col("delay") / 1_000_000)).cast("long").alias("max_delay_seconds"))


def mention_and_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: counted messages, words, user mentions and links.

    Mentions and links are counted as ordinary words by the cloud; this
    shows how much of each channel's vocabulary they are.
    """
    events, bots = _events(spark, tables_dir)
    msgs = messages.publishable_messages(events, bots)
    return msgs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(text.count_words("content")).cast("long").alias("n_words"),
        F.sum(text.count_matches("content", text.MENTION_PATTERN)).cast("long").alias("n_mentions"),
        F.sum(text.count_matches("content", text.LINK_PATTERN)).cast("long").alias("n_links"))


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after Unicode NFC normalisation, with the spellings merged.

    The live count keeps decomposed and composed accents apart; here each
    distinct word is normalised once (after counting, so the slow Python step
    sees the vocabulary, not every occurrence) and ``n_forms`` tells how many
    raw spellings fell together.
    """
    counts = chat_word_count(spark, tables_dir)
    return (counts.select(text.nfc("word").alias("word"), "word_count")
            .groupBy("word").agg(F.sum("word_count").cast("long").alias("word_count"),
                                 F.count(F.lit(1)).alias("n_forms")))


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC day each word was first posted in a counted message, with its count.

    For "new words" panels: a plain aggregate per word (earliest posting
    time, occurrences), so a very common word is reduced inside each task.
    """
    events, bots = _events(spark, tables_dir)
    words = tokens.tokens(messages.publishable_messages(events, bots), keep=("created_at",))
    firsts = words.groupBy("word").agg(F.min("created_at").alias("first_at"),
                                       F.count(F.lit(1)).alias("word_count"))
    return firsts.select("word", changelog.utc_day("first_at").alias("first_day"), "word_count")


def bot_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the counted text comes from bots, humans and unknown authors.

    Other bots stay in the count (only the collector is left out), so this
    sizes their weight in the cloud.  ``author_kind`` is ``bot``, ``human`` or
    ``unknown`` (no author flag); ``share`` is the kind's part of all counted
    words.
    """
    events, bots = _events(spark, tables_dir)
    kind = (F.when(F.col("author_is_bot"), "bot")
            .when(~F.col("author_is_bot"), "human").otherwise("unknown"))
    per_kind = (messages.publishable_messages(events, bots)
                .groupBy(kind.alias("author_kind"))
                .agg(F.count(F.lit(1)).alias("n_messages"),
                     F.sum(text.count_words("content")).cast("long").alias("n_words")))
    everything = Window.partitionBy()
    return per_kind.withColumn(
        "share", F.try_divide(F.col("n_words"), F.sum("n_words").over(everything)))


def casefolded_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts after NFC normalisation and Unicode case folding.

    Sizes how much of the cloud differs only by case or accent encoding:
    ``n_forms`` is the number of raw spellings that fold together.  As with
    ``normalized_word_count`` only the distinct words go through Python.
    """
    counts = chat_word_count(spark, tables_dir)
    return (counts.select(text.nfc_casefold("word").alias("word"), "word_count")
            .groupBy("word").agg(F.sum("word_count").cast("long").alias("word_count"),
                                 F.count(F.lit(1)).alias("n_forms")))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, the ten words whose use rose most against the day before.

    Words are counted per day first.  The day before is found by shifting those counts
    by a day and adding both up, so words are not joined and no task orders a word's days.
    """
    events, bots = _events(spark, tables_dir)
    posted = messages.publishable_messages(events, bots).select(
        changelog.utc_day("created_at").alias("day"), "content")
    counts = tokens.tokens(posted, keep=("day",)).groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    both = counts.select("word", F.inline(F.array(
        F.struct("day", F.col("n").alias("word_count"), zero.alias("previous_count")),
        F.struct(F.date_add("day", 1).alias("day"), zero.alias("word_count"), F.col("n").alias("previous_count")))))
    rises = (both.groupBy("day", "word").agg(F.sum("word_count").alias("word_count"),
                                             F.sum("previous_count").alias("previous_count"))
             .withColumn("metric", F.col("word_count") - F.col("previous_count")).filter(F.col("metric") > 0))
    return cloud.top_per_group(rises, "day", GUILD_TOP).select(
        "day", "rank", "word", "word_count", "previous_count")


def distinctive_channel_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, the ten words that set it apart from the rest of the chat.

    A word scores by the log-likelihood ratio of its share in the channel against its
    share everywhere else.
    """
    events, bots = _events(spark, tables_dir)
    words = tokens.tokens(messages.publishable_messages(events, bots), keep=("channel_id",))
    counts = words.groupBy("channel_id", "word").agg(F.count(F.lit(1)).alias("word_count"))
    scored = cloud.distinctive_terms(counts, "channel_id")
    return cloud.top_per_group(scored, "channel_id", GUILD_TOP, "score").select(
        "channel_id", "rank", "word", "word_count", "score")


def conversation_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's conversations, with the five words that tell best what they were about.

    A conversation ends when its channel is silent for over 30 minutes.  A word scores by
    its count there, times the log of how rare it is among all conversations.
    """
    events, bots = _events(spark, tables_dir)
    talk = messages.with_conversations(messages.publishable_messages(events, bots))
    key = ("channel_id", "started_at")
    sizes = talk.groupBy(*key).agg(F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("n_messages"))
    counts = tokens.tokens(talk, keep=key).groupBy(*key, "word").agg(F.count(F.lit(1)).alias("word_count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    everything = sizes.agg(F.count(F.lit(1)).alias("n")).scalar()
    score = F.col("word_count") * F.log(everything / F.col("n"))
    # Equal scores may differ in their last digits; the places are given to rounded ones.
    scored = counts.join(spread, "word").select(*key, "word", "word_count", score.alias("score")).withColumn(
        "metric", F.round("score", 9))
    order = Window.partitionBy(*key).orderBy(F.col("metric").desc(), F.col("word").asc())
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOPIC_WORDS)
    return best.join(sizes, list(key)).select(
        "channel_id", "started_at", "ended_at", "n_messages", "rank", "word", "word_count", "score")


def ingest_filter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many events the ingest publishes, and why it leaves out the others."""
    events, bots = _events(spark, tables_dir)
    return messages.ingest_outcomes(events, bots)


def publish_messages(spark: SparkSession, events: DataFrame, bots: DataFrame,
                     topic: FileTopic) -> bool:
    """Append created, non-collector messages to ``topic`` as key-less records.

    The message and channel ids of every record are kept with it.
    """
    published = messages.encode_payload(messages.publishable_messages(events, bots))
    return topic.append(spark, published, extra=MESSAGE_IDS)


def ingest_chat_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish created messages (not the collector's) to a fresh input topic.

    Returns ``message_id``, ``channel_id`` and ``value`` of every record now
    in the topic.
    """
    events, bots = _events(spark, tables_dir)
    work = new_work_dir(spark, "ingest")
    topic = FileTopic(f"{work}/topic", INPUT_TOPIC)
    publish_messages(spark, events, bots, topic)
    return delivered(spark, topic)
