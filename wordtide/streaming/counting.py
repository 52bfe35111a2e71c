"""The counting job: input topic -> all-time word counts -> JSON changelog.

Each micro-batch publishes only the words it touched, with their new totals
(update mode), so the changelog carries totals, never deltas.  The counts live
in the streaming state of the checkpoint; nothing expires, because evicting a
word would restart its total.

A lost checkpoint loses the counts, and a plain restart would publish totals from
zero.  ``start_recounted`` cures that: it recounts the topic up to the present and
starts a new stream on top of those totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.changelog import pack_totals
from wordtide.operators.tokens import decode_payload, tokens, topic_word_count
from wordtide.sources.files import exists
from wordtide.sources.tables import INDEX_ROW, stream_parquet
from wordtide.sources.topics import FileTopic, kafka_sink_options, start_floors
from wordtide.streaming import with_trigger


def running_counts(records: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Streaming ``word``, ``word_count`` over topic records.

    ``totals``, a stream of ``word`` and ``word_count``, is added to the counts.
    """
    if totals is None:
        return topic_word_count(records)
    one = F.lit(1).cast("long").alias("word_count")
    return (tokens(decode_payload(records, keep=())).select("word", one).unionByName(totals)
            .groupBy("word").agg(F.sum("word_count").alias("word_count")))


def recount(spark: SparkSession, topic: FileTopic, checkpoint: str) -> str:
    """Count the topic up to its present end, once for a checkpoint; returns the totals' folder.

    The end is saved in the checkpoint first, as for a ``latest`` start.  However often
    this is tried again, the totals cover exactly the records that such a stream skips.
    """
    folder = f"{checkpoint.rstrip('/')}/recount"
    if not exists(spark, f"{folder}/_SUCCESS"):
        ends = start_floors(spark, topic, checkpoint)
        counted = topic.read(spark).join(ends, ["topic", "partition"]).where("offset <= floor_offset")
        topic_word_count(counted).write.mode("overwrite").parquet(folder)
    return folder


def start_recounted(spark: SparkSession, topic: FileTopic, changelog: FileTopic, checkpoint: str,
                    trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Count a topic on a new checkpoint after the old one was lost.

    The first micro-batch publishes the recounted total of every word, which repairs
    whatever reads the changelog, and later ones count on from there.  No record is
    skipped or counted twice, and no total falls below an earlier one.  Restarts on the
    same checkpoint go through this function too; they recount nothing.
    """
    totals = stream_parquet(spark, recount(spark, topic, checkpoint), INDEX_ROW)
    return start_counting(spark, topic.stream(spark, "latest", checkpoint), changelog, checkpoint,
                          trigger, query_name, totals)


def start_counting(spark: SparkSession, records: DataFrame, changelog: FileTopic,
                   checkpoint: str, trigger: dict | None = None,
                   query_name: str | None = None, totals: DataFrame | None = None) -> StreamingQuery:
    """Count words of a record stream and publish changed totals to ``changelog``.

    ``totals`` is a stream of counts to start from, see ``start_recounted``.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.append(spark, pack_totals(batch).select("value"), batch_id)

    writer = (running_counts(records, totals).writeStream.outputMode("update")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def start_counting_to_kafka(spark: SparkSession, records: DataFrame, bootstrap: str,
                            topic: str, checkpoint: str, trigger: dict | None = None,
                            query_name: str | None = None) -> StreamingQuery:
    """The same count, publishing changed totals straight to a Kafka topic.

    The Kafka sink writes each update-mode micro-batch as key-less JSON
    records; it delivers at least once, like any Kafka producer, which the
    changelog's last-write-wins readers tolerate.
    """
    writer = (pack_totals(running_counts(records)).select("value").writeStream
              .outputMode("update").format("kafka")
              .options(**kafka_sink_options(bootstrap, topic))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()
