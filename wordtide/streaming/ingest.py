"""The ingest job: chat events -> input topic, leaving out the collector's own.

Events arrive as a stream; created messages not written by the collector are
appended to the input topic as key-less UTF-8 records.  Each micro-batch is
appended once (a replay after a restart is skipped), and every record keeps the
ids of the message it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.messages import encode_payload, publishable_messages
from wordtide.sources.topics import FileTopic, kafka_sink_options
from wordtide.streaming import with_trigger


# Columns kept with every published record.
MESSAGE_IDS = ("message_id", "channel_id")


def start_ingest(spark: SparkSession, events: DataFrame, bots: DataFrame, topic: FileTopic,
                 checkpoint: str,
                 trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Publish a stream of chat events to ``topic``."""
    published = encode_payload(publishable_messages(events, bots))

    def publish(batch: DataFrame, batch_id: int) -> None:
        topic.append(spark, batch, batch_id, extra=MESSAGE_IDS)

    writer = (published.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def delivered(spark: SparkSession, topic: FileTopic) -> DataFrame:
    """``message_id``, ``channel_id``, ``value`` of every record the ingest appended."""
    return (spark.read.schema("message_id long, channel_id long, value binary")
            .option("recursiveFileLookup", "true").parquet(topic.path))


def start_ingest_to_kafka(spark: SparkSession, events: DataFrame, bots: DataFrame,
                          bootstrap: str, topic: str, checkpoint: str,
                          trigger: dict | None = None,
                          query_name: str | None = None) -> StreamingQuery:
    """Publish a stream of chat events to a Kafka topic as key-less UTF-8 records."""
    published = encode_payload(publishable_messages(events, bots)).select("value")
    writer = (published.writeStream.outputMode("append").format("kafka")
              .options(**kafka_sink_options(bootstrap, topic))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()
