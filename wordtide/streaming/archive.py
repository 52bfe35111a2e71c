"""The archive job: copy topic records into a table folder, once each.

A broker may deliver a record again, at any time.  To drop such copies the job need not
remember every record: offsets come in long runs, so it keeps the intervals of offsets
that are archived already, a few rows per topic partition however long the topic is.

The records of a micro-batch appear with one rename, in a folder named after the query and
the batch, and their offsets are taken in afterwards.  A batch replayed after a stop finds
what it has done and does the rest.  The intervals lie in the archive itself, so a query on
a new checkpoint archives nothing twice either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from wordtide.session import current_run
from wordtide.sources.files import exists, publish_folder
from wordtide.sources.store import FoldedStore
from wordtide.sources.tables import TOPIC_RECORD
from wordtide.streaming import with_trigger

RECORD_KEY = ("topic", "partition", "offset")
INTERVAL = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                       StructField("first", LongType()), StructField("last", LongType())])
RANGE = 100_000              # offsets that one task puts in order
COMPACT_EVERY = 100          # batches


def merged_intervals(rows: DataFrame) -> DataFrame:
    """Intervals of each topic partition with those that touch or overlap made one."""
    ordered = Window.partitionBy("topic", "partition").orderBy("first", "last")
    earlier = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= earlier + 1, 0).otherwise(1)
    return (rows.withColumn("apart", apart).withColumn("run", F.sum("apart").over(ordered))
            .groupBy("topic", "partition", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def offset_intervals(records: DataFrame) -> DataFrame:
    """The runs of offsets without a gap, each cut at multiples of ``RANGE``."""
    part = F.floor(F.col("offset") / RANGE)
    place = F.row_number().over(Window.partitionBy("topic", "partition", "part").orderBy("offset"))
    return (records.select(*RECORD_KEY).distinct().withColumn("part", part)
            .withColumn("run", F.col("offset") - place).groupBy("topic", "partition", "part", "run")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("part", "run"))


def archived_offsets(archive_path: str) -> FoldedStore:
    """The intervals of offsets in an archive."""
    return FoldedStore(f"{archive_path.rstrip('/')}/_offsets", INTERVAL, merged_intervals)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archived records."""
    return spark.read.schema(TOPIC_RECORD).parquet(archive_path).select(*TOPIC_RECORD.fieldNames())


def archive_batch(spark: SparkSession, batch: DataFrame, batch_id: int, archive_path: str) -> None:
    """Archive the records of one batch whose offsets are new."""
    offsets = archived_offsets(archive_path)
    visible = f"{archive_path.rstrip('/')}/append={current_run(spark)}-{batch_id}"
    if not exists(spark, visible):
        known = offsets.entries(spark).select(
            F.col("topic").alias("t"), F.col("partition").alias("p"), "first", "last")
        fresh = batch.dropDuplicates(list(RECORD_KEY)).join(
            known, (F.col("topic") == F.col("t")) & (F.col("partition") == F.col("p"))
            & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
        hidden = f"{archive_path.rstrip('/')}/_pending/{uuid.uuid4().hex}"
        fresh.select(*TOPIC_RECORD.fieldNames()).write.parquet(hidden)
        publish_folder(spark, hidden, visible)
    written = spark.read.schema(TOPIC_RECORD).parquet(visible)
    offsets.write_batch(spark, batch_id, offset_intervals(written))
    if (batch_id + 1) % COMPACT_EVERY == 0:
        offsets.compact(spark)


def start_archive(spark: SparkSession, records: DataFrame, archive_path: str,
                  checkpoint: str, trigger: dict | None = None,
                  query_name: str | None = None) -> StreamingQuery:
    """Append every new record of the stream to ``archive_path`` (Parquet)."""
    writer = (records.writeStream
              .foreachBatch(lambda batch, batch_id: archive_batch(spark, batch, batch_id, archive_path))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()
