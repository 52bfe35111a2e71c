"""A streaming top list: the current best words, refreshed every micro-batch.

Totals of one counting run only grow, so a word that is neither in the last
top list nor touched by the batch cannot enter it.  Each refresh therefore
ranks just the last list plus the batch's changed words, never the whole
vocabulary, and writes the new list as a committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from wordtide.operators.cloud import CLOUD_SIZE, keyword_guard, ranked
from wordtide.operators.index import DEFAULT_KEYWORD_CAP
from wordtide.operators.tokens import topic_word_count
from wordtide.session import current_run
from wordtide.sources.store import BatchStore
from wordtide.streaming import with_trigger

TOP_LIST = StructType([StructField("rank", IntegerType()), StructField("word", StringType()),
                       StructField("word_count", LongType())])


def top_list_store(path: str) -> BatchStore:
    """Committed top lists, one per micro-batch."""
    return BatchStore(path, TOP_LIST)


def current_top(spark: SparkSession, store: BatchStore, run: str | None = None) -> DataFrame:
    """The most recent committed top list, read by its path; with ``run``, only that query's."""
    last = store.last_commit(spark)
    if last is None or run not in (None, last.run):
        return spark.createDataFrame([], TOP_LIST)
    return store.read(spark, [last]).orderBy("rank")


def refresh_top(spark: SparkSession, changed: DataFrame, store: BatchStore, batch_id: int,
                size: int = CLOUD_SIZE, cap: int = DEFAULT_KEYWORD_CAP) -> None:
    """Merge a batch's changed totals into the last list and commit the new one.

    A new counting run starts from zero, so it does not build on an older run's list.
    """
    fresh = keyword_guard(changed, cap).select("word", "word_count")
    previous = current_top(spark, store, current_run(spark)).select("word", "word_count")
    merged = (previous.unionByName(fresh).groupBy("word")
              .agg(F.max("word_count").alias("word_count")))
    store.write_batch(spark, batch_id, ranked(merged, size, "word_count"))


def start_top_terms(spark: SparkSession, records: DataFrame, store: BatchStore,
                    checkpoint: str, size: int = CLOUD_SIZE, trigger: dict | None = None,
                    query_name: str | None = None) -> StreamingQuery:
    """Count a record stream and keep its top ``size`` words up to date."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        refresh_top(spark, batch, store, batch_id, size)

    writer = (topic_word_count(records).writeStream.outputMode("update")
              .foreachBatch(refresh).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()
