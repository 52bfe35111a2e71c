"""Questions about the word-count changelog and the index it feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import changelog, index, tokens
from wordtide.plans.index import MAIN_INDEX
from wordtide.plans.topic import input_records
from wordtide.session import new_work_dir, require_json_settings
from wordtide.sources.store import IndexStore
from wordtide.sources.tables import read_table
from wordtide.sources.topics import FileTopic

# Name of the changelog topic.
CHANGELOG_TOPIC = "msg-out"


def changelog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changelog record, ready for JSON parsing."""
    require_json_settings(spark)
    return read_table(spark, tables_dir, "topic_changelog")


def parse_changelog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition``, ``offset``, ``word``, ``word_count`` of accepted records."""
    return (changelog.accepted_records(changelog_records(spark, tables_dir))
            .select("partition", "offset", "word", "word_count"))


def write_quarantine(spark: SparkSession, rejected: DataFrame, path: str) -> DataFrame:
    """Write rejected records with their reason as a table; returns it read back."""
    rejected.select("partition", "offset", "value", "reason").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def reject_malformed_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the bridge cannot use, with the first reason, in a quarantine table."""
    rejected = changelog.rejected_records(changelog_records(spark, tables_dir))
    return write_quarantine(spark, rejected, new_work_dir(spark, "quarantine"))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per reason and their share of all records."""
    return changelog.reason_counts(changelog_records(spark, tables_dir))


def count_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted totals lower than the word's previous total."""
    return changelog.count_resets(changelog.accepted_records(changelog_records(spark, tables_dir)))


def resent_changelog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeating an earlier payload of their partition byte for byte."""
    return changelog.resent_records(read_table(spark, tables_dir, "topic_changelog"))


def implied_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index the changelog implies: each word's last accepted total."""
    return changelog.latest_per_key(changelog.accepted_records(changelog_records(spark, tables_dir)))


def main_index_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the main index."""
    return index.index_documents(read_table(spark, tables_dir, "index_docs"), MAIN_INDEX)


def index_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose stored count in the main index differs from the implied one."""
    stored = main_index_docs(spark, tables_dir).filter(F.col("word").isNotNull())
    return index.drift(stored, implied_index(spark, tables_dir))


def index_vs_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose main-index total differs from a recount of the input topic.

    Catches lost or double-counted batches end to end: the topic is recounted
    in one batch and compared word by word with the stored documents.
    ``index_count`` or ``topic_count`` is null on the side that lacks the word.
    """
    stored = main_index_docs(spark, tables_dir).filter(F.col("word").isNotNull())
    recount = tokens.topic_word_count(input_records(spark, tables_dir))
    return (index.drift(stored, recount)
            .select("word", F.col("stored_count").alias("index_count"),
                    F.col("implied_count").alias("topic_count")))


def write_snapshot(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write an index snapshot to a new folder and read it back."""
    docs.select("doc_id", "word", "word_count").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_changelog_into_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main index after applying the accepted changelog, as a new snapshot."""
    updated = index.upsert(main_index_docs(spark, tables_dir), implied_index(spark, tables_dir))
    return write_snapshot(spark, updated, new_work_dir(spark, "snapshot"))


def reseed_index_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount the whole input topic and overwrite the main index's totals.

    The recounted index is written as a new snapshot, and the totals are
    published to a changelog topic so a live chain can continue from them.
    """
    totals = tokens.topic_word_count(input_records(spark, tables_dir)).persist()
    work = new_work_dir(spark, "reseed")
    try:
        FileTopic(f"{work}/changelog", CHANGELOG_TOPIC).append(
            spark, changelog.pack_totals(totals).select("value"))
        updated = index.upsert(main_index_docs(spark, tables_dir), totals)
        return write_snapshot(spark, updated, f"{work}/snapshot")
    finally:
        totals.unpersist()


def build_daily_upserts(spark: SparkSession, records: DataFrame, store: IndexStore) -> None:
    """Upsert accepted records into ``store``, one committed batch per UTC day.

    The batch id is the day number since 1970-01-01, so days keep their order
    and all batches are written by one job.
    """
    accepted = changelog.accepted_records(records)
    store.upsert_batches(spark, accepted.withColumn(
        "batch_id", F.unix_date(changelog.utc_day("timestamp")).cast("long")))


def index_snapshot_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact per-day upsert batches of the index into one snapshot."""
    store = IndexStore(new_work_dir(spark, "index"))
    store.ensure(spark)
    build_daily_upserts(spark, changelog_records(spark, tables_dir), store)
    snapshot = store.compact(spark)
    return spark.read.parquet(snapshot).select("word", "word_count")


__all__ = ["parse_changelog_records", "reject_malformed_changelog", "reject_reason_counts",
           "count_resets", "resent_changelog_records", "index_drift_report",
           "upsert_changelog_into_index", "reseed_index_from_topic", "index_snapshot_compaction",
           "index_vs_topic_reconciliation",
           "implied_index"]
