"""Declared schemas of the chat word-count tables and readers for them.

Reading with a declared schema keeps jobs independent of schema inference and
lets the same schema serve batch and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

from wordtide.sources.files import is_file


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per gateway event seen by the chat collector.
CHAT_EVENTS = _schema(
    ("message_id", LongType()), ("guild_id", LongType()), ("channel_id", LongType()),
    ("author_id", LongType()), ("author_name", StringType()),
    ("author_is_bot", BooleanType()), ("content", StringType()),
    ("event_type", StringType()), ("message_type", StringType()),
    ("created_at", TimestampType()), ("edited_at", TimestampType()),
    ("received_at", TimestampType()))

# A topic record as a broker returns it (input topic and changelog alike).
TOPIC_RECORD = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()),
    ("timestamp", TimestampType()), ("timestamp_type", IntegerType()))

# One stored document of a word index.
INDEX_DOCS = _schema(
    ("index_name", StringType()), ("doc_id", StringType()), ("word", StringType()),
    ("word_count", LongType()), ("extra", StringType()), ("seq_no", LongType()),
    ("indexed_at", TimestampType()))

# Every index that exists.
INDEX_CATALOG = _schema(
    ("index_name", StringType()), ("created_at", TimestampType()),
    ("mapping", StringType()), ("keyword_cap", IntegerType()))

# Bot accounts, including the collector itself.
BOTS = _schema(
    ("account_id", LongType()), ("name", StringType()), ("role", StringType()),
    ("deployment", StringType()), ("added_at", TimestampType()))

# The typed document of a word index.
INDEX_ROW = _schema(("word", StringType()), ("word_count", LongType()))

SCHEMAS: dict[str, StructType] = {
    "chat_events": CHAT_EVENTS,
    "topic_input": TOPIC_RECORD,
    "topic_changelog": TOPIC_RECORD,
    "index_docs": INDEX_DOCS,
    "index_catalog": INDEX_CATALOG,
    "bots": BOTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` each."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None, nested: bool = False) -> DataFrame:
    """Streaming read of a Parquet folder, or of a single Parquet file.

    A file stream source watches a folder; a single file is read by watching
    its folder with a name filter.  ``nested`` includes files in subfolders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.option("recursiveFileLookup", str(nested).lower()).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Streaming read of one table with its declared schema."""
    return stream_parquet(spark, table_path(tables_dir, name), SCHEMAS[name])
