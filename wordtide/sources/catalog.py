"""Stored word indices side by side in one folder, found by name pattern.

Each index is an ``IndexStore`` in a subfolder of its own name, so one can be updated
live while others rest.  A pattern such as ``wordidx*`` picks the indices by their
names, and all of them are read in one scan.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sources.files import names
from wordtide.sources.store import UPSERT, IndexStore, last_upserts


def matching_indices(spark: SparkSession, pattern: str) -> dict[str, IndexStore]:
    """The stored indices by name; ``*`` in the last part of the path is any run of characters."""
    root, _, name = pattern.rstrip("/").rpartition("/")
    wanted = re.compile(".*".join(map(re.escape, name.split("*"))), re.S)
    return {found: IndexStore(f"{root}/{found}") for found in names(spark, root) if wanted.fullmatch(found)}


def scan_indices(spark: SparkSession, pattern: str) -> DataFrame:
    """``index_name``, ``doc_id``, ``word``, ``word_count`` of all documents of the matching indices.

    A word has a document in each index that holds it.  No match gives no rows.
    """
    folders = [folder for store in matching_indices(spark, pattern).values()
               for folder in store.current_folders(spark)[0]]
    if not folders:
        return spark.createDataFrame([], "index_name string, doc_id string, word string, word_count long")
    # .../<index name>/upserts/... or .../<index name>/snapshots/...
    inside = F.regexp_extract("_metadata.file_path", r"([^/]+)/(?:upserts/data|snapshots)/", 1)
    rows = (spark.read.schema(UPSERT).option("recursiveFileLookup", "true").parquet(*folders)
            .withColumn("index_name", F.url_decode(F.replace(inside, F.lit("+"), F.lit("%2B")))))
    return last_upserts(rows, ("index_name",)).select(
        "index_name", F.coalesce("doc_id", "word").alias("doc_id"), "word", "word_count")


def store_indices(spark: SparkSession, root: str, docs: DataFrame) -> None:
    """Store the documents of many indices (``index_name``, ``doc_id``, ``word``, ``word_count``).

    One job writes them all; each index then takes its part in.  They count as older
    than any changelog record, which may replace them.
    """
    root = root.rstrip("/")
    rows = docs.select("index_name", *[
        F.col(f.name) if f.name in ("doc_id", "word", "word_count") else F.lit(None).cast(f.dataType).alias(f.name)
        for f in UPSERT.fields])
    loading = f"{root}/_loading/{uuid.uuid4().hex}"
    rows.hint("rebalance", "index_name").write.partitionBy("index_name").parquet(loading)
    for part in names(spark, loading):
        index = IndexStore(f"{root}/{unquote(part.partition('=')[2])}")
        index.ensure(spark)
        index.upserts.adopt(spark, f"{loading}/{part}")
