"""Word indices: scans over index name patterns, upserts and housekeeping.

An index holds one document per word (the word is the document id).  Several
indices can be read as one table through a name pattern, keeping every
document, so the same word may appear once per index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import code_points

# Words longer than this many code points get no term bucket by default.
DEFAULT_KEYWORD_CAP = 256


def glob_to_like(pattern: str, escape: str = "\\") -> str:
    """A name pattern where ``*`` is any run of characters, as a LIKE pattern."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch in ("%", "_", escape):
            out.append(escape + ch)
        else:
            out.append(ch)
    return "".join(out)


def scan_index_pattern(docs: DataFrame, pattern: str) -> DataFrame:
    """Documents of every index whose name matches ``pattern`` (``*`` wildcard).

    The pattern becomes a LIKE filter; a literal prefix is pushed to the scan.
    """
    return docs.filter(F.col("index_name").like(glob_to_like(pattern)))


def index_documents(docs: DataFrame, index_name: str) -> DataFrame:
    """Documents of exactly one index."""
    return docs.filter(F.col("index_name") == index_name)


def index_count(docs: DataFrame) -> DataFrame:
    """One row: the number of documents (the vocabulary size) and whether any exist."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs")).select(
        "n_docs", (F.col("n_docs") > 0).alias("has_data"))


def doc_counts(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """``index_name``, ``n_docs``, ``has_data`` for every catalogued index."""
    counts = docs.groupBy("index_name").agg(F.count(F.lit(1)).alias("n"))
    joined = catalog.select("index_name").join(counts, "index_name", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select("index_name", n.alias("n_docs"), (n > 0).alias("has_data"))


def index_readiness(docs: DataFrame, index_name: str) -> DataFrame:
    """One row: the document count of ``index_name`` and whether it has any."""
    n = F.count(F.lit(1)).cast("long")
    return (index_documents(docs, index_name)
            .agg(n.alias("n_docs"))
            .select(F.lit(index_name).alias("index_name"), "n_docs",
                    (F.col("n_docs") > 0).alias("has_data")))


def long_words_over_cap(docs: DataFrame, catalog: DataFrame,
                        default_cap: int = DEFAULT_KEYWORD_CAP) -> DataFrame:
    """Documents whose word is longer than their index's keyword cap."""
    caps = catalog.select("index_name", "keyword_cap")
    joined = docs.filter(F.col("word").isNotNull()).join(caps, "index_name", "left")
    cap = F.coalesce(F.col("keyword_cap"), F.lit(default_cap)).cast("int")
    length = code_points("word").cast("int")
    return (joined.select("index_name", "doc_id", length.alias("word_length"), cap.alias("cap"))
            .filter(F.col("word_length") > F.col("cap")))


def upsert(index_docs: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or wholly replace the document of each updated word.

    ``index_docs`` has ``doc_id``, ``word``, ``word_count``; ``updates`` has
    one row per ``word``.  An update replaces the document whose id equals its
    word, or adds one; every other document stays, and nothing is deleted.
    """
    u = updates.select(F.col("word").alias("u_word"), F.col("word_count").alias("u_count"))
    d = index_docs.select("doc_id", "word", "word_count")
    joined = d.join(u, d["doc_id"] == u["u_word"], "full_outer")
    hit = F.col("u_word").isNotNull()
    return joined.select(
        F.when(hit, F.col("u_word")).otherwise(F.col("doc_id")).alias("doc_id"),
        F.when(hit, F.col("u_word")).otherwise(F.col("word")).alias("word"),
        F.when(hit, F.col("u_count")).otherwise(F.col("word_count")).alias("word_count"))


def drift(stored: DataFrame, implied: DataFrame) -> DataFrame:
    """Words whose stored count differs from the implied one, or that one side lacks."""
    s = stored.select(F.col("word"), F.col("word_count").alias("stored_count"),
                      F.lit(True).alias("in_stored"))
    i = implied.select(F.col("word"), F.col("word_count").alias("implied_count"),
                       F.lit(True).alias("in_implied"))
    joined = s.join(i, "word", "full_outer")
    differs = (F.col("in_stored").isNull() | F.col("in_implied").isNull()
               | F.col("stored_count").isNull()
               | ~F.col("stored_count").eqNullSafe(F.col("implied_count")))
    return joined.filter(differs).select("word", "stored_count", "implied_count")
