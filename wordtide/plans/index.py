"""Questions about the word indices: scans, term buckets, clouds, housekeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import cloud, index, sketches
from wordtide.session import checkpoint_root
from wordtide.sources.store import IndexStore
from wordtide.sources.tables import read_table

# Index pattern of the dashboards: every index whose name starts with this.
DASHBOARD_PATTERN = "wordidx*"
# Pattern of the main deployment's indices (live and old generations).
MAIN_PATTERN = "wordidx-*"
# The index the live chain writes to.
MAIN_INDEX = "wordidx-s000"
# Indices created for tests carry this in their name.
TEST_MARKER = "_test"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_docs")


def dashboard_docs(spark: SparkSession, tables_dir: str, pattern: str = DASHBOARD_PATTERN) -> DataFrame:
    """Documents of the indices matching the dashboard pattern."""
    return index.scan_index_pattern(_docs(spark, tables_dir), pattern)


def scan_index_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the indices matching ``wordidx-*``, duplicates kept."""
    return (index.scan_index_pattern(_docs(spark, tables_dir), MAIN_PATTERN)
            .select("index_name", "doc_id", "word", "word_count"))


def _buckets(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    return cloud.terms(cloud.keyword_guard(dashboard_docs(spark, tables_dir)), metric)


def terms_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bucket per word with the largest count over matching indices."""
    return _buckets(spark, tables_dir, "max")


def terms_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bucket per word with the summed count over matching indices."""
    return _buckets(spark, tables_dir, "sum")


def terms_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bucket per word with the number of documents holding it."""
    return _buckets(spark, tables_dir, "doc_count")


def terms_all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max, sum and document count per word side by side."""
    return cloud.terms_all_metrics(cloud.keyword_guard(dashboard_docs(spark, tables_dir)))


def dashboard_tag_cloud_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard cloud: top 50 words by largest count, with font sizes."""
    return cloud.tag_cloud(_buckets(spark, tables_dir, "max"))


def dashboard_tag_cloud_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster deployment's cloud: top 50 words by summed count."""
    return cloud.tag_cloud(_buckets(spark, tables_dir, "sum"))


def tag_cloud_doc_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cloud sized by the number of documents per word."""
    return cloud.tag_cloud(_buckets(spark, tables_dir, "doc_count"))


def top_terms_doc_count_100(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 words found in the most matching indices, ranked."""
    return cloud.ranked(_buckets(spark, tables_dir, "doc_count"), 100)


def filtered_tag_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard cloud with a saved search leaving out the test indices."""
    docs = cloud.search_filter(dashboard_docs(spark, tables_dir),
                               ~F.col("index_name").contains(TEST_MARKER))
    return cloud.tag_cloud(cloud.terms(cloud.keyword_guard(docs), "max"))


def per_index_tag_clouds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ten-word cloud per matching index, fonts scaled within each index."""
    docs = cloud.keyword_guard(dashboard_docs(spark, tables_dir))
    buckets = (docs.filter(F.col("word_count").isNotNull())
               .groupBy("index_name", "word").agg(F.max("word_count").alias("metric")))
    return cloud.tag_cloud_per_group(buckets, "index_name", 10)


def index_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogued index with its number of documents."""
    return index.doc_counts(read_table(spark, tables_dir, "index_catalog"), _docs(spark, tables_dir))


def wait_for_index_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readiness of the main index: its document count and whether it has any."""
    return index.index_readiness(_docs(spark, tables_dir), MAIN_INDEX)


def long_words_over_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed words longer than their index's keyword cap."""
    return index.long_words_over_cap(_docs(spark, tables_dir),
                                     read_table(spark, tables_dir, "index_catalog"))


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of stored counts over the dashboard indices."""
    return sketches.count_quantiles(dashboard_docs(spark, tables_dir), "word_count")


def ensure_index(spark: SparkSession, tables_dir: str,
                 names: tuple[str, ...] = (MAIN_INDEX, "wordidx-new")) -> DataFrame:
    """Make sure each named index exists before writes begin.

    A catalogued index is left as it is, with its documents.  A missing one is
    created empty and typed (``word string, word_count bigint``) in the
    session's index folder; asking again finds it and changes nothing.
    Returns ``index_name``, ``existed`` and ``n_docs`` after the call.
    """
    catalog = read_table(spark, tables_dir, "index_catalog")
    docs = _docs(spark, tables_dir)
    wanted = spark.createDataFrame([(n,) for n in names], "index_name string")
    known = (wanted.join(catalog.select("index_name", F.lit(True).alias("existed")),
                         "index_name", "left")
             .select("index_name", F.coalesce("existed", F.lit(False)).alias("existed")))
    root = f"{checkpoint_root(spark)}/wordtide/indices"
    created = []
    for row in known.filter(~F.col("existed")).collect():
        store = IndexStore(f"{root}/{row['index_name']}")
        store.ensure(spark)
        created.append(store.read(spark).select(F.lit(row["index_name"]).alias("index_name")))
    counts = docs.join(known.filter("existed"), "index_name", "left_semi").select("index_name")
    for extra in created:
        counts = counts.unionByName(extra)
    n = counts.groupBy("index_name").agg(F.count(F.lit(1)).alias("n"))
    return (known.join(n, "index_name", "left")
            .select("index_name", "existed", F.coalesce("n", F.lit(0)).cast("long").alias("n_docs")))
