"""Term buckets, top terms and tag clouds over word indices.

A dashboard cloud is a terms aggregation: one bucket per exact word with a
metric (the largest count, the summed count or the number of documents), the
buckets with the highest metric, and a font size scaled linearly between the
smallest and largest kept metric.  Ties go to the word that sorts first by
code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.text import code_points
from wordtide.operators.index import DEFAULT_KEYWORD_CAP

# Cloud defaults: bucket count and font range of the dashboard.
CLOUD_SIZE = 50
MIN_FONT = 18.0
MAX_FONT = 72.0

METRICS = ("max", "sum", "doc_count")


def keyword_guard(docs: DataFrame, cap: int = DEFAULT_KEYWORD_CAP) -> DataFrame:
    """Leave out null words and words too long for term buckets.

    Such documents stay stored and counted; they only get no bucket.
    """
    return docs.filter(F.col("word").isNotNull() & (code_points("word") <= cap))


def search_filter(docs: DataFrame, where: Column | str | None = None) -> DataFrame:
    """The saved search of a dashboard, applied before bucketing (none by default)."""
    return docs if where is None else docs.filter(where)


def terms(docs: DataFrame, metric: str = "max") -> DataFrame:
    """``word``, ``metric``: one bucket per exact word.

    ``max`` and ``sum`` ignore documents without a count; ``doc_count`` counts
    every document of the word.
    """
    if metric == "doc_count":
        return docs.groupBy("word").agg(F.count(F.lit(1)).alias("metric"))
    counted = docs.filter(F.col("word_count").isNotNull())
    if metric == "max":
        return counted.groupBy("word").agg(F.max("word_count").alias("metric"))
    if metric == "sum":
        return counted.groupBy("word").agg(F.sum("word_count").cast("long").alias("metric"))
    raise ValueError(f"metric must be one of {METRICS}")


def terms_max(docs: DataFrame) -> DataFrame:
    """One bucket per word with its largest count."""
    return terms(docs, "max")


def terms_sum(docs: DataFrame) -> DataFrame:
    """One bucket per word with its summed count."""
    return terms(docs, "sum")


def terms_doc_count(docs: DataFrame) -> DataFrame:
    """One bucket per word with the number of its documents."""
    return terms(docs, "doc_count")


def terms_all_metrics(docs: DataFrame) -> DataFrame:
    """Largest, summed and document count side by side, in one aggregate."""
    return docs.groupBy("word").agg(
        F.max("word_count").alias("max_count"),
        F.sum("word_count").cast("long").alias("sum_count"),
        F.count(F.lit(1)).alias("doc_count"))


def top_terms(buckets: DataFrame, size: int = CLOUD_SIZE, metric: str = "metric") -> DataFrame:
    """The ``size`` buckets with the highest metric; ties to the first word.

    Ordering plus limit plans as a per-task top-k followed by a merge, so no
    full sort and no single task sees all buckets.
    """
    return buckets.orderBy(F.col(metric).desc(), F.col("word").asc()).limit(size)


def font_size(metric: Column, lo: Column, hi: Column,
              min_font: float = MIN_FONT, max_font: float = MAX_FONT) -> Column:
    """Linear scale from metric to font size; the largest font when all are equal."""
    span = F.try_divide((metric - lo).cast("double") * F.lit(max_font - min_font),
                        (hi - lo).cast("double"))
    return F.coalesce(F.lit(min_font) + span, F.lit(max_font))


def tag_cloud(buckets: DataFrame, size: int = CLOUD_SIZE,
              min_font: float = MIN_FONT, max_font: float = MAX_FONT) -> DataFrame:
    """``word``, ``metric``, ``font_size`` of the top ``size`` buckets.

    The range is taken over the kept rows only (at most ``size`` of them).
    """
    top = top_terms(buckets, size)
    everything = Window.partitionBy()
    scaled = font_size(F.col("metric"), F.min("metric").over(everything),
                       F.max("metric").over(everything), min_font, max_font)
    # The kept rows sit in one partition here, so this is their full order.
    return (top.select("word", "metric", scaled.alias("font_size"))
            .sortWithinPartitions(F.col("metric").desc(), F.col("word").asc()))


def ranked(buckets: DataFrame, size: int, metric: str = "metric") -> DataFrame:
    """``rank`` 1..size, ``word``, metric of the top buckets."""
    w = Window.orderBy(F.col(metric).desc(), F.col("word").asc())
    top = top_terms(buckets, size, metric)
    return (top.select(F.row_number().over(w).alias("rank"), "word", metric)
            .sortWithinPartitions("rank"))


def top_per_group(buckets: DataFrame, group: str, size: int,
                  metric: str = "metric") -> DataFrame:
    """The ``size`` best buckets of every group, with ``rank`` 1..size.

    A row-number filter lets Spark keep only ``size`` rows per group in each
    task before the shuffle by group, so a group holding most of the rows
    does not pile up in one task.
    """
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(), F.col("word").asc())
    return (buckets.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= size))


def distinctive_terms(counts: DataFrame, group: str) -> DataFrame:
    """Words that a group uses more than the rest does, with their log-likelihood ``score``.

    ``counts`` has ``group``, ``word`` and ``word_count``.  With a and b the word's count in
    the group and elsewhere, and c and d all words there and elsewhere, the score is
    2 * (a * ln(a / e) + b * ln(b / f)), where e and f are the counts expected if the word
    were spread evenly.  What lies elsewhere is the total less the group's own, so no group
    is joined with the others.
    """
    per_word = counts.groupBy("word").agg(F.sum("word_count").alias("in_all"))
    per_group = counts.groupBy(group).agg(F.sum("word_count").alias("own_words"))
    all_words = per_group.agg(F.sum("own_words").alias("n")).scalar()
    a, c = F.col("word_count").cast("double"), F.col("own_words").cast("double")
    b, d = F.col("in_all") - a, all_words - c
    expected = c * (a + b) / (c + d)
    elsewhere = d * (a + b) / (c + d)
    score = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / elsewhere)).otherwise(0.0))
    return (counts.join(per_word, "word").join(per_group, group)
            .filter(a * d > b * c).select(group, "word", "word_count", score.alias("score")))


def tag_cloud_per_group(buckets: DataFrame, group: str, size: int,
                        min_font: float = MIN_FONT, max_font: float = MAX_FONT) -> DataFrame:
    """One cloud per group: its top ``size`` buckets with fonts scaled per group."""
    top = top_per_group(buckets, group, size)
    g = Window.partitionBy(group)
    scaled = font_size(F.col("metric"), F.min("metric").over(g), F.max("metric").over(g),
                       min_font, max_font)
    return top.select(group, "word", "metric", scaled.alias("font_size"))
