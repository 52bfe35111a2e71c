"""Bounded-memory summaries: distinct words, heavy hitters and quantiles.

These answer sizing questions without holding every word: a HyperLogLog
register set for the vocabulary size, a frequent-items sketch for the heaviest
words and a quantile sketch for how skewed the counts are.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the HyperLogLog register count for the distinct-word estimate:
# 2^16 registers give a relative standard error of about 0.4%.
DISTINCT_LG_K = 16
# Words tracked per task by the frequent-items sketch; its error falls with their number.
HEAVY_COUNTERS = 10_000
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_vocabulary(words: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row: exact ``n_tokens`` and estimated ``n_words`` (distinct words).

    Each task builds a HyperLogLog sketch of its words (a few tens of KB
    whatever the vocabulary) and the sketches are merged.
    """
    return words.agg(F.count(F.lit(1)).alias("n_tokens"),
                     F.hll_sketch_agg("word", lg_k).alias("sketch")).select(
        "n_tokens", F.hll_sketch_estimate("sketch").cast("long").alias("n_words_estimate"))


def heavy_hitters(words: DataFrame, report_share: float = 0.005,
                  drop_share: float = 0.0025, counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Words holding at least ``report_share`` of all words, with estimated counts.

    One pass over the words with Spark's frequent-items sketch, which tracks
    ``counters`` words per task.  A word is reported when its estimate reaches the
    midpoint between ``drop_share`` and ``report_share``; at most 2 / (their sum)
    words can, and all of those are asked for.
    """
    least = (report_share + drop_share) / 2
    top = F.expr(f"approx_top_k(word, {ceil(1 / least) + 1}, {counters})")
    return (words.agg(top.alias("top"), F.count("word").alias("total"))
            .select(F.inline("top"), "total")
            .where(F.col("count") >= F.col("total") * F.lit(least))
            .select(F.col("item").alias("word"), F.col("count").alias("estimated_count")))


def count_quantiles(values: DataFrame, column: str,
                    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``p``, ``value``: approximate quantiles; each value is an input value."""
    qs = F.percentile_approx(column, list(probabilities), accuracy)
    return (values.filter(F.col(column).isNotNull())
            .agg(qs.alias("q"))
            .select(F.explode(F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"),
                F.col("q").alias("value"))).alias("z"))
            .select(F.col("z.p").alias("p"), F.col("z.value").cast("long").alias("value")))
