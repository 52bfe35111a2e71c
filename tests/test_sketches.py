"""Sketch accuracy on generated word streams with a very hot word.

The words are generated for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from wordtide.operators import sketches


def _words(spark, n: int, distinct: int, partitions: int = 16):
    ids = spark.range(0, n, numPartitions=partitions)
    # A third of all words is one hot word; the rest follow a steep power law.
    rank = F.floor(F.pow(F.rand(seed=3), F.lit(4)) * distinct).cast("long")
    word = (F.when(F.col("id") % 3 == 0, F.lit("hot"))
            .otherwise(F.concat(F.lit("w"), rank.cast("string"))))
    return ids.select(word.alias("word"))


def test_heavy_hitters_guarantees(spark):
    words = _words(spark, 300_000, 50_000).cache()
    try:
        counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()
        exact = {r["word"]: r["n"] for r in counted}
        n = sum(exact.values())
        got = {r["word"]: r["estimated_count"] for r in sketches.heavy_hitters(words).collect()}
        for w, c in exact.items():
            if c >= 0.005 * n:
                assert w in got, w
            if c < 0.0025 * n:
                assert w not in got, w
        for w, est in got.items():
            assert abs(est - exact[w]) <= 0.001 * n
        assert "hot" in got
    finally:
        words.unpersist()


def test_vocabulary_estimate_within_two_percent(spark):
    words = spark.range(0, 400_000, numPartitions=8).select(
        F.concat(F.lit("w"), (F.col("id") % 180_000).cast("string")).alias("word"))
    row = sketches.approx_vocabulary(words).first()
    assert row["n_tokens"] == 400_000
    assert abs(row["n_words_estimate"] - 180_000) <= 0.02 * 180_000


def test_quantiles_pick_input_values(spark):
    values = spark.range(1, 100_001, numPartitions=8).select(
        (F.col("id") % 1000 + F.when(F.col("id") % 97 == 0, 100_000).otherwise(0)).alias("c"))
    rows = sketches.count_quantiles(values, "c").collect()
    assert [r["p"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    ordered = sorted(r["c"] for r in values.collect())
    n = len(ordered)
    for r in rows:
        positions = [i for i, v in enumerate(ordered) if v == r["value"]]
        assert positions and min(abs(i - r["p"] * n) for i in positions) <= 0.005 * n
