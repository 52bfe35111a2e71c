"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.blocks import store


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id``, ``root``.

    ``links`` has the columns ``a`` and ``b``.  Rows with a null or with equal ids
    are ignored; ids that are their own root are left out.

    Each round hangs every id's larger neighbours on its smallest neighbour, then
    every id's smaller neighbours too (the alternating star contraction).  The
    number of links never grows and rounds grow with the logarithm of the graph's
    size.  Each round is written out, so nothing is recomputed from the start.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                               F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least(F.min("other"), F.min("id")).alias("least"))
        up = (both.where("other > id").join(least, "id")
              .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = (up.join(least, "high").where("low <> least")
                .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = store(down.union(least.select("high", "least")).distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state:
            return links.select(F.col("high").alias("id"), F.col("low").alias("root"))
        state = now
