"""Prefix sums over a linked list that is spread over many machines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.blocks import store

LAST_LINKS = 20_000          # a list this short is walked in one task


def _walk(weights: list[str]):
    """Follow a whole list from its head, summing up on the way."""
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        links = pd.concat(parts).set_index("id")
        after, own = links["next"].to_dict(), {w: links[w].to_dict() for w in weights}
        place = next(iter(links.index.difference(links["next"])))
        rows, sums = [], [0] * len(weights)
        while place is not None:
            rows.append((place, *sums))
            sums = [s + own[w][place] for s, w in zip(sums, weights)]
            place = after[place]
        yield pd.DataFrame(rows, columns=["id", *weights])
    return run


def sums_before(links: DataFrame, weights: list[str]) -> DataFrame:
    """For each element of a list, the sums of the weights of all elements before it.

    ``links`` has a string ``id``, the id of the ``next`` element (null for the last
    one) and whole-number weights; every element but the first is the next of exactly
    one other.  Returns ``id`` and the sums under the names of the weights.

    In each round every element draws a side by its id.  An element on one side takes
    up the next one if that is on the other side, with its weights, so about a quarter
    of all elements leave the list, and the work of all rounds together stays in
    proportion to the list.  When ``LAST_LINKS`` are left, one task walks them.  Then
    the rounds are undone in turn: an element that was taken up comes right behind what
    its taker held by then.  Each round is written out, so a lost executor costs one
    round at most.
    """
    columns = ["id", "next", *weights]
    taken_up = []
    links = store(links.select(columns), "list")
    while links.count() > LAST_LINKS:
        turn = len(taken_up)
        side = lambda of: F.xxhash64(F.lit(turn), of).bitwiseAND(1)
        taker = F.col("next").isNotNull() & (side("id") == 0) & (side("next") == 1)
        takers = links.where(taker).select([F.col(c).alias(f"t_{c}") for c in columns])
        met = links.where(side("id") == 1).join(takers, F.col("id") == F.col("t_next"), "left")
        longer = F.struct(F.col("t_id").alias("id"), "next", *[
            (F.col(f"t_{w}") + F.col(w)).alias(w) for w in weights], F.lit(None).cast("string").alias("behind"))
        gone = F.struct("id", F.lit(None).cast("string").alias("next"),
                        *[F.col(f"t_{w}").alias(w) for w in weights], F.col("t_id").alias("behind"))
        same = F.struct(*columns, F.lit(None).cast("string").alias("behind"))
        after = met.select(F.explode(F.when(F.col("t_id").isNull(), F.array(same))
                                     .otherwise(F.array(longer, gone))).alias("e")).select("e.*")
        rest = links.where((side("id") == 0) & ~taker).withColumn("behind", F.lit(None).cast("string"))
        after = store(after.unionByName(rest), "list")
        taken_up.append(after.where("behind is not null"))
        links = after.where("behind is null").select(columns)
    schema = "id string, " + ", ".join(f"{w} long" for w in weights)
    sums = store(links.coalesce(1).mapInPandas(_walk(weights), schema), "sums")
    for gone in reversed(taken_up):
        takers = sums.select(F.col("id").alias("behind"), *[F.col(w).alias(f"t_{w}") for w in weights])
        found = gone.join(takers, "behind").select(
            "id", *[(F.col(w) + F.col(f"t_{w}")).alias(w) for w in weights])
        sums = store(sums.unionByName(found), "sums")
    return sums
