"""How do quality filters interact when they run one after another?

A document that fails two filters is removed by whichever comes first, so what a
filter is worth depends on its place.  The audit tells, for every order of the
filters and every step, what the step removes, what it would have removed had an
earlier one not been there, and which labelled documents it costs.

A document matters only through the set of filters it fails, a mask of five bits,
so documents are counted by mask first: at most 32 cells a part, whatever the size
of the table.  Each cell is folded across the array of all orders into one weighted
struct per order and step, and the structs of a part's cells are added up element
by element.

The last filter rejects copies: every document whose text an earlier one has.  Copies
share a text and with it all other bits, so they are counted by text and part, and
only the first document of a text is told from the rest.  No task sees all copies.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = "ABCDE"
COPY = 1 << LETTERS.index("E")
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKS = "[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_NO_ID = (1 << 63) - 1       # rows without an id come after all others


def with_failed_filters(docs: DataFrame) -> DataFrame:
    """Add ``mask``, the bits of the filters A to D that each ``text`` fails.

    Words lie between ASCII white space.  They are a column of their own on the way,
    so that Spark splits each text once.
    """
    text = spaced = F.col("text")
    for space in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    split = docs.withColumn("words", F.array_remove(F.split(spaced, " "), ""))
    sizes = split.withColumn("n_words", F.size("words")).withColumn(
        "n_distinct", F.size(F.array_distinct("words")))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    fails = (F.col("n_words") < MIN_WORDS,
             100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
             100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text),
             text.rlike(MARKS))
    mask = sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))
    return sizes.withColumn("mask", mask).drop("words", "n_words", "n_distinct")


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask``, and the documents with it: ``n``, ``good`` and ``toxic`` ones."""
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = with_failed_filters(texts).select(
        "doc_id", "part", "mask", F.unhex(F.md5("text")).alias("digest")).join(known, "doc_id", "left")
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    place = F.coalesce("doc_id", F.lit(_NO_ID)).alias("id")
    # One row per document, text and part, then one per text and part.
    single = rows.groupBy("digest", "part", "mask", place).agg(F.count("*").alias("n"), *sums)
    copies = single.groupBy("digest", "part", "mask").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")],
        F.min(F.struct("id", "n", "good", "toxic")).alias("first")).withColumn(
        "is_first", F.col("first.id") == F.min("first.id").over(Window.partitionBy("digest")))
    spared = {c: F.when(F.col("is_first"), F.col(f"first.{c}")).otherwise(0)
              for c in ("n", "good", "toxic")}
    split = copies.select("part", F.explode(F.array(
        F.struct("mask", *[v.alias(c) for c, v in spared.items()]),
        F.struct((F.col("mask") + COPY).alias("mask"),
                 *[(F.col(c) - v).alias(c) for c, v in spared.items()]))).alias("cell"))
    return split.select("part", "cell.*").groupBy("part", "mask").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def _step(cell: Column, bit: Column, earlier: Column) -> Column:
    """What one step does to the documents of a cell, after the filters in ``earlier``."""
    mask, nothing = cell["mask"], F.lit(0).cast("long")
    fails = mask.bitwiseAND(bit) > 0
    reached = mask.bitwiseAND(earlier) == 0
    count = lambda condition, of="n": F.when(condition, cell[of]).otherwise(nothing)
    # A document is removed by the first of its k failed filters: each one in 1 / k of all orders.
    fair = cell["n"] * (factorial(len(LETTERS)) / F.bit_count(mask)).cast("long")
    return F.struct(*[value.alias(name) for name, value in zip(COUNTS, (
        count(~fails & reached), count(fails & reached), count(fails & ~reached), count(mask == bit),
        count(fails & reached, "good"), count(fails & reached, "toxic"),
        F.when(fails, fair).otherwise(nothing)))])


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step, for all orders of the filters.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``.  Other columns are ignored.  The filters reject

    - A: texts of fewer than 50 words;
    - B: texts of which under 65 % of the words are distinct;
    - C: texts of which over 5 % of the characters are capitals A-Z;
    - D: texts with any of the characters ``#$%&*|``;
    - E: texts that a document with a smaller id has too, in any source.

    Returns one row per ``part`` (a source), ``filter_order`` and ``step`` (from 1)
    with the number of documents that are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter, but are gone already) and ``unique_fails``
    (they fail no other filter), the documents labelled good and toxic that it
    removes, and ``shapley``: what its filter removes, summed over all orders.

    A null text is empty and a null source the part "".  Rows that share an id are
    no copies of each other; rows without an id come after all others.  An id with
    several labels has the higher ones.  An empty table has no parts.
    """
    orders = list(permutations(LETTERS))
    bits = F.lit([[1 << LETTERS.index(letter) for letter in order] for order in orders])
    fold = lambda cell: F.flatten(F.transform(bits, lambda order: F.transform(
        order, lambda bit, place: _step(cell, bit, F.aggregate(
            F.slice(order, F.lit(1), place), F.lit(0), lambda seen, one: seen.bitwiseOR(one))))))
    add = lambda left, right: F.zip_with(left, right, lambda x, y: F.struct(
        *[(x[name] + y[name]).alias(name) for name in COUNTS]))
    zeros = F.array_repeat(F.struct(*[F.lit(0).cast("long").alias(name) for name in COUNTS]),
                           len(orders) * len(LETTERS))
    cells = mask_cells(docs, labels).groupBy("part").agg(      # 32 at most
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    merged = cells.select("part", F.posexplode(F.aggregate(
        "cells", zeros, lambda total, cell: add(total, fold(cell)))).alias("place", "counts"))
    names = F.lit(["".join(order) for order in orders])
    return merged.select(
        "part", F.element_at(names, F.expr(f"place div {len(LETTERS)} + 1").cast("int")).alias("filter_order"),
        (F.col("place") % len(LETTERS) + 1).cast("int").alias("step"), "counts.*")
