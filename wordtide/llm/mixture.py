"""Mix sources to target shares by Pareto order sampling.

Each source gets a target number of words.  A document's expected copies are its
source's target over the source's size, times its own preference if one is
given.  The whole part is certain: everybody gets it.  For the fraction p that
is left, documents are ranked by random odds over inclusion odds,

    (u / (1 - u)) / (p / (1 - p)),        u uniform in (0, 1) from the document's id,

and taken from the smallest rank on until the source's target is met.  This draws
a sample of fixed size in which each document's chance is close to its p.

A source may hold most of the table, so ranks are not sorted in one task: sizes
are summed per slice of the rank scale, and only the slice in which the target is
met is sorted.  The sums hold ``SLICES`` rows per source at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.blocks import store, unused

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_copies`` times its own.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources take
    the weights in turn, ordered by code point, null last.  What a full source
    cannot take is shared among the others by weight.  Adds ``target``.

    A common level L gives each source min(cap, weight * L).  Sources fill up in
    the order of cap / weight.  Setting the first k aside as full leaves the level
    (total - their caps) / (weight of the rest), which is highest for the right k.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(max_copies))
    fill = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    everyone = Window.partitionBy()
    full = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(0, Window.unboundedFollowing)
    levels = (weighted.withColumn("cap", cap).withColumn("fills_at", cap / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everyone)
                                    - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
                          / F.sum("weight").over(rest)))
    level = F.max("level").over(everyone)
    return levels.select("source", "source_size", F.least(
        "cap", F.col("weight") * level).alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
            seed: int = 0, preference: str | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored,
    except ``preference`` if named: a positive number that makes a document
    likelier than others of its source (null: 1).  Returns one row per input row:
    ``doc_id``, ``text_hash``, ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (0 to ``max_copies``).  The same table gives the same mix in every
    run.  Documents without words have size 0 and are taken as often as their
    source's whole part says.
    """
    liking = F.col(preference).cast("double") if preference else F.lit(1.0)
    sizes = store(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"),
        F.greatest(F.coalesce(liking, F.lit(1.0)), F.lit(1e-6)).alias("liking")), "mixture")
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("liking")).alias("liked_size"))
    targets = source_targets(per_source.select("source", "source_size"), weights, max_copies)
    plan = targets.join(per_source.select(F.col("source").alias("s"), "liked_size"),
                        F.col("source").eqNullSafe(F.col("s"))).drop("s")
    # One row per source; Spark broadcasts it where it is small.
    rows = sizes.withColumnRenamed("source", "s").join(
        plan, F.col("s").eqNullSafe(F.col("source"))).drop("s")

    expected = F.least(F.lit(float(max_copies)), F.coalesce(
        F.col("target") * F.col("liking") / F.nullif("liked_size", F.lit(0.0)), F.lit(0.0)))
    whole = F.least(F.floor(expected + 1e-9), F.lit(max_copies))
    chance = F.least(F.greatest(F.col("expected") - F.col("whole"), F.lit(1e-9)), F.lit(1 - 1e-9))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    ranked = (rows.withColumn("expected", expected).withColumn("whole", whole)
              .withColumn("rank", odds / (1 + odds))
              .withColumn("rank", F.when(F.col("whole") < max_copies, F.col("rank")))
              .withColumn("slice", F.floor(F.col("rank") * SLICES)))

    # Words still wanted after the whole copies, and the slice in which they are reached.
    sums = ranked.groupBy("source", "slice").agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"),
        F.first("target").alias("target"))
    source = Window.partitionBy("source")
    upto = source.orderBy(F.asc_nulls_last("slice")).rowsBetween(Window.unboundedPreceding, -1)
    cuts = (sums.withColumn("wanted", F.col("target") - F.sum("certain").over(source))
            .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
            .where(F.col("slice").isNotNull())
            .where((F.col("before") < F.col("wanted"))
                   & (F.col("before") + F.col("words") >= F.col("wanted")))
            .groupBy(F.col("source").alias("s")).agg(
                F.min("slice").alias("cut"), F.min_by("before", "slice").alias("before"),
                F.min_by("wanted", "slice").alias("wanted")))
    # A source that falls short even with everyone taken has no cut: it takes them all.
    short = (sums.groupBy(F.col("source").alias("z")).agg(
        (F.max("target") - F.sum("certain")
         > F.sum(F.when(F.col("slice").isNotNull(), F.col("words")))).alias("short")))
    marked = (ranked.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
              .join(short, F.col("source").eqNullSafe(F.col("z")), "left").drop("z"))
    at_cut = F.col("slice") == F.col("cut")
    in_slice = Window.partitionBy("source", F.when(at_cut, F.lit(-1)).otherwise(
        F.xxhash64("doc_id", "text_hash"))).orderBy("rank", "doc_id", "text_hash")
    inside = F.coalesce(F.sum("size").over(
        in_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The document at the cut is taken if that comes nearer to the target.
    near = F.col("before") + inside + F.col("size") / 2 <= F.col("wanted")
    extra = (F.when(F.col("rank").isNull(), F.lit(False))
             .when(F.col("cut").isNull(), F.coalesce("short", F.lit(False)))
             .when(at_cut, near).otherwise(F.col("slice") < F.col("cut")))
    return marked.withColumn("extra", extra).select(
        "doc_id", "text_hash", "size", "source_size", "target",
        (F.col("whole") + F.col("extra").cast("long")).cast("int").alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with their columns: each as often as ``mixture`` says.

    Equal rows are each taken that often.  Rows without an id or a text are mixed
    like all others.
    """
    own_id, own_text, times = (unused(name, docs) for name in ("own_id", "own_text", "times"))
    copies = (mixture(docs, **options).groupBy(F.col("doc_id").alias(own_id),
                                               F.col("text_hash").alias(own_text))
              .agg(F.max("copies").alias(times)).where(F.col(times) > 0))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(F.col(own_id))
                      & (F.xxhash64(docs["text"]) == F.col(own_text)))
            .withColumn(own_text, F.explode(F.sequence(F.lit(1), F.col(times))))
            .select([docs[c] for c in docs.columns]))
