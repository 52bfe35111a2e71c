"""A quality classifier: how well does a model of trusted text predict a document?

The model predicts each byte from the ``ORDER - 1`` bytes before it, by
interpolated Kneser-Ney smoothing with three discounts per order.  Its counts come
from all trusted text.  Each task counts the n-grams of its texts, Spark sums them
by n-gram, and joins of the summed counts (an n-gram with its context, and with
its shorter suffix) give the probabilities, order by order.

To score, a task needs the probabilities at hand.  They lie beside their sorted
n-grams, so each is found exactly and an unseen n-gram is known to be unseen.  A
table of more than ``TABLE_GRAMS`` is cut into shards by the two bytes before the
predicted one.  Spark writes each shard to the shared checkpoint folder, where the
workers load it, so the driver never holds any of it.  Each shard is joined with all
texts in a pass of its own, and a document's sums are added up.

A document's perplexity is compared with that of the trusted documents in its
language: it is rejected above a high quantile, with some slack.  A few surprising words
make a short text look poor, so ``MARGIN_BITS`` are taken off every text first.  That is
nearly all a short text has to say, and nothing to a long one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import blocks as b

ORDER = 5
TABLE_GRAMS = 16_000_000     # that a worker holds at once on average, 12 bytes each
QUANTILE = 0.99
SLACK = 1.15                 # times the quantile
SENT_IDS = 1_000_000         # of trusted documents, about 16 MB
MARGIN_BITS = 80             # that any text may take beyond its limit; a short one can't say enough


def _grams(block: b.Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the order - 1 bytes before it in its text, packed; zeros before the start."""
    data = block.data.astype(np.int64)
    place = np.arange(len(data)) - np.repeat(block.at[:-1], np.diff(block.at))
    grams = data.copy()
    for back in range(1, order):
        grams[back:] |= np.where(place[back:] >= back, data[:-back], 0) << 8 * back
    return grams, place


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's distinct n-grams with their counts, merged as they come."""
    b.let_go()
    held, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def merge() -> tuple[np.ndarray, np.ndarray]:
        grams = np.concatenate([held, *(g for g, _ in parts)])
        counts = np.concatenate([total, *(n for _, n in parts)])
        distinct, where = np.unique(grams, return_inverse=True)
        return distinct, np.bincount(where, counts, len(distinct)).astype(np.int64)

    for batch in batches:
        for block in b.blocks(batch.column(0)):
            parts.append(np.unique(_grams(block, ORDER)[0], return_counts=True))
            if len(parts) == 16:
                held, total = merge()
                parts = []
    held, total = merge()
    for first in range(0, len(held), 100_000):
        yield pa.RecordBatch.from_pydict({"gram": held[first:first + 100_000],
                                          "n": total[first:first + 100_000]})


def probabilities(texts: DataFrame) -> tuple[DataFrame, list[int]]:
    """The smoothed model of all ``text``, and its number of n-grams of each length from 0.

    The model has ``part``, ``n``, ``gram`` and ``value``.  ``part`` is "p" for the
    probability of an n-gram's last byte, and "g" for the weight that a context of
    n - 1 bytes leaves to the next shorter one.
    """
    counts = b.store(texts.select("text").mapInArrow(_count, "gram long, n long")
                     .groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):     # shorter ones count the distinct bytes before them
        by_order[order] = by_order[order + 1].groupBy(
            F.expr(f"gram & {(1 << 8 * order) - 1}L").alias("gram")).agg(F.count("*").alias("n"))
    shorter, tables, sizes = None, [], [1]
    for order in range(1, ORDER + 1):
        grams = by_order[order]
        often = {r.n: r["count"] for r in grams.where("n <= 4").groupBy("n").count().collect()}
        y = often.get(1, 0) / max(1, often.get(1, 0) + 2 * often.get(2, 0))
        cut = [min(i, max(0.1, i - (i + 1) * y * often.get(i + 1, 0) / max(1, often.get(i, 0))))
               for i in (1, 2, 3)]
        discount = (F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2]))
        context = F.shiftright("gram", 8)
        totals = grams.groupBy(context.alias("context")).agg(
            F.sum("n").alias("total"), F.sum(discount).alias("cut"))
        joined = grams.withColumn("context", context).join(totals, "context")
        if shorter is None:
            below = F.lit(1 / 256)
        else:
            joined = joined.withColumn("suffix", F.expr(f"gram & {(1 << 8 * (order - 1)) - 1}L")).join(
                shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("below")), "suffix")
            below = F.col("below")
        p = (F.col("n") - discount + F.col("cut") * below) / F.col("total")
        shorter = b.store(joined.select("gram", p.alias("p")), "probabilities")
        sizes.append(shorter.count())
        tables += [shorter.select(F.lit("p").alias("part"), F.lit(order).alias("n"), "gram",
                                  F.col("p").alias("value")),
                   totals.select(F.lit("g").alias("part"), F.lit(order).alias("n"),
                                 F.col("context").alias("gram"),
                                 (F.col("cut") / F.col("total")).alias("value"))]
    model = tables[0]
    for table in tables[1:]:
        model = model.union(table)
    return model, sizes


def _code(part: str, n: int) -> int:
    """What the keys of one part and order begin with, above the n-gram's own bits."""
    return (2 * n + (part == "g")) << 8 * ORDER


def _shard(model: DataFrame, shard: int, shards: int) -> DataFrame:
    """Keys and values of a shard; n-grams of one or two bytes are in every shard."""
    before = F.when(F.col("part") == "p", F.shiftright("gram", 8)).otherwise(F.col("gram"))
    own = (F.col("n") <= 2) | (before.bitwiseAND(0xFFFF) % shards == shard)
    code = F.coalesce(*(F.when((F.col("part") == part) & (F.col("n") == n), F.lit(_code(part, n)))
                        for part in "pg" for n in range(1, ORDER + 1)))
    return model.where(own).select((code + F.col("gram")).alias("key"),
                                   F.col("value").cast("float").alias("value"))


def _load(*files: str) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a shard and their values."""
    opened = []
    for file in files:
        system, path = fs.FileSystem.from_uri(file)
        opened.append(pq.ParquetFile(path, filesystem=system))
    size = sum(file.metadata.num_rows for file in opened)
    keys, values, at = np.empty(size, np.int64), np.empty(size, np.float32), 0
    for file in opened:                  # batch by batch, so the table is never there twice
        for batch in file.iter_batches():
            part = slice(at, at + len(batch))
            keys[part], values[part], at = batch.column("key"), batch.column("value"), part.stop
    return keys, values


def _find(table: tuple[np.ndarray, np.ndarray], part: str, n: int, grams: np.ndarray) -> np.ndarray:
    """The value of each n-gram, 0 for those that the model does not have."""
    keys, values = table
    if not len(keys):
        return np.zeros(len(grams), np.float32)
    wanted = grams + _code(part, n)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], np.float32(0))


def _bits(block: b.Block, table: tuple[np.ndarray, np.ndarray], shard: int, shards: int) -> np.ndarray:
    """The bits it takes to predict each text's bytes, as far as they belong to the shard."""
    grams, _ = _grams(block, ORDER)
    own = (grams >> 8 & 0xFFFF) % shards == shard
    distinct, where = np.unique(grams[own], return_inverse=True)
    left = np.arange(len(distinct))            # n-grams that are not known yet
    chance = np.ones(len(distinct), np.float32)
    weight = np.ones(len(distinct), np.float32)
    for order in range(ORDER, 0, -1):
        gram = distinct[left] & (1 << 8 * order) - 1
        found = _find(table, "p", order, gram)
        known = found > 0
        chance[left[known]] = weight[left[known]] * found[known]
        left, gram = left[~known], gram[~known]
        if not len(left):
            break
        leave = _find(table, "g", order, gram >> 8)
        weight[left] *= np.where(leave > 0, leave, 1)
    chance[left] = weight[left] / 256
    bits = np.zeros(len(grams) + 1)
    bits[1:][own] = -np.log2(np.maximum(chance, 1e-12))[where]
    bits = np.cumsum(bits)
    return bits[block.at[1:]] - bits[block.at[:-1]]


def perplexities(docs: DataFrame, model: DataFrame, sizes: list[int]) -> DataFrame:
    """Per document ``doc_id``, ``lang``, ``size`` in bytes, ``text_hash`` and ``perplexity`` per byte."""
    shards = ceil((sum(sizes[1:]) + sum(sizes[:-1])) / TABLE_GRAMS)

    def score_with(files: tuple[str, ...], shard: int):
        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = b.held(_load, *files)
            for batch in batches:
                for block in b.blocks(batch.column(3)):
                    part = batch.slice(block.first, block.size)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part.column(0), "lang": part.column(1), "code": part.column(2),
                        "size": np.diff(block.at),
                        "bits": _bits(block, table, shard, shards)})
        return score

    sums = None
    for shard in range(shards):
        # Part files are numbered in the order of their keys.
        files = tuple(sorted(b.store(_shard(model, shard, shards).orderBy("key"), "shard").inputFiles()))
        own = b.store(docs.select("doc_id", "lang", F.xxhash64("text").alias("code"), "text").mapInArrow(
            score_with(files, shard), "doc_id long, lang string, code long, size long, bits double"), "bits")
        sums = own if sums is None else sums.union(own)
    if shards > 1:       # equal rows have equal sums, and each gets its own row back
        times = F.count("*") / shards
        sums = (sums.groupBy("doc_id", "lang", "code", "size")
                .agg((F.sum("bits") / times).alias("bits"), times.cast("int").alias("times"))
                .withColumn("time", F.explode(F.sequence(F.lit(1), "times"))))
    return sums.select("doc_id", "lang", "size", F.col("code").alias("text_hash"),
                       F.pow(F.lit(2.0), F.col("bits") / F.greatest("size", F.lit(1))).alias("perplexity"))


def _texts_of(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The texts of the trusted documents.

    Up to ``SENT_IDS`` ids are sent to all tasks, so that no text is shuffled.  Of more,
    a filter of fixed size goes ahead, and the join is left to Spark.
    """
    texts = docs.where("text <> ''").select("doc_id", "text")
    if trusted.count() <= SENT_IDS:
        return texts.join(F.broadcast(trusted), "doc_id")
    bits = b.id_filter(trusted)
    likely = F.arrow_udf(lambda ids: pa.array(
        b.maybe_in(bits, ids.fill_null(0).to_numpy(zero_copy_only=False))), "boolean")
    return texts.where(likely("doc_id")).join(trusted, "doc_id")


def quality(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE,
            slack: float = SLACK) -> DataFrame:
    """Judge each document by a model of the trusted ones.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``trusted`` lists the
    ``doc_id`` of documents known to be good.  Other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``lang``, ``perplexity``, ``limit`` (that of
    its language, or of all trusted documents where the language has none),
    ``kept`` and ``text_hash``.  The limit applies to the perplexity that is left without
    ``MARGIN_BITS`` of the text's bits.  Empty and null texts are rejected; everything
    else is kept when there are no trusted documents.
    """
    trusted = b.store(trusted.select("doc_id").where("doc_id is not null").distinct(), "trusted")
    scored = perplexities(docs, *probabilities(_texts_of(docs, trusted)))
    judged = F.col("perplexity") / F.pow(F.lit(2.0), F.lit(MARGIN_BITS) / F.greatest("size", F.lit(1)))
    limits = (scored.where("size > 0").join(trusted, "doc_id").cube("lang")
              .agg((F.percentile_approx(judged, F.lit(quantile), F.lit(10_000)) * slack)
                   .alias("limit"), F.grouping("lang").alias("overall")))
    # One row per language.
    own = limits.where("overall = 0").select(F.col("lang").alias("l"), F.col("limit").alias("own"))
    overall = limits.where("overall = 1").select(F.col("limit").alias("all"))
    limit = F.coalesce("own", "all", F.lit(float("inf")))
    return (scored.join(F.broadcast(own), F.col("lang").eqNullSafe(F.col("l")), "left")
            .join(F.broadcast(overall), F.lit(True), "left")
            .select("doc_id", "lang", "perplexity", limit.alias("limit"),
                    ((F.col("size") > 0) & (judged <= limit)).alias("kept"), "text_hash"))


def without_poor_texts(docs: DataFrame, trusted: DataFrame, **options) -> DataFrame:
    """The documents that ``quality`` keeps, columns as they were.

    Each row is judged by its own text, also where rows share an id or have none.
    """
    own_id, own_text = b.unused("own_id", docs), b.unused("own_text", docs)
    poor = quality(docs, trusted, **options).where("not kept").select(
        F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_text)).distinct()
    return docs.join(poor, docs["doc_id"].eqNullSafe(F.col(own_id))
                     & (F.xxhash64(docs["text"]) == F.col(own_text)), "left_anti")
