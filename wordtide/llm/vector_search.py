"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut into two halves and each half is quantised on its own, so K
centroids a side give K * K cells.  An inner product is the sum over the halves:
a query ranks the centroids of each side once, and a heap then yields the pairs in
the order of their sum without ranking all cells.  It stops when the cells reached
hold the wanted share of all vectors.  Those are scored exactly.

Cells are dealt out by their first centroid, and further into blocks of bounded
size, so a crowded region is spread over many tasks.  Of equal vectors only the
smallest ids can appear in a result; the others are set aside first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 20_000              # vectors that the centroids are fitted on
CENTROIDS = 64               # a side
SHARE = 0.5                  # of all vectors, to be scored for each query
BLOCK = 8_192                # vectors or queries that meet in one block
NEIGHBOURS = 20


def _fit(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means, from a fixed start."""
    points = np.unique(points, axis=0)
    random = np.random.default_rng(0)
    centres = points[random.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for i in range(len(centres)):
            if (mine := nearest == i).any():
                centres[i] = points[mine].mean(0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(
        len(vectors), -1)


def best_cells(gain_a: np.ndarray, gain_b: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Marks of the cells with the largest summed gains that together hold ``wanted`` vectors."""
    order_a, order_b = np.argsort(-gain_a), np.argsort(-gain_b)
    taken = np.zeros(sizes.shape, bool)
    heap, held = [(-gain_a[order_a[0]] - gain_b[order_b[0]], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        a, c = order_a[i], order_b[j]
        taken[a, c] = True
        held += sizes[a, c]
        if j + 1 < len(order_b):
            heapq.heappush(heap, (-gain_a[a] - gain_b[order_b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(order_a):
            heapq.heappush(heap, (-gain_a[order_a[i + 1]] - gain_b[order_b[0]], i + 1, 0))
    return taken


def _search(k: int):
    """Score the vectors of a block for its queries; the best k of each query remain."""
    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(entries) and len(queries):
            ids = entries.column("vec_id").to_numpy()
            vectors = _matrix(entries.column("vector").combine_chunks())
            second = entries.column("second").to_numpy()
            asked = _matrix(queries.column("vector").combine_chunks())
            cells = _matrix(queries.column("seconds").combine_chunks()) > 0
            keys = queries.column("query_key").to_numpy()
            for first in range(0, len(asked), 256):
                rough = asked[first:first + 256] @ vectors.T
                rough[~cells[first:first + 256][:, second]] = -np.inf
                for q, row in enumerate(rough, first):
                    edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    near = np.flatnonzero((row >= edge - 1e-9 * (1 + abs(edge))) & (row > -np.inf)
                                          if edge > -np.inf else row > -np.inf)
                    # Summed in one order for every pair, so that equal vectors tie.
                    score = (vectors[near] * asked[q]).sum(1)
                    best = np.lexsort((ids[near], -score))[:k]
                    out.append((np.full(len(best), keys[q]), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [[], [], []]
        return pa.table({"query_key": pa.array(columns[0], pa.int64()),
                         "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
            share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors of each query, itself left out.

    Both tables need ``vec_id`` and ``embedding`` (an array of numbers of one
    length); other columns are ignored.  Vectors that are null, zero or hold a
    null or non-finite number take no part.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to
    the smaller id.  ``share`` trades time for recall; 1 scores everything.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
        return (table.select("vec_id", vector.alias("vector")).where("vec_id is not null").where(fine)
                .withColumn("query_key", F.xxhash64("vector")))

    spark = vectors.sparkSession
    entries, asked = usable(vectors), usable(queries)
    sample = [r.vector for r in entries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
              .select("vector").collect()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], schema)
    sample = np.array(sample)
    half = max(1, sample.shape[1] // 2)
    sides = [_fit(sample[:, :half], CENTROIDS), _fit(sample[:, half:], CENTROIDS)]

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                m = _matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(_nearest(m[:, :half], sides[0])),
                     pa.array(_nearest(m[:, half:], sides[1]))],
                    names=["vec_id", "vector", "first", "second"])

    copies = Window.partitionBy("query_key", "vector").orderBy("vec_id")
    index = (entries.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
             .select("vec_id", "vector")
             .mapInArrow(cells, "vec_id long, vector array<double>, first long, second long"))
    sizes = np.zeros((len(sides[0]), len(sides[1])), np.int64)
    for row in index.groupBy("first", "second").count().collect():      # K * K rows at most
        sizes[row["first"], row["second"]] = row["count"]
    wanted = max(ceil(share * sizes.sum()), 50 * k)
    unique = asked.dropDuplicates(["query_key"])
    entry_blocks = [max(1, ceil(n / BLOCK)) for n in sizes.sum(1).tolist()]
    query_blocks = max(1, ceil(unique.count() / BLOCK))

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the first centroids it visits, with its cells there."""
        for batch in batches:
            rows = []
            for key, vector in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                taken = best_cells(sides[0] @ vector[:half], sides[1] @ vector[half:], sizes, wanted)
                rows += [(key, vector, a, taken[a].astype(np.int8)) for a in np.flatnonzero(taken.any(1))]
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.list_(pa.float64()), pa.int64(), pa.list_(pa.int8()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["query_key", "vector", "first", "seconds"])

    parts = F.element_at(F.array(*map(F.lit, entry_blocks)), (F.col("first") + 1).cast("int"))
    dealt_entries = (index.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
                     .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    dealt_queries = (unique.select("query_key", "vector").mapInArrow(
        route, "query_key long, vector array<double>, first long, seconds array<byte>")
        .withColumn("turn", F.pmod("query_key", F.lit(query_blocks)).cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), (parts - 1).cast("long")))))
    block = ["first", "part", "turn"]
    found = (dealt_entries.groupBy(*block).cogroup(dealt_queries.groupBy(*block))
             .applyInArrow(_search(k + 1), "query_key long, vec_id long, score double"))
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.select(F.col("vec_id").alias("query_id"), "query_key").distinct()
            .join(top, "query_key").where("query_id <> vec_id")
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
