"""Near-duplicate texts by MinHash bands, verified in sequence.

A text's set holds the hashes of its 5-word shingles.  Texts with equal sets are
one node, however many copies there are.  Nodes that agree on all hashes of a
band are candidates: with 32 bands of 4, two sets of similarity 0.75 share none
with a chance of 5 in a million.

A pair of candidates is judged in steps.  Signatures are compared 16 hashes at a
time; after each batch the pair is dropped if, given the agreements so far, the
posterior chance that it is similar enough is below ``MISS``.  What survives is
decided on the full sets.

Nodes of which over a quarter is found nowhere else cannot be similar to any other
and are set aside first.

A bucket of n nodes has n * n / 2 pairs.  Since only the groups matter, each round
tests one pair per node, with the head of a bucket it shares with the node.  Later
rounds take other heads, and only where a bucket still holds several groups.  The
last round tests every pair of a bucket whose ends are in different groups, so no
link that would join two groups is left out.  It does so in blocks inside tasks, and
only links leave them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import blocks as b
from wordtide.llm.blocks import store, unused
from wordtide.llm.graph import components

SHINGLE = 5                  # words
SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
BATCH = 16                   # hashes compared before each decision
MISS = 1e-6                  # chance of dropping a similar pair at one decision
STAR_ROUNDS = 3
BLOCK_NODES = 1_000          # texts of a bucket that are compared in one block
BLOCK_SHINGLES = 2_000_000
PRUNE_ROUNDS = 2
HASHES = BANDS * ROWS
_FACTORS = (b.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | 1
_SHIFTS = (b.mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def least_agreements(batch: int = BATCH, hashes: int = HASHES, miss: float = MISS,
                     similarity: float = SIMILARITY_PERCENT / 100) -> dict[int, int]:
    """The fewest agreements among the first n hashes that keep a pair, for each n.

    With a flat prior and m agreements of n, the chance that the similarity is at
    least s is that of at most m successes in n + 1 trials of chance s.
    """
    out = {}
    for n in range(batch, hashes + 1, batch):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        out[n] = m
    return out


_LEAST = least_agreements()


def _shingles(block: b.Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block, text by text, and each text's range in them."""
    block.data = b.LOWER_ASCII[block.data]
    w = b.words(block)
    words = b.SpanHashes(b.byte_hashes(block.data).of(w.starts, w.ends))
    width = np.minimum(SHINGLE, np.diff(w.at))[w.row]     # a shorter text is one shingle
    start = np.arange(len(w.row))
    start = start[start + width <= w.at[1:][w.row]]
    keys, row = words.of(start, start + width[start]), w.row[start]
    _, later = b.later_copies(row, keys)
    keys, row = keys[~later], row[~later]
    return keys, np.searchsorted(row, np.arange(block.size + 1))


def _signatures(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each text's range; none may be empty."""
    short = (keys >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(at) - 1, HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat((short ^ _SHIFTS[k]) * _FACTORS[k], at[:-1])
    return out


def _nodes(keys: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set that does not depend on the order of its members."""
    return b.mix(b.row_sums(b.mix(keys), at) + np.diff(at).astype(np.uint64)).view(np.int64)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        key = b.mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return key.view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    b.let_go()
    for batch in batches:
        for block in b.blocks(batch.column(1)):
            keys, at = _shingles(block)
            full = np.flatnonzero(np.diff(at))
            node = np.zeros(block.size, np.int64)
            bands = np.zeros((0, BANDS), np.int64)
            if len(full):
                ends = np.append(at[full], len(keys))
                node[full] = _nodes(keys, ends)
                bands = _band_keys(_signatures(keys, ends))
            lists = np.concatenate([[0], np.cumsum(np.diff(at) > 0) * BANDS]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(block.first, block.size),
                "n_shingles": np.diff(at), "node": node,
                "bands": pa.ListArray.from_arrays(lists, bands.reshape(-1))})


def _detail(wanted: np.ndarray):
    """Signatures and sets of the texts whose node may be wanted."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in b.blocks(batch.column(0)):
                keys, at = _shingles(block)
                full = np.flatnonzero(np.diff(at))
                if not len(full):
                    continue
                ends = np.append(at[full], len(keys))
                node = _nodes(keys, ends)
                hit = b.maybe_in(wanted, node)
                if not hit.any():
                    continue
                size = np.diff(ends)
                keys = keys[np.repeat(hit, size)]
                ends = np.concatenate([[0], np.cumsum(size[hit])])
                signatures = _signatures(keys, ends)
                yield pa.RecordBatch.from_pydict({
                    "node": node[hit],
                    "signature": pa.array([s.tobytes() for s in signatures], pa.binary()),
                    "shingles": pa.ListArray.from_arrays(ends.astype(np.int32), keys.view(np.int64))})
    return run


def _likely_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rows whose signatures, compared batch by batch, never look too different."""
    alive = np.arange(len(left))
    agree = np.zeros(len(left), np.int64)
    for n, least in _LEAST.items():
        part = slice(n - BATCH, n)
        agree[alive] += (left[alive, part] == right[alive, part]).sum(1)
        alive = alive[agree[alive] >= least]
        if not len(alive):
            break
    return alive


def _likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that may be similar by their signatures."""
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32)
                       .reshape(-1, HASHES) for i in (2, 3))
        alive = _likely_similar(left, right)
        yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(alive)) for i in (0, 1)],
                                         names=["a", "b"])


def _links(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""
    side = lambda of, column: details.select(F.col("node").alias(of), F.col(column).alias(f"{column}_{of}"))
    likely = (pairs.join(side("a", "signature"), "a").join(side("b", "signature"), "b")
              .select("a", "b", "signature_a", "signature_b").mapInArrow(_likely, "a long, b long"))
    both = likely.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return both.where(100 * shared >= SIMILARITY_PERCENT * union).select("a", "b")


def _linkable(details: DataFrame) -> DataFrame:
    """The nodes that can be similar to any other at all.

    A set of which over a quarter is found in no other set is too far from all of
    them.  Setting those aside leaves more sets with shingles of their own, so the
    test is repeated.  It clears crowds of texts that only share a passage.
    """
    nodes = details
    for _ in range(PRUNE_ROUNDS):
        alone = (nodes.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
                 .agg(F.count("*").alias("times"), F.min("node").alias("node"))
                 .where("times = 1").groupBy("node").agg(F.count("*").alias("own")))
        size = F.size("shingles")
        left = (nodes.join(alone, "node", "left")
                .where(100 * (size - F.coalesce("own", F.lit(0))) >= SIMILARITY_PERCENT * size)
                .select("node"))
        left = store(left, "linkable-nodes")
        nodes = details.join(left, "node")
    return left


def _star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """One pair per node: the bucket head of another group with which it shares most bands."""
    order = F.xxhash64("node", F.lit(turn))
    heads = (members.groupBy("band").agg(F.min_by(F.struct("node", "root"), order).alias("head"),
                                         F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("band", "head"))
    return (members.join(heads, "band").where("root <> head.root")
            .groupBy("node", F.col("head.node").alias("head")).agg(F.count("*").alias("shared"))
            .groupBy(F.col("node").alias("a")).agg(F.max_by("head", F.struct("shared", "head")).alias("b")))


def _joining_links(block: pa.Table) -> pa.Table:
    """Links that join groups of a block, after comparing all its pairs of different groups.

    A block holds one part of a bucket, or two parts whose members meet each other.
    """
    node, root, part = (block.column(c).to_numpy().copy() for c in ("node", "root", "part"))
    signatures = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
    size = pc.list_value_length(block.column("shingles")).to_numpy()
    ends = np.cumsum(size)
    shingles, code = np.unique(pc.list_flatten(block.column("shingles")).to_numpy(), return_inverse=True)
    mine = np.zeros(len(shingles), bool)
    two_parts = block.column("low")[0] != block.column("high")[0]
    links = []
    for x in range(len(node)):
        rest = np.arange(x + 1, len(node))
        rest = rest[(root[rest] != root[x]) & (not two_parts or part[rest] != part[x])]
        rest = rest[_likely_similar(np.broadcast_to(signatures[x], (len(rest), HASHES)), signatures[rest])]
        if not len(rest):
            continue
        own = code[ends[x] - size[x]:ends[x]]
        mine[own] = True
        first = np.cumsum(size[rest]) - size[rest]
        place = np.arange(size[rest].sum()) + np.repeat(ends[rest] - size[rest] - first, size[rest])
        shared = np.add.reduceat(mine[code[place]], first, dtype=np.int64)
        mine[own] = False
        linked = rest[100 * shared >= SIMILARITY_PERCENT * (size[x] + size[rest] - shared)]
        joined, at = np.unique(root[linked], return_index=True)
        links += [(node[x], node[y]) for y in linked[at]]
        root[np.isin(root, joined)] = root[x]
    a, other = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": other})


def _rest_links(members: DataFrame, details: DataFrame) -> DataFrame:
    """The links between different groups of a bucket, from all pairs of its members.

    Pairs are compared inside tasks, so that only links leave them.  A large bucket
    is cut into parts, and each two parts meet in a task of their own.
    """
    sizes = details.select("node", F.size("shingles").alias("size"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_NODES, F.sum("size") / BLOCK_SHINGLES))
    mixed = (members.join(sizes, "node").groupBy("band")
             .agg(F.min("root").alias("low"), F.max("root").alias("high"), parts.alias("parts"))
             .where("low < high").select("band", "parts"))
    dealt = (members.join(mixed, "band").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("band", "node", "root", "part", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))
    return (dealt.join(details, "node").groupBy("band", "low", "high")
            .applyInArrow(_joining_links, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts whose 5-word shingle sets have a similarity of 0.75 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    separated by ASCII white space; A-Z count as a-z.  A text with fewer than five
    words is one shingle; one without words, or a null text, is linked with nothing.
    Returns one row per input row:

    - ``n_shingles``: the size of its set;
    - ``component_id``: the smallest document id reachable over links, itself included;
    - ``kept``: whether that is its own id.

    Rows that share a document id are one document.  A row without an id has no
    component and is kept.
    """
    sketches = store(docs.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, node long, bands array<long>"), "sketches")
    bands = sketches.select("node", F.explode("bands").alias("band"))
    shared = (bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select("band"))
    members = store(bands.join(shared, "band").distinct(), "bands")
    candidates = members.select("node").distinct()
    details = store(docs.select("text").mapInArrow(
        _detail(b.id_filter(candidates)), "node long, signature binary, shingles array<long>")
        .join(candidates, "node").dropDuplicates(["node"]), "sets")

    members = store(members.join(_linkable(details), "node").select("node", "band"), "linkable")

    # Which group each node is in so far; nodes that are not listed are on their own.
    links = None
    grouped = members.withColumn("root", F.col("node"))
    for turn in range(STAR_ROUNDS + 1):
        found = store(_links(_star_pairs(grouped, turn), details) if turn < STAR_ROUNDS
                      else _rest_links(grouped, details), "similar")
        if links is not None and found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        roots = components(links)
        grouped = members.join(roots.withColumnRenamed("id", "node"), "node", "left").select(
            "band", "node", F.coalesce("root", "node").alias("root"))

    # Documents, too, are linked: by a common id, or through the nodes of their texts.
    placed = (sketches.where("doc_id is not null and n_shingles > 0").select("doc_id", "node")
              .join(roots.withColumnRenamed("id", "node"), "node", "left")
              .select("doc_id", F.coalesce("root", "node").alias("root")))
    first = placed.groupBy("root").agg(F.min("doc_id").alias("first"))
    linked = placed.join(first, "root").groupBy("doc_id").agg(
        F.min("first").alias("low"), F.max("first").alias("high"))
    return _labelled(sketches, linked)


def _labelled(sketches: DataFrame, linked: DataFrame) -> DataFrame:
    linked = store(linked, "groups")
    several = linked.where("low < high")
    if several.isEmpty():
        named = linked.select(F.col("doc_id").alias("id"), F.col("low").alias("root"))
    else:       # an id with several texts joins their groups
        merged = components(several.select(F.col("low").alias("a"), F.col("high").alias("b"))
                            .union(linked.select("doc_id", "low")))
        named = merged
    own = F.coalesce("root", "doc_id")
    return (sketches.join(named, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", own.alias("component_id"),
                    F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, columns as they were.

    That is the one with the smallest document id; rows without an id come last.
    Of rows that are equal in id and text one stays, whatever its other columns
    hold.  Otherwise rows are judged by their texts alone, so rows that share an id
    but not a text are documents of their own.  Texts without words are linked with
    nothing and stay.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(key.alias("doc_id"), "text", F.col("doc_id").alias("id"))
    groups = near_duplicates(rows).select(F.col("doc_id").alias("row"), "component_id")
    ids = docs.select(key.alias("row"), F.col("doc_id").alias("id")).groupBy("row").agg(
        F.min("id").alias("id"), F.count("*").alias("times"))
    members = store(groups.groupBy("row").agg(F.min("component_id").alias("component"))
                    .join(ids, "row"), "members")
    first = members.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.isnull("id"), "id", "row"))["row"].alias("row"))
    chosen = first.select("row").union(members.where("component is null").select("row"))
    name = unused("row", docs)
    only = lambda some: some.select(F.col("row").alias(name))
    repeated = only(members.where("times > 1").join(chosen, "row"))
    others = only(members.join(chosen, "row", "left_anti").union(members.where("times > 1")))
    return (docs.join(others, key == F.col(name), "left_anti").unionByName(
        docs.join(repeated, key == F.col(name)).dropDuplicates([name]).drop(name)))
