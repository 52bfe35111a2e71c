"""The prefix trie of conversations: which openings do they share, and what does that save?

Conversations that begin with the same turns can be trained on or answered with the
shared turns computed once.  A node of the trie stands for a distinct opening of d
turns; its members are the conversations that begin with it.

An opening is known by a digest of its turns, so grouping by digest gives the nodes.
The sums over whole subtrees come from an Euler tour.  Every node is an arc down and an
arc up, each arc knows the next one, and ranking that list (see ``list_ranking``) gives
the sums of all arcs before each one.  A subtree is what lies between a node's two arcs.

Most nodes have one member.  They form plain chains, with one leaf and nothing saved,
so the tour visits only the openings that are shared, and counts a chain where it
branches off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.blocks import store
from wordtide.llm.list_ranking import sums_before
from wordtide.llm.mixture import word_count

ROOT = b""                   # the digest of no turns
DIGEST_BYTES = 16
CHUNKS = 1024                # siblings are strung together in so many parts


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of each conversation's openings; its turns come in order, one after another."""
    conversation, running, above = None, None, ROOT
    for batch in batches:
        parents, nodes = [], []
        for conv_id, digest in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conv_id != conversation:
                conversation, running, above = conv_id, hashlib.blake2b(digest_size=DIGEST_BYTES), ROOT
            running.update(digest)
            parents.append(above)
            above = running.digest()
            nodes.append(above)
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column(0), "depth": batch.column(2), "words": batch.column(3),
            "last": batch.column(4), "parent": pa.array(parents, pa.binary()),
            "node": pa.array(nodes, pa.binary())})


def _openings(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth from 1: its node there and the node above."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn_digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "turn_digest")
    return (turns.where("conv_id is not null")
            .select("conv_id", "turn", turn_digest.alias("turn_digest"), word_count(text).alias("words"))
            .select("conv_id", "turn_digest", F.row_number().over(order).cast("long").alias("place"),
                    "words", F.isnull(F.lead("conv_id").over(order)).alias("last"))
            .sortWithinPartitions("conv_id", "place")
            .mapInArrow(_chain, "conv_id long, depth long, words long, last boolean, "
                                "parent binary, node binary"))


def _list_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids joined by commas; they come in order and are never gathered."""
    node, digest, rows = None, None, []
    for batch in batches:
        for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                rows.append((node, digest and digest.hexdigest()))
                node, digest = key, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield _digest_batch([row for row in rows if row[1]])
        rows = []
    if digest:
        yield _digest_batch([(node, digest.hexdigest())])


def _digest_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in rows], pa.binary()),
                                       "ends_sha256": pa.array([d for _, d in rows], pa.string())})


def _tour(shared: DataFrame) -> DataFrame:
    """The Euler tour of the shared nodes as a linked list of arcs, "d" down and "u" up.

    A node may have any number of children.  They are strung together within chunks
    first, then the chunks are, so no task orders them all.
    """
    name = F.hex("node")
    nodes = shared.select(name.alias("node"), F.hex("parent").alias("parent"), "leaves", "saved")
    children = nodes.where("parent is not null").withColumn("chunk", F.pmod(F.xxhash64("node"), F.lit(CHUNKS)))
    inside = Window.partitionBy("parent", "chunk").orderBy("node")
    strung = children.select("node", "parent", "chunk", F.lead("node").over(inside).alias("sibling"),
                             F.first("node").over(inside).alias("head"))
    chunks = Window.partitionBy("parent").orderBy("chunk")
    ends = strung.where("sibling is null").select(          # one per chunk
        "node", "parent", F.lead("head").over(chunks).alias("sibling"),
        F.when(F.row_number().over(chunks) == 1, F.col("head")).alias("eldest"))
    siblings = strung.where("sibling is not null").select("node", "parent", "sibling").unionByName(
        ends.drop("eldest"))
    up = siblings.select(
        F.concat(F.lit("u"), "node").alias("id"),
        F.coalesce(F.concat(F.lit("d"), "sibling"), F.concat(F.lit("u"), "parent")).alias("next"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    eldest = ends.where("eldest is not null").select(F.col("parent").alias("node"), "eldest")
    down = nodes.join(eldest, "node", "left").select(
        F.concat(F.lit("d"), "node").alias("id"),
        F.coalesce(F.concat(F.lit("d"), "eldest"), F.concat(F.lit("u"), "node")).alias("next"),
        "leaves", "saved")
    end = nodes.where("parent is null").select(
        F.concat(F.lit("u"), "node").alias("id"), F.lit(None).cast("string").alias("next"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return down.unionByName(up).unionByName(end)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``conversations`` may list every ``conv_id``, also those without turns;
    otherwise they are those of the turns.  Returns one row per node:

    - ``conv_id``: the smallest member, which with ``depth`` names the node;
    - ``parent_conv_id``: that of the node above, null for the root (depth 0);
    - ``n_convs``, ``n_children``, and ``n_leaves``: the childless nodes of its subtree;
    - ``saved_tokens``: over its subtree, the words of each node's last turn times the
      members but one;
    - ``ends_sha256``: SHA-256 of the ids of the members that end here, in ascending
      order, joined by commas.

    Turns are ordered by ``turn``, null first, and equal ones by a digest of what they
    say.  A null role or text is empty, and equal rows are turns of their own.  Rows
    without a ``conv_id`` are left out, and without conversations there is no trie and
    no row.  A conversation's turns pass through one task one by one.
    """
    openings = store(_openings(turns), "openings")
    everyone = (openings if conversations is None else conversations.where("conv_id is not null")).select(
        "conv_id").distinct()
    turnless = everyone.join(openings.where("depth = 1").select("conv_id"), "conv_id", "left_anti")
    ends_here = F.when(F.col("last"), F.col("conv_id"))
    facts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
             F.count(ends_here).alias("n_ends"), F.min(ends_here).alias("end")]
    root = everyone.join(turnless.withColumn("last", F.lit(True)), "conv_id", "left").agg(*facts).where(
        "n_convs > 0").select(F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                              F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
                              "conv_id", "n_convs", "n_ends", "end")
    nodes = store(openings.groupBy("node", "parent", "depth", "words").agg(*facts).unionByName(root), "nodes")

    # Shared nodes, with what they add to the sums over their own and all higher subtrees.
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("chains"))
    n_children = F.coalesce("n_children", F.lit(0))
    shared = store(nodes.where("n_convs > 1 or parent is null").join(children, "node", "left").select(
        "node", "parent", "conv_id", n_children.alias("n_children"),
        F.when(n_children == 0, 1).otherwise(F.col("chains")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "shared-openings")
    before = sums_before(_tour(shared), ["leaves", "saved"])
    sign = F.when(F.substring("id", 1, 1) == "u", 1).otherwise(-1)
    subtrees = before.groupBy(F.unhex(F.substring("id", 2, 2 * DIGEST_BYTES)).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))

    crowded = nodes.where("n_ends > 1").select("node")
    ends = openings.where("last").select("node", "conv_id").unionByName(
        turnless.select(F.lit(ROOT).alias("node"), "conv_id")).join(crowded, "node")
    digests = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _list_digests, "node binary, ends_sha256 string")
    # Stored, so that Spark can send them to all tasks if they are few.
    known = store(shared.select("node", "n_children").join(subtrees, "node").join(digests, "node", "left"),
                  "subtrees")
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    in_chain = F.when(F.col("n_ends") == 0, 1).otherwise(0)
    own_parent = F.when(F.col("parent").isNotNull(), F.coalesce("shared_parent", "conv_id"))
    return nodes.join(known, "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", own_parent.alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", in_chain).cast("long").alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")).cast("binary"), 256))
        .alias("ends_sha256"))
