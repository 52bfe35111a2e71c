"""Remove every stretch of text that occurs more than once in the corpus.

A suffix array would list all positions in the order of what follows them; equal
strings of ``length`` bytes then stand side by side.  Built in blocks, only one
bucket of suffixes is sorted at a time, and long ties are settled by ranks that
were computed beforehand for a cover: a sample of positions such that any two
equal strings hold a sampled position at the same place.

Here the cover is chosen by content.  Of the ``ANCHOR``-byte strings inside each
``length``-byte string, the one with the smallest hash is its anchor, so equal
strings have equal anchors at equal places, and one position in about eighty is
sampled.  The steps:

1. Strings in a row that share an anchor form a run.  Each run is ranked by the
   hash of its anchor and of its whole stretch of text.
2. Anchors that occur once are dropped: no string around them is repeated.
   Stretches that occur twice or more are repeated as a whole: a long tie,
   settled by rank alone.
3. What is left are the edges of repeated passages.  Their stretches, a few
   hundred bytes each and each distinct one once, are gathered in one bucket per
   anchor, and the hashes of a bucket's strings are sorted to find the equal ones.
4. An anchor with more than ``CROWD`` runs, as in a footer that many texts share,
   gets no bucket.  Its stretches are cut into a few pieces at fixed distances from
   the anchor.  Each piece is judged like a run before: by the bytes that all its
   strings share, and by its whole text.  Only pieces that stay open, those in
   which a repeated passage ends, are cut again, at last into single strings.

Hashes have 64 bits.  Counts are summed before each shuffle, and joins on a
frequent anchor or string can be split by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import blocks as b

LENGTH = 200                 # bytes; shorter repeats stay
ANCHOR = 40                  # bytes
CROWD = 1000                 # runs of one anchor whose stretches a task may hold at once
PARTS = 6                    # pieces that an open stretch is cut into at a time
_LOW = np.uint64(0xFFFFFFFF)
RUN = "anchor long, stretch long, row_key long, first int, n int"
PIECE = "core long, whole long, anchor long, row_key long, first int, single boolean, bytes binary"


def _runs(block: b.Block, length: int) -> dict[str, np.ndarray] | None:
    """Runs of neighbouring strings with the same anchor, texts never crossed."""
    data, at = block.data, block.at
    if len(data) < length:
        return None
    hashes = b.byte_hashes(data)
    place = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes.of(place, place + ANCHOR)
    # The smallest hash in each string, the leftmost of equal ones: hash above, place below.
    least = (anchors & ~_LOW) | place.astype(np.uint64)
    window, span = length - ANCHOR + 1, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if window > span:
        least = np.minimum(least[:span - window], least[window - span:])
    stop = np.repeat(at[1:], np.diff(at))[:len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= stop)
    if not len(start):
        return None
    anchor = (least[start] & _LOW).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    head = np.flatnonzero(new)
    first, last = start[head], start[np.append(head[1:], len(start)) - 1]
    anchor = anchor[head]
    row = np.searchsorted(at, first, "right") - 1
    inside = (anchor - first).astype(np.uint64)
    return {"anchor": anchors[anchor].view(np.int64),
            "stretch": b.mix(hashes.of(first, last + length) + inside).view(np.int64),
            "row": row, "first": (first - at[row]).astype(np.int32),
            "n": (last - first + 1).astype(np.int32)}


def _cover(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b.let_go()
        for batch in batches:
            keys = batch.column(0)
            for block in b.blocks(batch.column(1), 1 << 20):
                if found := _runs(block, length):
                    row = found.pop("row") + block.first
                    yield pa.RecordBatch.from_pydict(
                        {"anchor": found["anchor"], "stretch": found["stretch"],
                         "row_key": keys.take(pa.array(row)),
                         "first": found["first"], "n": found["n"]})
    return run


def _slices(length: int):
    """The text of each wanted stretch."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows = []
                for key, text, wanted in zip(*map(pa.Array.to_pylist, part.columns)):
                    text = text.encode()
                    rows += [(w["anchor"], key, w["first"], w["single"], w["crowded"],
                              text[w["first"]:w["first"] + w["n"] + length - 1]) for w in wanted]
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (
                        pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.bool_(), pa.binary()))],
                    names=["anchor", "row_key", "first", "single", "crowded", "bytes"])
    return run


def _hashed(stretches: pa.Array, length: int,
            limit: int = b.BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretch, offset in it and hash of each string, a block at a time."""
    for block in b.blocks(stretches, limit):
        start = np.arange(max(0, len(block.data) - length + 1))
        row = np.searchsorted(block.at, start, "right") - 1
        fits = start + length <= block.at[1:][row] if len(start) else np.zeros(0, bool)
        start, row = start[fits], row[fits]
        yield (row + block.first, start - block.at[row],
               b.byte_hashes(block.data).of(start, start + length))


def _equal_strings(slices: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the strings that occur in two or more of the given stretches."""
    out: list[np.ndarray] = []
    single = slices.column("single").to_numpy()
    first = slices.column("first").to_numpy()
    keys = slices.column("row_key").to_numpy()
    found, where = [], []
    for row, offset, hashes in _hashed(slices.column("bytes").combine_chunks(), length):
        found.append(hashes)
        where.append(np.stack([row, offset]))
    if found:
        row, offset = np.concatenate(where, axis=1)
        repeated, _ = b.later_copies(np.zeros(len(row), np.int64), np.concatenate(found))
        hit = np.flatnonzero(repeated & single[row])
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit][1:] != row[hit][:-1])
        head = np.flatnonzero(new)
        begin, end = hit[head], hit[np.append(head[1:], len(hit)) - 1] if len(hit) else hit
        out = [keys[row[begin]], first[row[begin]] + offset[begin],
               first[row[begin]] + offset[end] + length]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(out or [[], [], []], (pa.int64(), pa.int32(), pa.int32()))],
        names=["row_key", "start", "stop"])


def _buckets(length: int):
    """Work through sorted buckets, keeping an unfinished one until its last row has come."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column(0).to_numpy()
            if not len(anchors):
                continue
            border = int(np.searchsorted(anchors, anchors[-1]))
            if border or (held and held[-1].column(0)[-1].as_py() != anchors[0]):
                yield _equal_strings(pa.Table.from_batches([*held, batch.slice(0, border)]), length)
                held = []
            held.append(batch.slice(border))
        if held:
            yield _equal_strings(pa.Table.from_batches(held), length)
    return run


def _cut(block: b.Block, anchors: np.ndarray, width: int, length: int) -> dict[str, np.ndarray]:
    """Cut stretches into pieces of ``width`` strings, counted from the anchor.

    Equal strings lie at equal distances before their anchor, so they fall into
    pieces of the same number with the same core: the bytes shared by all strings
    that such a piece can have.
    """
    hashes, at = b.byte_hashes(block.data), block.at[:-1]
    last = np.diff(block.at) - length
    place = np.arange(len(block.data) - ANCHOR + 1)
    row = np.searchsorted(block.at, place, "right") - 1
    # The anchor is the first such place that the last string holds.
    hit = np.flatnonzero((hashes.of(place, place + ANCHOR).view(np.int64) == anchors[row])
                         & (place - at[row] >= last[row]))
    ahead = hit[np.unique(row[hit], return_index=True)[1]] - at
    nearest, farthest = (ahead - last) // width, ahead // width
    count = farthest - nearest + 1
    row = np.repeat(np.arange(block.size), count)
    number = farthest[row] - np.arange(len(row)) + np.repeat(np.cumsum(count) - count, count)
    inner = ahead[row] - number * width      # where the piece's nearest string would begin
    begin, end = np.maximum(inner - width + 1, 0), np.minimum(inner, last[row]) + length
    at = at[row]
    return {"row": row, "begin": begin, "end": end,
            "core": b.mix(hashes.of(at + inner, at + inner - width + 1 + length)
                          + number.astype(np.uint64)).view(np.int64),
            "whole": b.mix(hashes.of(at + begin, at + end)
                           + (ahead[row] - begin).astype(np.uint64)).view(np.int64)}


def _pieces(width: int, length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, first = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for block in b.blocks(batch.column(4), 1 << 18):
                found = _cut(block, anchors[block.first:block.first + block.size], width, length)
                row, begin, end = found["row"], found["begin"], found["end"]
                at, data = block.at[row], block.data.tobytes()
                source = pa.array(row + block.first)
                yield pa.RecordBatch.from_pydict({
                    "core": found["core"], "whole": found["whole"],
                    "anchor": batch.column(0).take(source), "row_key": batch.column(1).take(source),
                    "first": (first[row + block.first] + begin).astype(np.int32),
                    "single": batch.column(3).take(source),
                    "bytes": pa.array([data[i:j] for i, j in zip(
                        (at + begin).tolist(), (at + end).tolist())], pa.binary())})
    return run


def _crowded_spans(slices: DataFrame, length: int) -> DataFrame:
    """Spans of the strings in two or more of the given stretches, however many share an anchor."""
    spans, width = [], length - ANCHOR + 1
    slices = slices.select("anchor", "row_key", "first", "single", "bytes")
    while width > 1:
        width = -(-width // PARTS)
        pieces = b.store(slices.mapInArrow(_pieces(width, length), PIECE), "crowded-pieces")
        alike = pieces.groupBy("core", "whole").agg(
            F.count("*").alias("times"),
            F.min(F.struct("row_key", "first", "anchor", "single", "bytes")).alias("one"))
        repeated = alike.where("times > 1").select("core", "whole")
        spans.append(pieces.where("single").join(repeated, ["core", "whole"]).select(
            "row_key", F.col("first").alias("start"),
            (F.col("first") + F.length("bytes")).alias("stop")))
        # A core with one whole text is settled: it occurs once, or is repeated as a whole.
        still_open = (pieces.groupBy("core").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
                      .where("low != high").select("core"))
        slices = alike.join(still_open, "core").select(
            "one.anchor", "one.row_key", "one.first",
            (F.col("one.single") & (F.col("times") == 1)).alias("single"), "one.bytes")
    return reduce(DataFrame.union, spans)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of repeated text: ``row_key``, ``start``, ``stop`` in bytes; they may overlap.

    ``docs`` needs ``row_key``, equal only for equal rows, and ``text``.
    """
    runs = docs.mapInArrow(_cover(length), RUN)
    anchors = (runs.groupBy("anchor").agg(F.count("*").alias("times"),
                                          F.min("stretch").alias("low"),
                                          F.max("stretch").alias("high"))
               .where("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"),
                                          (F.col("times") > CROWD).alias("crowded")))
    shared = b.store(runs.join(anchors, "anchor"), "repeated-anchors")
    whole = lambda frame: frame.select("row_key", F.col("first").alias("start"), (
        F.col("first") + F.col("n") + F.lit(length - 1)).alias("stop"))

    mixed = shared.where("mixed")
    stretches = mixed.groupBy("anchor", "stretch", "crowded").agg(
        F.count("*").alias("times"), F.min(F.struct("row_key", "first", "n")).alias("one"))
    repeated = mixed.join(stretches.where("times > 1").select("anchor", "stretch"),
                          ["anchor", "stretch"])
    wanted = (stretches.select("anchor", "one.*", (F.col("times") == 1).alias("single"), "crowded")
              .groupBy("row_key").agg(F.collect_list(
                  F.struct("anchor", "first", "n", "single", "crowded")).alias("wanted")))
    slices = b.store(
        docs.join(wanted, "row_key").select("row_key", "text", "wanted").mapInArrow(
            _slices(length), "anchor long, row_key long, first int, single boolean, "
                             "crowded boolean, bytes binary"), "edges")
    edges = (slices.where("not crowded").drop("crowded")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_buckets(length), "row_key long, start int, stop int"))
    return (whole(shared.where("not mixed")).union(whole(repeated)).union(edges)
            .union(_crowded_spans(slices.where("crowded"), length)))


def _without(texts: pa.Array, starts: pa.Array, stops: pa.Array, characters: bool) -> pa.Array:
    """Each text without the union of its spans, or without all characters that they touch."""
    rows = []
    for text, start, stop in zip(texts, starts, stops):
        data = (text.as_py() or "").encode()
        if not start.is_valid:
            rows.append((len(data), 0, 0, data))
            continue
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, start.values.to_numpy(), 1)
        np.add.at(edge, stop.values.to_numpy(), -1)
        gone = np.cumsum(edge)[:-1] > 0
        if characters:
            character = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1
            gone = np.bincount(character, gone)[character] > 0
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        rows.append((len(data), int(gone.sum()), spans, kept))
    columns = list(zip(*rows)) or [[]] * 4
    return pa.StructArray.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
        names=["n_bytes", "n_removed", "n_spans", "kept"])


def _cut_bytes(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    return _without(texts, starts, stops, characters=False)


def _cut_characters(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    return _without(texts, starts, stops, characters=True)


def _with_cut(docs: DataFrame, length: int, how=_cut_bytes) -> DataFrame:
    cut = F.arrow_udf(how, "n_bytes long, n_removed long, n_spans long, kept binary")
    key = F.xxhash64("doc_id", "text")
    own_key, own_spans = b.unused("row_key", docs), b.unused("spans", docs)
    spans = repeated_spans(docs.select(key.alias("row_key"), "text"), length)
    per_row = spans.groupBy(F.col("row_key").alias(own_key)).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(own_spans))
    return (docs.join(per_row, key == F.col(own_key), "left")
            .withColumn(b.unused("cut", docs), cut(
                "text", F.col(own_spans)["start"], F.col(own_spans)["stop"])))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  All texts
    count as UTF-8 bytes, "elsewhere" includes the same text, and every string is
    judged on the texts as given, so no copy is spared.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the bytes that stay).  A null text counts as empty.
    """
    return _with_cut(docs.select("doc_id", "text"), length).select("doc_id", "cut.*")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated text removed, other columns as they were.

    A character cut in two is dropped; all others outside the repeats stay.  A text
    that is nothing but repeats becomes empty, so equal rows empty each other; a null
    text stays null.  ``n_chars``, where there is such a column, follows the new text.
    """
    cut = b.unused("cut", docs)
    text = F.when(F.col("text").isNotNull(), F.col(cut)["kept"].cast("string"))
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return _with_cut(docs, length, _cut_characters).select(
        [new[c].alias(c) if c in new else docs[c] for c in docs.columns])
