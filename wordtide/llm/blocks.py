"""Texts as numpy byte arrays: words, lines and hashes of spans, a block at a time.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets.  The
functions here work on such blocks of a few megabytes, so the memory of a task
depends on the block size and its longest text, not on the table.

Hashes are 64-bit and depend on the bytes alone: equal spans have equal hashes
in every task and run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.session import new_work_dir

BLOCK_BYTES = 1 << 20
# White space that separates words: space and the control characters tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C13          # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


class SpanHashes:
    """Hashes of any spans of a sequence of 64-bit codes, from one prefix sum."""

    def __init__(self, codes: np.ndarray):
        size = max(1 << 21, 1 << int(len(codes)).bit_length())
        powers, self._inverses = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[:len(codes)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def byte_hashes(data: np.ndarray) -> SpanHashes:
    return SpanHashes(_BYTE_CODE[data])


@dataclass
class Block:
    """Rows ``first`` to ``first + size`` of a batch; text r is data[at[r]:at[r + 1]]."""

    first: int
    size: int
    data: np.ndarray
    at: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``limit`` bytes; a null is an empty text."""
    if not len(texts):
        return
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.binary())
    texts = pc.fill_null(texts, b"").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, first + 60_000, len(texts))
        yield Block(first, last - first, data[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


@dataclass
class Words:
    """Words of a block in order: byte spans, the row of each, and each row's word range."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    at: np.ndarray


def words(block: Block) -> Words:
    """Maximal runs of bytes that are not white space, never across texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[block.data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = block.at[1:-1]
    begins = edges[edges < len(block.data)]
    first[begins] = inside[1:-1][begins]
    stops = edges[edges > 0] - 1
    last[stops] = inside[1:-1][stops]
    starts = np.flatnonzero(first)
    at = np.searchsorted(starts, block.at)
    return Words(starts, np.flatnonzero(last) + 1,
                 np.repeat(np.arange(block.size), np.diff(at)), at)


def later_copies(row: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of keys that occur more than once in their row, and of all but each first one."""
    keys = mix(keys + row.astype(np.uint64) * np.uint64(_BASE))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = np.zeros(len(keys), bool)
    later = np.zeros(len(keys), bool)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        repeated = twice[place] == keys
        among = np.flatnonzero(repeated)
        order = np.argsort(keys[among], kind="stable")
        same = keys[among][order][1:] == keys[among][order][:-1]
        later[among[order[1:][same]]] = True
    return repeated, later


def row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges at[r]:at[r + 1]."""
    total = np.zeros(len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


_model: dict[tuple, object] = {}


def held(make: Callable, *key) -> object:
    """``make(*key)``, kept for the worker's next task.

    A worker serves many jobs in turn.  It holds one model at a time, whichever
    operator asked last, so its memory does not add up over the steps of a job.
    """
    name = (make.__module__, make.__qualname__, *key)
    if name not in _model:
        _model.clear()
        _model[name] = make(*key)
    return _model[name]


def let_go() -> None:
    """Free what an earlier job left in this worker, before work that needs no model."""
    _model.clear()
    pa.default_memory_pool().release_unused()


def unused(name: str, frame: DataFrame) -> str:
    """``name``, or the next longer one that no column of the frame has."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name = "_" + name
    return name


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive a lost executor.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


FILTER_BITS = 1 << 24


def id_filter(ids: DataFrame) -> np.ndarray:
    """One bit per id modulo ``FILTER_BITS``: 2 MB, however many ids there are.

    With it a task can keep most rows that a join would drop out of the shuffle
    before it.  The more ids, the fewer rows it spares; the join stays exact.
    """
    bit = F.pmod(ids[ids.columns[0]], F.lit(FILTER_BITS))
    rows = ids.select(bit.alias("bit")).where("bit is not null").groupBy(
        F.shiftright("bit", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def maybe_in(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id may be among those of the filter; never false for one that is."""
    bit = ids.astype(np.int64) % FILTER_BITS
    return (bits[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 > 0
