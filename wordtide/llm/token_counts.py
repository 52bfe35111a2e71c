"""Token counts of texts under a SentencePiece model, without shuffling any word.

A merge never crosses from a letter to a following space, so a text's count is
the sum over its space-separated pieces.  Two tiers answer for a piece:

1. a table of the corpus' frequent pieces with their counts, broadcast to every
   worker.  Its size is bounded by ``FREQUENT`` entries whatever the corpus;
2. a bounded cache in each worker, filled by encoding the pieces it misses.

The table only saves time: a piece outside it is encoded, so the counts are
exact with any table.  To build it, each task reports the few pieces that make
up a noticeable share of its own words; their sums choose the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.pieces import PieceCache

FREQUENT = 32_768            # entries of the broadcast table
NOTICEABLE = 20_000          # a task reports pieces with over 1/NOTICEABLE of its words
LONGEST_PIECE = 80
MAX_TOKENS = 4096
_SPACE_MARK = "▁"       # SentencePiece's own sign for a space


def _frequent_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    total = 0
    for batch in batches:
        for text in batch.column(0):
            pieces = (text.as_py() or "").split(" ")
            seen.update(pieces)
            total += len(pieces)
            if len(seen) > 1_000_000:     # drop the tail; frequent pieces stay far above it
                seen = Counter({k: n for k, n in seen.items() if n > total // NOTICEABLE // 2})
    top = {k: n for k, n in seen.items() if n > total // NOTICEABLE and len(k) <= LONGEST_PIECE}
    yield pa.RecordBatch.from_pydict({"piece": pa.array(top.keys(), pa.string()),
                                      "n": pa.array(top.values(), pa.int64())})


def frequent_pieces(docs: DataFrame, size: int = FREQUENT) -> list[str]:
    """The corpus' most frequent space-separated pieces, at most ``size`` of them."""
    reported = docs.select("text").mapInArrow(_frequent_pieces, "piece string, n long")
    top = reported.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece")
    return [row.piece for row in top.limit(size).collect()]


@lru_cache(maxsize=2)
def _model(path: str):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


def encode_length(path: str, text: str) -> int:
    return len(_model(path).encode(text))


_caches: dict[tuple[str, int], PieceCache] = {}


def _lengths(path: str, table: Broadcast) -> PieceCache:
    """This worker's cache on top of the broadcast table."""
    key = (path, id(table.value))
    if key not in _caches:
        _caches.clear()
        _caches[key] = PieceCache(lambda piece: encode_length(path, piece),
                                  longest=LONGEST_PIECE, known=table.value)
    return _caches[key]


def count_tokens(text: str, lengths: PieceCache, path: str) -> int:
    """Tokens of one text: by pieces, or whole where runs of spaces merge with each other."""
    if not text:
        return 0
    if "  " in text or _SPACE_MARK in text or text[0] == " " or text[-1] == " ":
        return encode_length(path, text)
    return sum(map(lengths.__getitem__, text.split(" ")))


def token_counts(docs: DataFrame, model_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Count the tokens of each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``model_path`` is a SentencePiece model that every worker can open.  Returns
    one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` without
    begin or end tokens, and ``over_limit`` (more than ``max_tokens``).  A null
    or empty text has none.
    """
    spark = docs.sparkSession
    frequent = frequent_pieces(docs)
    counts = map(len, _model(model_path).encode(frequent)) if frequent else []
    table = spark.sparkContext.broadcast(dict(zip(frequent, counts)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(model_path, table)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = [count_tokens(text.as_py(), lengths, model_path) for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0),
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > max_tokens for n in tokens], pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
