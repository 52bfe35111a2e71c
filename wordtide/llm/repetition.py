"""Quality rules on repetition: how much of a text is said more than once.

Per text, rolling hashes find the n-grams of several lengths that occur more
than once, and so do those of its lines.  What counts is the share of the text's
characters that all their copies cover, overlaps once: one repeated refrain in a
long text is harmless, a page made of it is not.

Everything happens where the text is read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.llm import blocks as b

# Largest share of a text's characters in n-grams that it holds twice or more, by n.
# Of two or three words, any long text repeats many.
NGRAM_LIMITS = {4: 0.25, 5: 0.22, 7: 0.22, 10: 0.20}
LINE_LIMIT = 0.30            # of a text's characters, in lines that it holds twice or more
MIN_WORDS = 10
MAX_REPEAT_WORDS_PERCENT = 20
BASE_NGRAM = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE_END = 10

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, "
          "ngram_char_share double, line_char_share double")


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Marks of the words inside any of the n-grams that begin at ``starts``."""
    edge = np.bincount(starts, minlength=size + 1)
    edge[n:] -= edge[:-n].copy() if size >= n else 0
    return np.cumsum(edge)[:size] > 0


def _measure(block: b.Block) -> dict[str, np.ndarray]:
    data, at = block.data, block.at
    w = b.words(block)
    count = np.diff(w.at)
    code_points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = code_points[w.ends] - code_points[w.starts]
    word_chars = b.row_sums(chars, w.at)
    out = {"n_words": count, "word_chars": word_chars,
           "n_symbols": b.row_sums(_IS_SYMBOL[data], at)}
    hashes = b.byte_hashes(data)
    grams = b.SpanHashes(hashes.of(w.starts, w.ends))
    index = np.arange(len(w.starts))
    left = w.at[1:][w.row] - index                       # words from here to the text's end
    worst = np.zeros(block.size)
    failed = np.zeros(block.size, bool)
    for n, limit in NGRAM_LIMITS.items():
        start = index[left >= n]
        repeated, _ = b.later_copies(w.row[start], grams.of(start, start + n))
        covered = _covered(start[repeated], n, len(index))
        if n == BASE_NGRAM:
            out["n_repeat_words"] = b.row_sums(covered, w.at)
        share = b.row_sums(chars * covered, w.at) / np.maximum(word_chars, 1)
        worst = np.maximum(worst, share)
        failed |= share > limit

    ends = np.zeros(len(data), bool)
    ends[data == _LINE_END] = True
    line_start = np.unique(np.concatenate([at[:-1], np.flatnonzero(ends) + 1]))
    line_start = line_start[line_start < len(data)]
    line_stop = np.append(line_start[1:], len(data)).astype(np.int64)
    line_row = np.searchsorted(at, line_start, "right") - 1
    line_stop -= ends[line_stop - 1] if len(line_stop) else 0
    first_word = np.searchsorted(w.starts, line_start)
    last_word = np.searchsorted(w.starts, line_stop)
    full = last_word > first_word
    line_start, line_stop, line_row = line_start[full], line_stop[full], line_row[full]
    line_chars = np.concatenate([[0], np.cumsum(chars)])
    line_chars = line_chars[last_word[full]] - line_chars[first_word[full]]
    repeated, copy = b.later_copies(line_row, hashes.of(line_start, line_stop))
    total = lambda x: np.bincount(line_row, x, block.size)[:block.size]
    out["n_dup_lines"] = total(copy).astype(np.int64)
    line_share = total(repeated * line_chars) / np.maximum(word_chars, 1)
    failed |= line_share > LINE_LIMIT
    out["base_failed"] = ((count < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > MAX_REPEAT_WORDS_PERCENT * count))
    out["kept"] = ~out["base_failed"] & ~failed
    out["ngram_char_share"], out["line_char_share"] = worst, line_share
    return out


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in b.blocks(batch.column(1)):
            columns = _measure(block)
            ids = batch.column(0).slice(block.first, block.size)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns.values())],
                                             names=["doc_id", *columns])


def repetition(docs: DataFrame) -> DataFrame:
    """Measure the repetition in each text and judge it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row, repeated rows included:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``;
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text;
    - ``n_repeat_words``: words inside 5-word windows that the text holds twice or more;
    - ``ngram_char_share``, ``line_char_share``: the share of characters in
      n-grams that the text holds twice or more (the largest over all n), and in such lines;
    - ``base_failed``: under 10 words, or over 20 % of them repeated;
    - ``kept``: not ``base_failed`` and within every limit above.

    A null text counts as empty: all zeros, ``base_failed``.
    """
    columns = [name.split()[0] for name in SCHEMA.split(", ")]
    order = ["doc_id", "n_words", "word_chars", "n_symbols", "n_repeat_words", "n_dup_lines"]
    types = dict(x.split() for x in SCHEMA.split(", "))
    made = order + [c for c in columns if c not in order]
    return (docs.select("doc_id", "text")
            .mapInArrow(_batches, ", ".join(f"{c} {types[c]}" for c in made)).select(columns))
