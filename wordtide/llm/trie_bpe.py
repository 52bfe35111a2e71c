"""BPE encoding that computes shared prefixes of words once, and its decoding.

For a BPE vocabulary, a token sequence is the encoding of its text exactly if
every neighbouring pair in it is.  The last token of a prefix therefore follows
from the last tokens of shorter prefixes: it is the one token that ends there
and may stand behind the last token of what precedes it.

The distinct new words of a batch form a trie.  Walking it depth first, which is
the words' sorted order, a node's last token is found once, when a word first
needs it, and serves all words below it.  Only the current path is held in memory.
A word's encoding is read off backwards along its path.

Splitting a text into words follows the tokenizer file: its normaliser and
pre-tokeniser run on each new space-separated chunk.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wordtide.llm.blocks import held
from wordtide.llm.pieces import PieceCache, byte_symbols, plain_word

ROWS = 500                   # texts whose new words are encoded together
CACHED = 120_000             # pieces, about 25 MB, and as many that were not asked for lately
DEEP = 100                   # longer words find the tokens along their path in order
_NEVER = 1 << 40


class TrieEncoder:
    """Encodes words given as strings of the vocabulary's symbols.

    ``merges`` lists the merged pairs, earliest first; ``end`` marks the last
    symbol of a word in the vocabulary.
    """

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.vocab, self.end = vocab, end
        self._rank = {pair: i for i, pair in enumerate(merges)}
        self._parts = {}
        for left, right in merges:
            self._parts.setdefault(left + right, (left, right))
        self._fits: dict[tuple[str, str], bool] = {}
        self._spines: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self._tokens = {t for t in vocab if self._stands(t)}
        # The longest token that ends in the same two characters bounds the search.
        self._reach: dict[str, int] = {}
        for token in self._tokens:
            text = token.removesuffix(end)
            tail = text[-2:] + token[len(text):]
            self._reach[tail] = max(len(text), self._reach.get(tail, 1))

    def _stands(self, token: str) -> bool:
        """Whether a token's own text encodes to that token."""
        parts = self._parts.get(token)
        if parts is None:
            return len(token.removesuffix(self.end) if self.end else token) <= 1
        return self._joined_at(*parts) == self._rank[parts]

    def _spine(self, token: str, side: int) -> list[tuple[str, int]]:
        """The token's outermost parts on one side, smallest first, each with the
        rank of the merge that absorbs it."""
        key = (token, side)
        if key not in self._spines:
            steps, absorbed = [], _NEVER
            while token is not None:
                steps.append((token, absorbed))
                parts = self._parts.get(token)
                absorbed = self._rank[parts] if parts else 0
                token = parts[side] if parts else None
            self._spines[key] = steps[::-1]
        return self._spines[key]

    def _joined_at(self, left: str, right: str) -> int:
        """The rank of the first merge across the border of two tokens, or _NEVER."""
        lefts, rights = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            (a, a_gone), (b, b_gone) = lefts[i], rights[j]
            across = self._rank.get((a, b), _NEVER)
            # Equal merges apply from the left, so one inside the left token goes first.
            if across < a_gone and across <= b_gone:
                return across
            if a_gone == b_gone == _NEVER:
                return _NEVER
            if a_gone <= b_gone:
                i += 1
            else:
                j += 1

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether the second token may stand behind the first."""
        if len(self._fits) > 500_000:
            self._fits.clear()
        fits = self._fits[pair] = self._joined_at(*pair) == _NEVER
        return fits

    def _last_token(self, text: str, stop: int, path: list[str | None], end: str = "") -> str:
        """The last token of text[:stop]; path[i] is that of text[:i], once it was asked for."""
        tokens, fits = self._tokens, self._fits
        reach = self._reach.get(text[max(0, stop - 2):stop] + end, 1)
        for start in range(max(0, stop - reach), stop):
            token = text[start:stop] + end
            if token in tokens:
                if start:
                    pair = (path[start] or self._last_token(text, start, path), token)
                    if not (fits[pair] if pair in fits else self._follows(pair)):
                        continue
                if not end:
                    path[stop] = token
                return token
        raise ValueError(f"no encoding for {text!r}")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token ids, in sorted order."""
        vocab, end = self.vocab, self.end
        before, path = "", [None]
        for word in sorted(set(words)):
            if word + end in self._tokens:
                yield word, [vocab[word + end]]
                continue
            shared, size = 0, len(word)
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            path[shared + 1:] = [None] * (size - shared)
            before = word
            if size > DEEP:
                for stop in range(shared + 1, size):
                    self._last_token(word, stop, path)
            ids, stop = [], size
            if size:
                token = self._last_token(word, size, path, end)
                ids.append(vocab[token])
                stop -= len(token) - len(end)
            while stop:
                token = path[stop]
                ids.append(vocab[token])
                stop -= len(token)
            yield word, ids[::-1]


def _packed(encoded: Iterable[tuple[str, list[int]]]) -> Iterator[tuple[str, bytes]]:
    """Ids as unsigned 32-bit integers, little-endian as on all of Spark's platforms."""
    return ((word, array("I", ids).tobytes()) for word, ids in encoded)


class ChunkTokenizer:
    """Encodes and decodes whole texts as the tokenizer file ``path`` defines."""

    def __init__(self, path: str):
        import json

        from tokenizers import Tokenizer
        self._library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._encoder = TrieEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_ids = {t: array("I", [i]).tobytes() for t, i in self._special.items()}
        self._split_special = re.compile(
            "(" + "|".join(map(re.escape, self._special)) + ")" if self._special else r"(?!)")
        self._names = dict(model["vocab"].items()) | self._special
        self._names = {i: name for name, i in self._names.items()}
        self._word_ids = PieceCache(self._encode_word, CACHED, known=self._special_ids)
        self._chunk_ids = PieceCache(self._encode_chunk, CACHED)

    def _encode_word(self, word: str) -> bytes:
        return next(_packed(self._encoder.encode([word])))[1]

    def _words(self, chunk: str) -> list[str]:
        """A chunk's words in the vocabulary's symbols, special tokens as they are."""
        if (plain := plain_word(chunk)) and "İ" not in chunk:
            word, tail = byte_symbols(plain[0].lower()), plain[1]
            return [word, tail] if tail else [word]
        out: list[str] = []
        for part in self._split_special.split(chunk) if "<" in chunk else [chunk]:
            if part in self._special:
                out.append(part)
            elif part:
                part = self._library.normalizer.normalize_str(part)
                out += [w for w, _ in self._library.pre_tokenizer.pre_tokenize_str(part)]
        return out

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self._word_ids.__getitem__, self._words(chunk)))

    def _learn(self, chunks: Iterable[str]) -> None:
        """Encode new chunks, all their new words in one walk."""
        split = {chunk: self._words(chunk) for chunk in chunks}
        new = self._word_ids.renew(set(chain.from_iterable(split.values())))
        self._word_ids.update(_packed(self._encoder.encode(new)))
        ids = self._word_ids.__getitem__
        self._chunk_ids.update({chunk: ids(words[0]) if len(words) == 1 else b"".join(map(ids, words))
                                for chunk, words in split.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        chunks = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(c for c in self._chunk_ids.renew(set().union(*chunks)) if len(c) <= 80)
        return [b"".join(map(self._chunk_ids.__getitem__, row)) for row in chunks]

    def decode(self, ids: bytes) -> str:
        """The tokens' names joined by spaces, special tokens included."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokenizer(path: str) -> ChunkTokenizer:
    """This worker's tokenizer, with what it has cached."""
    return held(ChunkTokenizer, path)


def bpe_round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each text and decode it again.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer_path`` is a BPE tokenizer file without a decoder that every
    worker can open.  Returns one row per input row: ``doc_id``, ``ids``
    (little-endian unsigned 32-bit integers) and ``decoded``.  A null or empty
    text has no ids and decodes to an empty text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids_column, ids in _encoded(batches, tokenizer_path):
            codec = tokenizer(tokenizer_path)
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids_column, "ids": pa.array(ids, pa.binary()),
                "decoded": pa.array(map(codec.decode, ids), pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids binary, decoded string")


def _encoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple[pa.Array, list]]:
    codec = tokenizer(path)
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            yield part.column(0), codec.encode(pc.fill_null(part.column(1), "").to_pylist())
