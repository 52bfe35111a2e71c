"""Pieces of text for byte-level BPE vocabularies, and a bounded cache of what they encode to."""

from __future__ import annotations

from codecs import charmap_decode
from collections.abc import Callable, Mapping

MARKS = "!#$%&*+,-./:;=?@^_~|"      # a run of these behind a word is one piece


class PieceCache(dict):
    """Looks a piece up, computing and keeping what is missing.

    ``known`` entries always stay.  When the computed ones reach ``limit``, those
    not asked for since the last time are dropped, so a long-lived worker's
    memory is bounded; pieces over ``longest`` characters are computed each time.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = 300_000,
                 longest: int = 80, known: Mapping[str, object] | None = None):
        super().__init__(known or {})
        self._known = known or {}
        self._older: dict[str, object] = {}
        self._compute = compute
        self._limit = limit + len(self)
        self._longest = longest

    def __missing__(self, piece: str):
        value = self._older.get(piece)
        if value is None:
            value = self._compute(piece)
        if len(piece) <= self._longest:
            if len(self) >= self._limit:
                self._make_room()
            self[piece] = value
        return value

    def _make_room(self) -> None:
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
            self.update(self._known)

    def renew(self, pieces: set[str]) -> set[str]:
        """Get ready for a batch of pieces; returns those that have to be computed.

        The caller may add them with ``update``: there is room for one batch over the limit.
        """
        self._make_room()
        absent, older = pieces.difference(self), self._older
        found = {piece: older[piece] for piece in absent if piece in older}
        self.update(found)
        return absent.difference(found)


# Byte-level vocabularies write each byte as one printable character: the printable
# ones of Latin-1 as themselves, the others as the characters from 256 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOLS = {b: b for b in _PRINTABLE}
_SYMBOLS |= {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SYMBOLS)}
_SYMBOL_TABLE = "".join(chr(_SYMBOLS[b]) for b in range(256))


def byte_symbols(text: str) -> str:
    """The text's UTF-8 bytes in the characters of a byte-level vocabulary."""
    if text.isascii() and text.isalnum():
        return text
    return charmap_decode(text.encode(), "strict", _SYMBOL_TABLE)[0]


def plain_word(chunk: str, marks: str = MARKS) -> tuple[str, str] | None:
    """A Latin word and the marks behind it, or None for any other chunk.

    Tokenizers split such a chunk right there, so the two parts can be encoded apart.
    """
    word = chunk.rstrip(marks)
    if word.isalpha() and (word.isascii() or max(word) < "\u0250"):
        return word, chunk[len(word):]
    return None
