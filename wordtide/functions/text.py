"""Text expressions: payload decoding and splitting at single spaces.

Words are exactly what lies between U+0020 spaces.  Tabs, newlines, no-break
and zero-width spaces stay inside words, and nothing is case-folded, trimmed or
normalised, so ``Oi``, ``oi`` and ``oi!`` are three different words.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The one character that separates words.
WORD_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Payload bytes to text; each ill-formed byte sequence becomes one U+FFFD.

    A null payload gives null and empty bytes give the empty string.  Decoding
    never fails, and equal texts compare equal however they were mangled.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str) -> Column:
    """True when the payload bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Text to its UTF-8 bytes, unchanged; null stays null."""
    return _col(text).cast("binary")


def split_on_space(text: Column | str) -> Column:
    """All pieces between single spaces, empty ones included.

    ``''`` gives one empty piece and ``' a '`` gives ``'', 'a', ''``.
    """
    return F.split(_col(text), WORD_SEPARATOR, -1)


def count_words(text: Column | str) -> Column:
    """Number of non-empty pieces: the maximal runs of non-space characters."""
    return F.coalesce(F.regexp_count(_col(text), F.lit("[^ ]+")), F.lit(0)).cast("long")


def count_pieces(text: Column | str) -> Column:
    """Number of pieces, empty ones included: spaces plus one (0 for null)."""
    t = _col(text)
    spaces = F.length(t) - F.length(F.replace(t, F.lit(WORD_SEPARATOR), F.lit("")))
    return F.coalesce(spaces + 1, F.lit(0)).cast("long")


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (not bytes, not UTF-16 units)."""
    return F.char_length(_col(text))


# A user mention as the chat gateway writes it, and a web link.
MENTION_PATTERN = "<@!?[0-9]+>"
LINK_PATTERN = "https?://[^ ]+"


def count_matches(text: Column | str, pattern: str) -> Column:
    """Occurrences of ``pattern`` in the text (0 for null)."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(pattern)), F.lit(0)).cast("long")


def nfc(text: Column | str) -> Column:
    """Unicode NFC form of the text: composed accents, otherwise unchanged.

    Spark has no normalisation function, so this runs in Arrow batches; the
    batch function is self-contained, so it ships to Python workers by value.
    """
    def normalize(words: pd.Series) -> pd.Series:
        return words.str.normalize("NFC")

    return F.pandas_udf(normalize, "string")(_col(text))


def nfc_casefold(text: Column | str) -> Column:
    """NFC form after Unicode full case folding (``Oi``, ``OI`` and ``oi`` agree).

    Folding follows the Unicode case-folding table as Python applies it; the
    result is normalised to NFC again, since folding can decompose.
    """
    def fold(words: pd.Series) -> pd.Series:
        return words.str.normalize("NFC").str.casefold().str.normalize("NFC")

    return F.pandas_udf(fold, "string")(_col(text))
