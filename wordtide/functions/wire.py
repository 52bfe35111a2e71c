"""The changelog wire format: one compact JSON object per changed word total.

A record is ``{"palavra": word, "count": total}`` as UTF-8 bytes.  Readers
accept a record only when the bytes are valid UTF-8 holding exactly one JSON
object (JSON white space around it allowed) whose ``palavra`` is a string and
whose ``count`` is an integer that fits in 64 bits.  Anything else gets the
first reason that applies, in this order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import decode_utf8

# Field names of the wire format (Portuguese for "word" and "count").
WORD_FIELD = "palavra"
COUNT_FIELD = "count"

# Reasons a changelog record is set aside, in the order they are tested.
REJECT_REASONS = ("null_payload", "bad_utf8", "bad_json", "not_object",
                  "missing_key", "bad_count")

# Variant types a JSON integer literal can take; fractions become decimals,
# exponents doubles and integers beyond 64 bits wide decimals.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# How JSON writes an integer: no plus sign, no leading zeros.
JSON_INTEGER = r"\A-?(0|[1-9][0-9]*)\z"


def changelog_value(word: Column | str, count: Column | str) -> Column:
    """Encode a word and its total as the compact JSON record's bytes.

    Non-ASCII characters are written as themselves; quotes, backslashes and
    control characters are escaped.
    """
    w = F.col(word) if isinstance(word, str) else word
    c = F.col(count) if isinstance(count, str) else count
    return F.to_json(F.struct(w.alias(WORD_FIELD), c.alias(COUNT_FIELD))).cast("binary")


def single_json_value(text: Column) -> Column:
    """True when ``text`` is one JSON value with only white space around it.

    JSON parsers stop after the first complete value, so trailing text needs a
    check of its own.  Wrapped as ``[text]`` the text is one array element
    unless what follows the first value starts with ``]``; wrapped as
    ``{"k":text}`` it is one field unless what follows starts with ``}``.
    Text after the value cannot start with both, so requiring exactly one
    element and exactly one field rejects any trailing text.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))))
    return F.coalesce((as_array == 1) & (as_object == 1), F.lit(False))


def parse_changelog(value: Column | str) -> dict[str, Column]:
    """Columns ``reason``, ``word`` and ``word_count`` for a record's bytes.

    ``reason`` is null for an accepted record; ``word`` and ``word_count`` are
    set only then.  ``parsed_changelog`` gives the same result with each record
    parsed once.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return _classify(v, text, F.try_parse_json(text))


def _classify(v: Column, text: Column, parsed: Column, quoted_counts: bool = False) -> dict[str, Column]:
    word_v = F.variant_get(parsed, f"$.{WORD_FIELD}", "variant")
    count_v = F.variant_get(parsed, f"$.{COUNT_FIELD}", "variant")
    is_integer = F.schema_of_variant(count_v).isin(*_INTEGER_TYPES)
    count = F.try_variant_get(parsed, f"$.{COUNT_FIELD}", "bigint")
    if quoted_counts:
        quoted = F.try_variant_get(parsed, f"$.{COUNT_FIELD}", "string")
        in_quotes = ((F.schema_of_variant(count_v) == "STRING") & quoted.rlike(JSON_INTEGER)
                     & quoted.try_cast("bigint").isNotNull())
        count = F.when(in_quotes, quoted.try_cast("bigint")).otherwise(count)
        is_integer = is_integer | in_quotes
    reason = (F.when(v.isNull(), F.lit("null_payload"))
              .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
              .when(parsed.isNull() | ~single_json_value(text), F.lit("bad_json"))
              .when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("not_object"))
              .when(~F.schema_of_variant(word_v).eqNullSafe("STRING"), F.lit("missing_key"))
              .when(~F.coalesce(is_integer, F.lit(False)), F.lit("bad_count")))
    accepted = reason.isNull()
    return {
        "reason": reason,
        "word": F.when(accepted, F.variant_get(parsed, f"$.{WORD_FIELD}", "string")),
        "word_count": F.when(accepted, count),
    }


def parsed_changelog(records: DataFrame, value: str = "value",
                     quoted_counts: bool = False) -> DataFrame:
    """``records`` plus ``reason``, ``word`` and ``word_count``, parsing each value once.

    With ``quoted_counts``, a count may also be a JSON string that holds nothing but a
    JSON integer of 64 bits, as some producers write it.

    The text and its parse come out of a generator that yields exactly one
    row per record.  The optimizer cannot move a later filter on the outcome
    beneath a generator's output, so such a filter does not parse every value
    a second time.
    """
    text = F.col(value).cast("string")
    staged = records.select("*", F.inline(F.array(F.struct(
        text.alias("_text"), F.try_parse_json(text).alias("_parsed")))))
    cols = _classify(F.col(value), F.col("_text"), F.col("_parsed"), quoted_counts)
    return staged.select(*[F.col(c) for c in records.columns],
                         cols["reason"].alias("reason"), cols["word"].alias("word"),
                         cols["word_count"].alias("word_count"))


__all__ = ["WORD_FIELD", "COUNT_FIELD", "REJECT_REASONS", "changelog_value",
           "parse_changelog", "parsed_changelog", "single_json_value", "decode_utf8"]
