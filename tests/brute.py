"""Plain-Python versions of the queries, row by row, for small tables.

They follow the query definitions directly and share no code with the
library, so agreement means both read the definitions the same way.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def input_records(tables_dir: str) -> list[dict]:
    return [r for r in table(tables_dir, "topic_input") if r["topic"] == "msg-in"]


def words_of(text):
    return [] if text is None else [w for w in text.split(" ") if w != ""]


def word_count(records) -> Counter:
    c = Counter()
    for r in records:
        c.update(words_of(decode(r["value"])))
    return c


def parse_record(b):
    """(reason, word, count) of one changelog payload."""
    if b is None:
        return ("null_payload", None, None)
    try:
        s = b.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8", None, None)

    def no_constants(x):
        raise ValueError(x)
    try:
        o = json.loads(s, parse_constant=no_constants)
    except ValueError:
        return ("bad_json", None, None)
    if not isinstance(o, dict):
        return ("not_object", None, None)
    w = o.get("palavra")
    if not isinstance(w, str):
        return ("missing_key", None, None)
    c = o.get("count")
    if type(c) is not int or not -2**63 <= c < 2**63:
        return ("bad_count", None, None)
    return (None, w, c)


def order(r):
    return (r["timestamp"], r["partition"], r["offset"])


def accepted(tables_dir: str) -> list[dict]:
    out = []
    for r in table(tables_dir, "topic_changelog"):
        reason, w, c = parse_record(r["value"])
        if reason is None:
            out.append({**r, "word": w, "word_count": c})
    return out


def latest(acc: list[dict]) -> dict:
    state = {}
    for r in sorted(acc, key=order):
        state[r["word"]] = r["word_count"]
    return state


def utc_day(ts: dt.datetime) -> dt.date:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def running_by_day(records) -> dict:
    per_day = defaultdict(Counter)
    for r in records:
        per_day[utc_day(r["timestamp"])].update(words_of(decode(r["value"])))
    totals, out = Counter(), {}
    for day in sorted(per_day):
        totals.update(per_day[day])
        for w in per_day[day]:
            out[(day, w)] = totals[w]
    return out


def lower_median(offsets: list[int]) -> int:
    s = sorted(offsets)
    return s[(len(s) - 1) // 2]
