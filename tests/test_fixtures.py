"""Small hand-made inputs with the awkward cases: empty and null text, runs of
spaces, tabs and newlines inside words, other bots, ties and long words.

All names, texts and counts here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from wordtide.operators import changelog, cloud, index, messages, tokens
from wordtide.sources.tables import BOTS, CHAT_EVENTS


def _events(spark, rows):
    full = []
    for i, (author_id, content, event_type) in enumerate(rows):
        full.append((i, 1, 10, author_id, None, None, content, event_type, "default",
                     None, None, None))
    return spark.createDataFrame(full, CHAT_EVENTS)


@pytest.fixture()
def bots(spark):
    return spark.createDataFrame([
        (1, "collector", "collector", "prod", None),
        (2, "collector-staging", "collector", "staging", None),
        (3, "other_bot", "bot", None, None)], BOTS)


def test_filtering_and_tokenising(spark, bots):
    events = _events(spark, [
        (10, "oi mundo", "MESSAGE_CREATE"),
        (11, "oi  Oi oi!", "MESSAGE_CREATE"),
        (1, "oi oi oi", "MESSAGE_CREATE"),          # the collector itself
        (3, " mundo ", "MESSAGE_CREATE"),           # another bot counts
        (10, "bom\ndia a\tb", "MESSAGE_CREATE"),
        (11, "", "MESSAGE_CREATE"),
        (10, None, "MESSAGE_CREATE"),
        (None, "ação 😀", "MESSAGE_CREATE"),         # no author
        (2, "staging words", "MESSAGE_CREATE"),     # the staging collector counts
        (10, "edited text", "MESSAGE_UPDATE")])     # edits are not published
    got = rows_of(tokens.word_count(messages.publishable_messages(events, bots)).collect(),
                  ["word", "word_count"])
    want = Counter({("oi", 2): 1, ("mundo", 2): 1, ("Oi", 1): 1, ("oi!", 1): 1,
                    ("bom\ndia", 1): 1, ("a\tb", 1): 1, ("ação", 1): 1, ("😀", 1): 1,
                    ("staging", 1): 1, ("words", 1): 1})
    assert_same_rows(got, want)
    outcomes = {r["outcome"]: r["n_events"] for r in messages.ingest_outcomes(events, bots).collect()}
    assert outcomes == {"edit": 1, "own_message": 1, "null_content": 1, "published": 7}


def test_pieces_keep_empty_ones(spark):
    df = spark.createDataFrame([(0, 0, ""), (0, 1, " a "), (0, 2, None), (0, 3, "a  b")],
                               "partition int, offset long, content string")
    got = rows_of(tokens.message_pieces(df).collect(), ["offset", "pos", "word"])
    want = Counter([(0, 0, ""), (1, 0, ""), (1, 1, "a"), (1, 2, ""),
                    (3, 0, "a"), (3, 1, ""), (3, 2, "b")])
    assert_same_rows(got, want)


def test_decoding_replaces_each_bad_sequence(spark):
    payloads = [b"a\xff\xfeb", b"\xe2\x82", b"caf\xe9", b"\xed\xa0\x80x", b"ok", b"", None]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset long, value binary")
    got = [r["content"] for r in tokens.decode_payload(df, keep=("offset",)).orderBy("offset").collect()]
    assert got == [None if p is None else p.decode("utf-8", "replace") for p in payloads]


def _docs(spark, rows):
    return spark.createDataFrame(
        [(name, w if w is not None else f"gen-{i}", w, c, None, i, None)
         for i, (name, w, c) in enumerate(rows)],
        "index_name string, doc_id string, word string, word_count bigint, extra string, "
        "seq_no bigint, indexed_at timestamp")


def test_several_indices(spark):
    docs = _docs(spark, [("words", "oi", 5), ("words", "mundo", 2), ("words", "x" * 257, 99),
                         ("words-old", "oi", 3), ("words-old", "dia", 6), ("other", "oi", 100)])
    matched = index.scan_index_pattern(docs, "words*")
    assert matched.count() == 5
    guarded = cloud.keyword_guard(matched)
    table = {r["word"]: (r["max_count"], r["sum_count"], r["doc_count"])
             for r in cloud.terms_all_metrics(guarded).collect()}
    assert table == {"dia": (6, 6, 1), "mundo": (2, 2, 1), "oi": (5, 8, 2)}
    assert cloud.tag_cloud(cloud.terms(guarded, "max")).first()["word"] == "dia"
    assert cloud.tag_cloud(cloud.terms(guarded, "sum")).first()["word"] == "oi"


def test_glob_pattern_escapes_like_characters(spark):
    docs = _docs(spark, [("wordidx-a", "x", 1), ("wordidx_a", "y", 1), ("wordidxa", "z", 1),
                         ("a%b", "q", 1), ("axb", "r", 1)])
    assert {r["word"] for r in index.scan_index_pattern(docs, "wordidx-*").collect()} == {"x"}
    assert {r["word"] for r in index.scan_index_pattern(docs, "a%b").collect()} == {"q"}


@pytest.mark.parametrize("rows,size,want", [
    ([("a", 10), ("b", 7), ("d", 4), ("c", 4), ("e", 1)], 3, [("a", 72.0), ("b", 45.0), ("c", 18.0)]),
    ([("a", 3), ("b", 3)], 50, [("a", 72.0), ("b", 72.0)]),
    ([], 50, []),
])
def test_ties_and_font_sizes(spark, rows, size, want):
    buckets = spark.createDataFrame(rows, "word string, metric bigint")
    got = [(r["word"], r["font_size"]) for r in cloud.tag_cloud(buckets, size).collect()]
    assert sorted(got) == sorted(want)


def test_empty_index_readiness(spark):
    docs = _docs(spark, [])
    row = index.index_readiness(docs, "wordidx-s000").first()
    assert (row["n_docs"], row["has_data"]) == (0, False)


def test_latest_per_key_takes_last_even_if_lower(spark):
    df = spark.createDataFrame([
        ("oi", 5, "2026-03-01 00:00:00", 0, 1), ("oi", 2, "2026-03-02 00:00:00", 0, 2),
        ("oi", 9, "2026-03-02 00:00:00", 0, 1), ("dia", 1, "2026-03-01 00:00:00", 1, 7)],
        "word string, word_count bigint, ts string, partition int, offset bigint") \
        .withColumn("timestamp", F.to_timestamp("ts"))
    got = dict(changelog.latest_per_key(df).collect())
    assert got == {"oi": 2, "dia": 1}


def test_upsert_keeps_other_documents(spark):
    base = spark.createDataFrame([("oi", "oi", 1), ("gen-1", None, None), ("dia", "dia", 4)],
                                 "doc_id string, word string, word_count bigint")
    updates = spark.createDataFrame([("oi", 0), ("novo", 3)], "word string, word_count bigint")
    got = rows_of(index.upsert(base, updates).collect(), ["doc_id", "word", "word_count"])
    assert_same_rows(got, Counter([("oi", "oi", 0), ("gen-1", None, None), ("dia", "dia", 4),
                                   ("novo", "novo", 3)]))


def test_count_resets_across_chunk_boundaries(spark):
    import datetime as dt
    import random
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows, offset = [], 0
    for word in ("hot", "a", "b"):
        for _ in range(60):
            offset += 1
            rows.append((word, rnd.randint(0, 5), base + dt.timedelta(seconds=rnd.randint(0, 30)),
                         rnd.randint(0, 1), offset))
    df = spark.createDataFrame(rows, "word string, word_count bigint, timestamp timestamp, "
                                     "partition int, offset bigint")
    want = Counter()
    by_word = {}
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[4])):
        prev = by_word.get(r[0])
        if prev is not None and r[1] < prev:
            want[(r[0], r[3], r[4], prev, r[1])] += 1
        by_word[r[0]] = r[1]
    for chunk in (1_000_000, 7_000_000, 3_600_000_000):
        got = rows_of(changelog.count_resets(df, chunk_micros=chunk).collect(),
                      ["word", "partition", "offset", "previous_count", "word_count"])
        assert_same_rows(got, want, f"chunk {chunk}")


def test_clouds_come_out_in_rank_order(spark):
    buckets = spark.createDataFrame([(f"w{i}", i % 7) for i in range(100)],
                                    "word string, metric bigint").repartition(5)
    rows = cloud.tag_cloud(buckets, 10).collect()
    assert [(r["metric"], r["word"]) for r in rows] == sorted(
        [(r["metric"], r["word"]) for r in rows], key=lambda t: (-t[0], t[1]))
    ranks = [r["rank"] for r in cloud.ranked(buckets, 10).collect()]
    assert ranks == list(range(1, 11))
