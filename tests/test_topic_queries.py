"""Input-topic queries against plain-Python versions on whole tables."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests import brute
from tests.compare import assert_same_rows, rows_of
from wordtide.plans import topic


@pytest.fixture(scope="module")
def records(sf001):
    return brute.input_records(sf001)


def test_decode_topic_payload(spark, sf001, records):
    got = rows_of(topic.decode_topic_payload(spark, sf001).collect(), ["partition", "offset", "content"])
    want = Counter((r["partition"], r["offset"], brute.decode(r["value"])) for r in records)
    assert_same_rows(got, want)


def test_split_message_tokens(spark, sf001, records):
    got = rows_of(topic.split_message_tokens(spark, sf001).collect(),
                  ["partition", "offset", "pos", "word"])
    want = Counter()
    for r in records:
        text = brute.decode(r["value"])
        if text is not None:
            for i, piece in enumerate(text.split(" ")):
                want[(r["partition"], r["offset"], i, piece)] += 1
    assert_same_rows(got, want)


def test_word_count_and_json_records(spark, sf001, records):
    want = brute.word_count(records)
    got = rows_of(topic.word_count(spark, sf001).collect(), ["word", "word_count"])
    assert_same_rows(got, Counter(want.items()))
    packed = topic.changelog_json_records(spark, sf001).collect()
    assert len(packed) == len(want)
    for row in packed:
        text = bytes(row["value"]).decode("utf-8")
        assert json.loads(text) == {"palavra": row["word"], "count": row["word_count"]}
        assert text.startswith('{"palavra":') and ", " not in text.replace(row["word"], "")


def test_vocabulary_and_reconciliation(spark, sf001, records):
    counts = brute.word_count(records)
    pieces = sum(len(brute.decode(r["value"]).split(" ")) for r in records if r["value"] is not None)
    row = topic.vocabulary_size(spark, sf001).first()
    assert row["n_records"] == len(records)
    assert row["n_tokens"] == sum(counts.values())
    assert row["n_words"] == len(counts)
    assert row["n_empty_pieces"] == pieces - sum(counts.values())
    recon = {r["partition"]: r for r in topic.token_reconciliation(spark, sf001).collect()}
    assert sum(r["n_tokens"] for r in recon.values()) == sum(counts.values())
    for p, r in recon.items():
        mine = [x for x in records if x["partition"] == p]
        assert r["n_records"] == len(mine)
        assert r["n_null_values"] == sum(x["value"] is None for x in mine)
        bad = 0
        for x in mine:
            if x["value"] is not None:
                try:
                    x["value"].decode("utf-8")
                except UnicodeDecodeError:
                    bad += 1
        assert r["n_bad_utf8"] == bad


def test_running_count_changelog(spark, sf001, records):
    got = rows_of(topic.running_count_changelog(spark, sf001).collect(),
                  ["batch_day", "word", "word_count"])
    want = Counter((d, w, n) for (d, w), n in brute.running_by_day(records).items())
    assert_same_rows(got, want)


def test_approximations_within_bounds(spark, sf001, records):
    counts = brute.word_count(records)
    n = sum(counts.values())
    row = topic.approx_vocabulary_size(spark, sf001).first()
    assert row["n_tokens"] == n
    assert abs(row["n_words_estimate"] - len(counts)) <= 0.02 * len(counts)
    top = {r["word"]: r["estimated_count"] for r in topic.approx_top_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in top
        if c < 0.0025 * n:
            assert w not in top
    for w, est in top.items():
        assert abs(est - counts[w]) <= 0.001 * n


def test_casefolded_word_count_against_python(spark, sf001):
    import unicodedata
    from wordtide.plans import chat
    counts = Counter()
    forms = Counter()
    for w, c in brute_chat_counts(sf001).items():
        key = unicodedata.normalize("NFC", unicodedata.normalize("NFC", w).casefold())
        counts[key] += c
        forms[key] += 1
    got = rows_of(chat.casefolded_word_count(spark, sf001).collect(), ["word", "word_count", "n_forms"])
    assert_same_rows(got, Counter((w, counts[w], forms[w]) for w in counts))


def brute_chat_counts(tables_dir):
    collector = {b["account_id"] for b in brute.table(tables_dir, "bots")
                 if b["role"] == "collector" and b["deployment"] == "prod"}
    counts = Counter()
    for e in brute.table(tables_dir, "chat_events"):
        if e["event_type"] == "MESSAGE_CREATE" and e["author_id"] not in collector:
            counts.update(brute.words_of(e["content"]))
    return counts
