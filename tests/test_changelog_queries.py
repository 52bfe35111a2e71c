"""Changelog and index-maintenance queries against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.compare import assert_same_rows, rows_of
from wordtide.plans import changelog, index


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from tests.conftest import data_dir
    return data_dir(request.param)


def test_parse_and_reject(spark, tables):
    recs = brute.table(tables, "topic_changelog")
    parsed = [(r, brute.parse_record(r["value"])) for r in recs]
    got = rows_of(changelog.parse_changelog_records(spark, tables).collect(),
                  ["partition", "offset", "word", "word_count"])
    want = Counter((r["partition"], r["offset"], w, c) for r, (why, w, c) in parsed if why is None)
    assert_same_rows(got, want, "accepted")
    got = rows_of(changelog.reject_malformed_changelog(spark, tables).collect(),
                  ["partition", "offset", "value", "reason"])
    want = Counter((r["partition"], r["offset"], r["value"], why) for r, (why, _, _) in parsed if why)
    assert_same_rows(got, want, "rejected")
    counts = {r["reason"]: r for r in changelog.reject_reason_counts(spark, tables).collect()}
    expected = Counter(why for _, (why, _, _) in parsed if why)
    assert {k: v["n_records"] for k, v in counts.items()} == dict(expected)
    for k, v in counts.items():
        assert v["share"] == pytest.approx(expected[k] / len(recs))


def test_count_resets(spark, tables):
    by_word = defaultdict(list)
    for r in brute.accepted(tables):
        by_word[r["word"]].append(r)
    want = Counter()
    for w, rs in by_word.items():
        rs.sort(key=brute.order)
        for prev, cur in zip(rs, rs[1:]):
            if cur["word_count"] < prev["word_count"]:
                want[(w, cur["partition"], cur["offset"], prev["word_count"], cur["word_count"])] += 1
    got = rows_of(changelog.count_resets(spark, tables).collect(),
                  ["word", "partition", "offset", "previous_count", "word_count"])
    assert_same_rows(got, want)


def test_resent_records(spark, tables):
    first = {}
    want = Counter()
    for r in sorted(brute.table(tables, "topic_changelog"), key=lambda r: (r["partition"], r["offset"])):
        if r["value"] is None:
            continue
        key = (r["partition"], r["value"])
        if key in first:
            want[(r["partition"], r["offset"], first[key])] += 1
        else:
            first[key] = r["offset"]
    got = rows_of(changelog.resent_changelog_records(spark, tables).collect(),
                  ["partition", "offset", "first_offset"])
    assert_same_rows(got, want)


def _main_docs(tables):
    return [d for d in brute.table(tables, "index_docs") if d["index_name"] == "wordidx-s000"]


def test_drift_and_upsert(spark, tables):
    implied = brute.latest(brute.accepted(tables))
    stored = {d["word"]: d["word_count"] for d in _main_docs(tables) if d["word"] is not None}
    want = Counter()
    for w in set(implied) | set(stored):
        s, i = stored.get(w), implied.get(w)
        if w not in stored or w not in implied or s is None or s != i:
            want[(w, s, i)] += 1
    got = rows_of(changelog.index_drift_report(spark, tables).collect(),
                  ["word", "stored_count", "implied_count"])
    assert_same_rows(got, want, "drift")

    docs = {d["doc_id"]: (d["doc_id"], d["word"], d["word_count"]) for d in _main_docs(tables)}
    for w, c in implied.items():
        docs[w] = (w, w, c)
    got = rows_of(changelog.upsert_changelog_into_index(spark, tables).collect(),
                  ["doc_id", "word", "word_count"])
    assert_same_rows(got, Counter(docs.values()), "upsert")


def test_reseed(spark, tables):
    totals = brute.word_count(brute.input_records(tables))
    docs = {d["doc_id"]: (d["doc_id"], d["word"], d["word_count"]) for d in _main_docs(tables)}
    for w, c in totals.items():
        docs[w] = (w, w, c)
    got = rows_of(changelog.reseed_index_from_topic(spark, tables).collect(),
                  ["doc_id", "word", "word_count"])
    assert_same_rows(got, Counter(docs.values()))


def test_quantiles_are_close_input_values(spark, tables):
    values = sorted(d["word_count"] for d in brute.table(tables, "index_docs")
                    if d["index_name"].startswith("wordidx") and d["word_count"] is not None)
    n = len(values)
    for row in index.approx_count_quantiles(spark, tables).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert positions, row
        assert min(abs(pos - row["p"] * n) for pos in positions) <= 0.005 * n + 1


def test_index_vs_topic_reconciliation(spark, tables):
    recount = brute.word_count(brute.input_records(tables))
    stored = {d["word"]: d["word_count"] for d in _main_docs(tables) if d["word"] is not None}
    want = Counter()
    for w in set(recount) | set(stored):
        s, t = stored.get(w), recount.get(w)
        if w not in stored or w not in recount or s is None or s != t:
            want[(w, s, t)] += 1
    got = rows_of(changelog.index_vs_topic_reconciliation(spark, tables).collect(),
                  ["word", "index_count", "topic_count"])
    assert_same_rows(got, want)
