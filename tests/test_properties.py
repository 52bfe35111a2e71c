"""Properties over generated inputs: round trips, conservation and batching laws.

All inputs are generated for the tests.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from wordtide.functions.wire import changelog_value
from wordtide.operators import changelog, tokens
from wordtide.session import require_json_settings

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

words = st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=12)
totals = st.integers(min_value=-2**63, max_value=2**63 - 1)


@SETTINGS
@given(st.lists(st.tuples(words, totals), min_size=1, max_size=40))
def test_pack_then_parse_gives_back_word_and_total(spark, pairs):
    require_json_settings(spark)
    df = spark.createDataFrame(pairs, "word string, word_count bigint")
    packed = df.select(changelog_value("word", "word_count").alias("value"))
    parsed = changelog.classify_records(packed).collect()
    assert all(r["reason"] is None for r in parsed)
    assert Counter((r["word"], r["word_count"]) for r in parsed) == Counter(pairs)


payloads = st.one_of(
    st.none(), st.binary(max_size=30),
    st.builds(lambda w, c, tail: ('{"palavra":%s,"count":%s}%s' % (w, c, tail)).encode("utf-8"),
              st.sampled_from(['"oi"', '"a\\u00e7"', "null", "1", '"x\\"y"']),
              st.sampled_from(["1", "-2", "2.0", '"3"', "1e2", "99999999999999999999"]),
              st.sampled_from(["", " ", "\n", " x", "}", "]", ",1"])))


@SETTINGS
@given(st.lists(payloads, min_size=1, max_size=60))
def test_accepted_plus_rejected_is_the_input(spark, values):
    require_json_settings(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")
    rows = changelog.classify_records(df).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert (r["reason"], r["word"], r["word_count"]) == brute.parse_record(values[r["offset"]])


texts = st.lists(st.one_of(st.none(), st.text(alphabet=" ab\tç\n", max_size=12)), max_size=30)


@SETTINGS
@given(texts, st.integers(min_value=1, max_value=4), st.integers(min_value=1, max_value=5))
def test_any_batching_ends_at_the_full_counts(spark, msgs, n_batches, n_partitions):
    df = spark.createDataFrame([(i % n_batches, t) for i, t in enumerate(msgs)],
                               "batch int, content string").repartition(n_partitions)
    running = changelog.running_totals(tokens.tokens(df, keep=("batch",)), "batch").collect()
    last = {}
    for r in sorted(running, key=lambda r: r["batch"]):
        last[r["word"]] = r["word_count"]
    full = Counter(w for t in msgs if t is not None for w in t.split(" ") if w)
    assert last == dict(full)
    counted = {r["word"]: r["word_count"] for r in tokens.word_count(df).collect()}
    assert counted == dict(full)
    assert sum(counted.values()) == sum(len([w for w in (t or "").split(" ") if w]) for t in msgs)


@SETTINGS
@given(texts)
def test_piece_counts_agree_with_exploded_pieces(spark, msgs):
    from wordtide.functions.text import count_pieces, count_words
    df = spark.createDataFrame([(t,) for t in msgs], "content string")
    row = df.agg(F.sum(count_words("content")).alias("w"),
                 F.sum(count_pieces("content")).alias("p")).first()
    pieces = [p for t in msgs if t is not None for p in t.split(" ")]
    assert (row["w"] or 0) == len([p for p in pieces if p])
    assert (row["p"] or 0) == len(pieces)


buckets = st.dictionaries(st.text(alphabet="abcç😀 ", min_size=1, max_size=4),
                          st.integers(min_value=0, max_value=50), max_size=80)


@SETTINGS
@given(buckets, st.integers(min_value=1, max_value=60))
def test_tag_cloud_is_the_brute_force_top_k(spark, metrics, size):
    from wordtide.operators.cloud import tag_cloud
    df = spark.createDataFrame(list(metrics.items()), "word string, metric bigint")
    got = [(r["word"], r["metric"], r["font_size"]) for r in tag_cloud(df, size).collect()]
    top = sorted(metrics.items(), key=lambda kv: (-kv[1], kv[0]))[:size]
    assert [(w, m) for w, m, _ in got] == top
    if top:
        lo, hi = min(m for _, m in top), max(m for _, m in top)
        for _, m, f in got:
            want = 72.0 if hi == lo else 18 + 54 * (m - lo) / (hi - lo)
            assert abs(f - want) < 1e-9
