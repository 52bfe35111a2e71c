"""Streaming jobs over made-up micro-batches: update output, restarts, replays.

Every text and count here is made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from wordtide.operators.changelog import accepted_records, latest_per_key
from wordtide.session import require_json_settings
from wordtide.sources.topics import FileTopic
from wordtide.streaming.counting import start_counting
from wordtide.streaming.top_terms import current_top, start_top_terms, top_list_store


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


def _send(spark, topic, texts):
    values = spark.createDataFrame([(None if t is None else t.encode("utf-8"),) for t in texts],
                                   "value binary")
    topic.append(spark, values)


def _emitted(spark, changelog):
    """Changelog records grouped by the append (micro-batch) that wrote them."""
    require_json_settings(spark)
    rows = accepted_records(changelog.read(spark)).select("timestamp", "word", "word_count").collect()
    batches = {}
    for r in rows:
        batches.setdefault(r["timestamp"], {})[r["word"]] = r["word_count"]
    return [batches[t] for t in sorted(batches)]


def test_update_mode_and_restart_on_same_checkpoint(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "in"), "msg-in")
    out = FileTopic(str(tmp_path / "out"), "msg-out")
    ck = str(tmp_path / "ck")
    _send(spark, topic, ["oi mundo", "oi  Oi"])
    _drain(start_counting(spark, topic.stream(spark), out, ck))
    _send(spark, topic, ["mundo bom", "", None])
    _drain(start_counting(spark, topic.stream(spark), out, ck))
    _send(spark, topic, ["oi dia"])
    _drain(start_counting(spark, topic.stream(spark), out, ck))
    assert _emitted(spark, out) == [{"Oi": 1, "mundo": 1, "oi": 2}, {"bom": 1, "mundo": 2},
                                    {"dia": 1, "oi": 3}]
    # Draining again on the same checkpoint publishes nothing new.
    _drain(start_counting(spark, topic.stream(spark), out, ck))
    assert len(_emitted(spark, out)) == 3


def test_streaming_top_list_equals_full_ranking(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "in"), "msg-in")
    store = top_list_store(str(tmp_path / "top"))
    ck = str(tmp_path / "ck")
    batches = [["b b a", "c"], ["a a", "d d d d"], ["c c c", "e"]]
    seen = []
    for texts in batches:
        _send(spark, topic, texts)
        seen += texts
        _drain(start_top_terms(spark, topic.stream(spark), store, ck, size=2))
        counts = Counter(w for t in seen for w in t.split(" ") if w)
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
        got = sorted(current_top(spark, store).collect(), key=lambda r: r["rank"])
        assert [(r["word"], r["word_count"]) for r in got] == best


def test_appended_offsets_are_dense_and_unique(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "t"), "msg-in", num_partitions=3)
    for n, parts in ((50, 7), (0, 1), (23, 4)):
        values = spark.range(n, numPartitions=parts).select(
            F.col("id").cast("string").cast("binary").alias("value"))
        topic.append(spark, values)
    offsets = sorted(r["offset"] for r in topic.read(spark).collect())
    assert offsets == list(range(73))
    assert topic.next_offset(spark) == 73


def test_counts_live_in_the_checkpoint_state(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "in"), "msg-in")
    out = FileTopic(str(tmp_path / "out"), "msg-out")
    ck = str(tmp_path / "ck")
    _send(spark, topic, ["oi mundo", "oi  Oi", None])
    _drain(start_counting(spark, topic.stream(spark), out, ck))
    state = spark.read.format("statestore").load(ck)
    flat = state.select(F.col("key.word").alias("word"), F.col("value.*"))
    counts = {r[0]: r[1] for r in flat.collect()}
    assert counts == {"oi": 2, "mundo": 1, "Oi": 1}


def test_archive_resumes_without_duplicates(spark, tmp_path):
    from wordtide.sources.tables import TOPIC_RECORD
    from wordtide.streaming.archive import start_archive

    src = str(tmp_path / "src")

    def land(rows):
        spark.createDataFrame([(None, v.encode(), "msg-in", 0, o, None, 0) for o, v in rows],
                              TOPIC_RECORD).write.mode("append").parquet(src)

    land([(0, "a"), (1, "b"), (1, "b")])     # the second (0, 1) row is a copy of the first
    archive, ck = str(tmp_path / "archive"), str(tmp_path / "ck")
    topic = FileTopic(src, "msg-in")
    _drain(start_archive(spark, topic.stream(spark), archive, ck))
    land([(2, "b"), (1, "b")])                # a resend at a new offset, and a late copy
    _drain(start_archive(spark, topic.stream(spark), archive, ck))
    _drain(start_archive(spark, topic.stream(spark), archive, ck))
    rows = sorted((r["offset"], bytes(r["value"]).decode()) for r in spark.read.parquet(archive).collect())
    assert rows == [(0, "a"), (1, "b"), (2, "b")]
