"""Writers of streaming jobs after a stop in a bad moment or on a new checkpoint."""

from __future__ import annotations

from pathlib import Path

from tests.test_streaming import _drain, _emitted, _send
from wordtide.sources.topics import FileTopic
from wordtide.streaming.counting import start_counting
from wordtide.streaming.top_terms import current_top, start_top_terms, top_list_store


def _forget_last_commit(checkpoint: Path) -> None:
    """Leave the checkpoint as a stop between a batch's output and Spark's own commit does."""
    last = max((p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()),
               key=lambda p: int(p.name))
    for file in (last, last.with_name(f".{last.name}.crc")):
        file.unlink(missing_ok=True)


def _records(spark, topic, values):
    topic.append(spark, spark.createDataFrame([(v.encode(),) for v in values], "value binary"))


def test_replayed_count_publishes_nothing_twice(spark, tmp_path):
    topic, out = FileTopic(str(tmp_path / "in"), "msg-in"), FileTopic(str(tmp_path / "out"), "msg-out")
    ck = tmp_path / "ck"
    _send(spark, topic, ["oi oi"])
    _drain(start_counting(spark, topic.stream(spark), out, str(ck)))
    _forget_last_commit(ck)
    _send(spark, topic, ["oi"])
    _drain(start_counting(spark, topic.stream(spark), out, str(ck)))
    assert _emitted(spark, out) == [{"oi": 2}, {"oi": 3}]


def test_empty_checkpoint_at_a_used_path_publishes_again(spark, tmp_path):
    topic, out = FileTopic(str(tmp_path / "in"), "msg-in"), FileTopic(str(tmp_path / "out"), "msg-out")
    ck = tmp_path / "ck"
    _send(spark, topic, ["oi oi"])
    _drain(start_counting(spark, topic.stream(spark, "latest", str(ck)), out, str(ck)))
    _send(spark, topic, ["oi"])
    _drain(start_counting(spark, topic.stream(spark, "latest", str(ck)), out, str(ck)))
    ck.rename(tmp_path / "lost")
    _drain(start_counting(spark, topic.stream(spark, "latest", str(ck)), out, str(ck)))
    _send(spark, topic, ["oi oi oi oi"])
    _drain(start_counting(spark, topic.stream(spark, "latest", str(ck)), out, str(ck)))
    assert _emitted(spark, out) == [{"oi": 1}, {"oi": 4}]


def test_new_counting_run_starts_a_new_top_list(spark, tmp_path):
    store = top_list_store(str(tmp_path / "top"))
    for run, text in enumerate(["oi oi oi", "oi dia"]):
        topic = FileTopic(str(tmp_path / f"in{run}"), "msg-in")
        _send(spark, topic, [text])
        _drain(start_top_terms(spark, topic.stream(spark), store, str(tmp_path / f"ck{run}")))
    assert {r.word: r.word_count for r in current_top(spark, store).collect()} == {"oi": 1, "dia": 1}


def test_unpublished_append_is_invisible(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "t"), "msg-in")
    _send(spark, topic, ["a"])
    # Files of an append that stopped before its folder was renamed.
    topic.read(spark).write.parquet(f"{topic.path}/_pending/stopped")
    assert topic.read(spark).count() == 1
    _drain(topic.stream(spark).writeStream.format("memory").queryName("seen_once")
           .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    assert spark.table("seen_once").count() == 1
