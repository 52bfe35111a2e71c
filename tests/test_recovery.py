"""Recounts after a lost checkpoint, edits, quarantine replays, stored indices and start times.

Every text, count and chat event is made up for the tests.
"""

from __future__ import annotations
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tests.test_restart_safety import _forget_last_commit
from tests.test_streaming import _drain, _emitted, _send
from wordtide.sources import topics
from wordtide.sources.tables import BOTS, CHAT_EVENTS, TOPIC_RECORD, stream_parquet
from wordtide.sources.topics import FileTopic
from wordtide.streaming.archive import archived_offsets, read_archive, start_archive
from wordtide.streaming.counting import start_counting, start_recounted
from wordtide.streaming.edits import MessageTable, WordTally, start_edit_aware_index


def test_recount_goes_on_from_the_true_totals(spark, tmp_path):
    topic, out = FileTopic(str(tmp_path / "in"), "msg-in"), FileTopic(str(tmp_path / "out"), "msg-out")
    _send(spark, topic, ["oi mundo", "oi  Oi"])
    _drain(start_counting(spark, topic.stream(spark), out, str(tmp_path / "lost")))
    _send(spark, topic, ["oi novo"])               # arrives while nobody counts
    ck = tmp_path / "ck"
    _drain(start_recounted(spark, topic, out, str(ck)))
    _forget_last_commit(ck)
    _send(spark, topic, ["mundo dia", None])
    for _ in range(2):
        _drain(start_recounted(spark, topic, out, str(ck)))
    batches = _emitted(spark, out)
    assert batches == [{"oi": 2, "mundo": 1, "Oi": 1}, {"oi": 3, "mundo": 1, "Oi": 1, "novo": 1},
                       {"mundo": 2, "dia": 1}]


def events(spark, path, rows):
    """Rows of message id, author, text, minute written, minute of the edit or None, minute received."""
    at = lambda minute: None if minute is None else datetime(2026, 3, 1, 12, minute)
    spark.createDataFrame(
        [(i, 1, 10, author, None, None, text, "MESSAGE_UPDATE" if edited else "MESSAGE_CREATE", "default",
          at(written), at(edited), at(received)) for i, author, text, written, edited, received in rows],
        CHAT_EVENTS).write.mode("append").parquet(path)


def test_index_follows_edits_in_any_order(spark, tmp_path):
    bots = spark.createDataFrame([(1, "collector", "collector", "prod", None)], BOTS)
    path, ck = str(tmp_path / "events"), tmp_path / "ck"
    messages, index = MessageTable(str(tmp_path / "messages")), WordTally(str(tmp_path / "index"))

    def follow(checkpoint=ck):
        _drain(start_edit_aware_index(spark, stream_parquet(spark, path, CHAT_EVENTS), bots, messages, index,
                                      str(checkpoint), compact_every=2))
        return dict(index.read(spark).collect())

    events(spark, path, [(1, 5, "oi oi mundo", 1, None, 1), (2, None, "oi", 2, None, 2), (3, 1, "own", 3, None, 3)])
    assert follow() == {"oi": 3, "mundo": 1}
    # An edit, the same edit once more, and a message known only from its edit.
    events(spark, path, [(1, 5, "oi dia", 1, 8, 8), (1, 5, "oi dia", 1, 8, 8), (4, 6, "novo", 4, 9, 9)])
    assert follow() == {"oi": 2, "dia": 1, "novo": 1}
    _forget_last_commit(ck)
    # An older edit and the create event come late; a text is taken back.
    events(spark, path, [(1, 5, "late", 1, 7, 20), (4, 6, "first", 4, None, 21), (2, None, None, 2, 22, 22)])
    assert follow() == {"oi": 1, "dia": 1, "novo": 1}
    # A new checkpoint reads everything again, which changes nothing.
    assert follow(tmp_path / "ck2") == {"oi": 1, "dia": 1, "novo": 1}


def test_replayed_batch_is_finished_where_it_stopped(spark, tmp_path, monkeypatch):
    bots = spark.createDataFrame([], BOTS)
    path, ck = str(tmp_path / "events"), str(tmp_path / "ck")
    messages, index = MessageTable(str(tmp_path / "messages")), WordTally(str(tmp_path / "index"))
    start = lambda: start_edit_aware_index(spark, stream_parquet(spark, path, CHAT_EVENTS), bots, messages, index, ck)
    events(spark, path, [(1, 5, "oi mundo", 1, None, 1)])
    with monkeypatch.context() as patch:         # stops between the two commits
        patch.setattr(messages, "write_batch", lambda *_: (_ for _ in ()).throw(OSError("made-up stop")))
        with pytest.raises(Exception, match="made-up stop"):
            start().awaitTermination()
    _drain(start())
    events(spark, path, [(1, 5, "oi", 1, 2, 2)])
    _drain(start())
    assert dict(index.read(spark).collect()) == {"oi": 1}


RECORDS = ['{"palavra":"oi","count":"7"}', '{"palavra":"oi","count":3}', '{"palavra":"dia","count":2}',
           '{"palavra":"dia","count":"1"}', '{"palavra":"x","count":"01"}', '{"palavra":"x","count":" 1"}',
           '{"palavra":"x","count":"+1"}', '{"palavra":"x","count":"1.0"}', '{"palavra":"x","count":"1e2"}',
           '{"palavra":"x","count":"9223372036854775808"}', '{"palavra":"x","count":"1\\n"}',
           '{"palavra":"y","count":"-9223372036854775808"}', "{oops"]


def test_start_time_picks_the_same_records_for_batch_and_stream(spark, tmp_path):
    path, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    at = lambda hour: datetime(2026, 3, 16, hour)

    def land(rows):
        spark.createDataFrame([(None, b"x", "msg-in", p, o, at(h), 0) for p, o, h in rows],
                              TOPIC_RECORD).write.mode("append").parquet(path)

    # Partition 0 has an older stamp after the start; partition 1 nothing late enough yet.
    land([(0, 1, 1), (0, 2, 9), (0, 5, 12), (0, 6, 3), (1, 1, 2), (1, 2, 8)])
    topic, start, got = FileTopic(path, "msg-in"), at(9), []
    wanted = {(0, 2), (0, 5), (0, 6)}
    assert {(r.partition, r.offset) for r in topic.read_from(spark, start).collect()} == wanted

    def read():
        _drain(topic.stream(spark, start, ck).writeStream.trigger(availableNow=True).option("checkpointLocation", ck)
               .foreachBatch(lambda rows, _: got.extend((r.partition, r.offset) for r in rows.collect())).start())

    read()
    land([(0, 7, 1), (1, 3, 1), (2, 1, 1)])        # later offsets count, whatever their stamps
    read()
    assert sorted(got) == sorted(wanted | {(0, 7), (1, 3), (2, 1)})


class FakeReader:
    """Takes the place of a session and its stream reader, and notes the options."""

    def __init__(self):
        self.options, self.readStream = {}, self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self

    def withColumnRenamed(self, *_):
        return self


@pytest.mark.parametrize(("start", "options"), [
    ("earliest", {"startingOffsets": "earliest"}),
    (datetime(2026, 3, 16), {"startingTimestamp": "1773619200000", "startingOffsetsByTimestampStrategy": "latest"})])
def test_kafka_options(start, options):
    reader = FakeReader()
    topics.kafka_source(reader, "broker:9092", "msg-in", start, max_offsets_per_trigger=5)
    assert reader.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "msg-in",
                              "maxOffsetsPerTrigger": "5", **options}


def test_archive_remembers_intervals_of_offsets(spark, tmp_path):
    source, archive, ck = str(tmp_path / "in"), str(tmp_path / "archive"), tmp_path / "ck"

    def land(rows):
        spark.createDataFrame([(None, b"x", "msg-in", p, o, None, 0) for p, o in rows],
                              TOPIC_RECORD).write.mode("append").parquet(source)

    def run(checkpoint=ck):
        _drain(start_archive(spark, FileTopic(source, "msg-in").stream(spark), archive, str(checkpoint)))
        rows = [(r.partition, r.offset) for r in read_archive(spark, archive).collect()]
        assert len(rows) == len(set(rows))
        return set(rows), {tuple(r)[1:] for r in archived_offsets(archive).entries(spark).collect()}

    first = {(0, o) for o in range(99_990, 100_020)} | {(1, 5), (1, 7)}
    land([*first, (0, 100_000)])
    assert run() == (first, {(0, 99_990, 100_019), (1, 5, 5), (1, 7, 7)})
    _forget_last_commit(ck)
    land([(0, 100_001), (0, 100_020), (1, 6), (1, 5), (1, 1)])     # copies, a gap filled, and an early one
    whole = first | {(0, 100_020), (1, 6), (1, 1)}
    assert run() == (whole, {(0, 99_990, 100_020), (1, 1, 1), (1, 5, 7)})
    assert run(tmp_path / "ck2")[0] == whole                      # a new checkpoint reads all again
