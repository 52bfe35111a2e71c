"""Parquet topics: start positions per partition and reading while empty.

The payloads are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from wordtide.sources.tables import TOPIC_RECORD
from wordtide.sources.topics import FileTopic, start_floors


def _records(spark, rows):
    return spark.createDataFrame(
        [(None, v.encode(), "msg-in", p, o, None, 0) for p, o, v in rows], TOPIC_RECORD)


def test_latest_floor_per_partition_and_new_partitions(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "t"), "msg-in")
    _records(spark, [(0, 0, "a"), (0, 1, "b"), (1, 0, "c")]).write.parquet(topic.path)
    ck = str(tmp_path / "ck")
    floors = {(r["partition"]): r["floor_offset"] for r in start_floors(spark, topic, ck).collect()}
    assert floors == {0: 1, 1: 0}
    _records(spark, [(0, 2, "d"), (1, 1, "e"), (2, 0, "f")]).write.mode("append").parquet(topic.path)
    # The saved floor is reused, and a partition that appeared later is read from its start.
    assert {r["partition"]: r["floor_offset"]
            for r in start_floors(spark, topic, ck).collect()} == floors
    stream = topic.stream(spark, "latest", ck)
    query = (stream.select(F.col("value").cast("string").alias("v")).writeStream
             .format("memory").queryName("latest_floor_check")
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r["v"] for r in spark.table("latest_floor_check").collect()) == ["d", "e", "f"]


def test_reading_a_topic_before_its_first_append(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "empty"), "msg-in")
    assert topic.read(spark).count() == 0
    assert topic.next_offset(spark) == 0
