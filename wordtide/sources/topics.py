"""Topics: an append-only log of records, on Kafka or in a Parquet folder.

Both backends share the broker's record schema (key, value, topic, partition,
offset, timestamp, timestamp_type).  The Parquet backend lets recounts and
replays run from files and is what tests use; Kafka needs the
``spark-sql-kafka-0-10`` package on the cluster.

Positions: ``earliest`` replays the whole log; ``latest`` skips what is there
when the query first starts; a time starts each partition at its first record
stamped then or later.  Kafka does this natively.  For a Parquet topic the offset
below which each partition is skipped is saved in the checkpoint at first start;
a restart on the same checkpoint reuses it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.session import current_run, evaluate
from wordtide.sources.files import ensure_dir, exists, publish_folder
from wordtide.sources.tables import TOPIC_RECORD, stream_parquet

# Timestamp type of records stamped when they are appended (create time).
CREATE_TIME = 0


def kafka_source(spark: SparkSession, bootstrap: str, topic: str, start: str | datetime = "latest",
                 min_partitions: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic as an unbounded table (broker record schema).

    ``start`` is ``earliest``, ``latest`` or a time (UTC if it has no zone); partitions
    without a record from that time on start at their end.
    ``min_partitions`` splits the offset ranges of a topic with few partitions
    over more tasks; ``max_offsets_per_trigger`` bounds a micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic))
    if isinstance(start, datetime):
        reader = (reader.option("startingTimestamp", str(int(_utc(start).timestamp() * 1000)))
                  .option("startingOffsetsByTimestampStrategy", "latest"))
    else:
        reader = reader.option("startingOffsets", start)
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def _utc(time: datetime) -> datetime:
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def kafka_sink_options(bootstrap: str, topic: str) -> dict[str, str]:
    """Writer options that send a ``value`` column to a Kafka topic."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic}


class FileTopic:
    """A topic stored as Parquet files in one folder.

    ``name`` is the topic name stamped on appended records; reads return every
    record in the folder (a shared folder may hold several topics).
    """

    def __init__(self, path: str, name: str, num_partitions: int = 1):
        self.path = path.rstrip("/")
        self.name = name
        self.num_partitions = num_partitions
        self._next_offset: int | None = None

    # reading -----------------------------------------------------------
    def read(self, spark: SparkSession) -> DataFrame:
        """All records now in the topic folder (batch)."""
        if not exists(spark, self.path):
            return spark.createDataFrame([], TOPIC_RECORD)
        return (spark.read.schema(TOPIC_RECORD).option("recursiveFileLookup", "true")
                .parquet(self.path))

    def read_from(self, spark: SparkSession, start: datetime) -> DataFrame:
        """Every record that a stream starting at this time reads (batch)."""
        return self._after(self.read(spark), floors_before(self.read(spark), start))

    @staticmethod
    def _after(records: DataFrame, floors: DataFrame) -> DataFrame:
        joined = records.join(floors, ["topic", "partition"], "left")
        return (joined.filter(F.col("floor_offset").isNull()
                              | (F.col("offset") > F.col("floor_offset")))
                .select(*TOPIC_RECORD.fieldNames()))

    def stream(self, spark: SparkSession, start: str | datetime = "earliest",
               checkpoint: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
        """Records as a stream, from the ``earliest`` or ``latest`` position or a time.

        A time (UTC if it has no zone) starts each partition at the first offset stamped
        then or later; what follows counts whatever its timestamp, as timestamps need not
        follow offsets.  A partition without such an offset starts at its present end.

        The folder is created when missing, so a reader may start before the
        first append.
        """
        ensure_dir(spark, self.path)
        records = stream_parquet(spark, self.path, TOPIC_RECORD, max_files_per_trigger, nested=True)
        if start == "earliest":
            return records
        if start != "latest" and not isinstance(start, datetime):
            raise ValueError("start must be 'earliest', 'latest' or a time")
        if checkpoint is None:
            raise ValueError("a start after the beginning needs the query's checkpoint")
        return self._after(records, start_floors(
            spark, self, checkpoint, start if isinstance(start, datetime) else None))

    # writing -----------------------------------------------------------
    def next_offset(self, spark: SparkSession) -> int:
        """One past the highest offset in the topic (0 when empty).

        The topic's offsets are scanned once per topic object; after that each
        append moves the position on by the records it wrote.  One object
        should be the only writer of its topic, as a streaming sink is.
        """
        if self._next_offset is None:
            row = self.read(spark).agg(F.max("offset").alias("m")).first()
            self._next_offset = 0 if row is None or row["m"] is None else int(row["m"]) + 1
        return self._next_offset

    def append(self, spark: SparkSession, values: DataFrame, batch_id: int | None = None,
               extra: tuple[str, ...] = ()) -> bool:
        """Append each row's ``value`` (bytes) as a key-less record.

        Records of one append share a create timestamp and get consecutive
        offsets after the topic's highest one: rows are counted per task, the
        running sum of those counts gives each task its first offset, and each
        task numbers its rows from there, as a broker assigns offsets.

        The records are written where readers do not look and appear with one
        rename.  ``batch_id`` makes a streaming query's append happen once: the
        folder is named after the query and the batch, so a replayed batch finds
        it and returns False.  ``extra`` columns are kept in the same files.
        """
        name = uuid.uuid4().hex if batch_id is None else f"{current_run(spark)}-{batch_id}"
        visible = f"{self.path}/append={name}"
        if exists(spark, visible):
            evaluate(values)
            return False
        base = self.next_offset(spark)
        task = F.spark_partition_id()
        numbered = values.select(
            *extra, F.col("value").cast("binary").alias("value"), task.alias("_task"),
            (F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)).alias("_row"),
        ).persist()
        try:
            sizes = numbered.groupBy("_task").agg(F.count(F.lit(1)).alias("n"))
            # One row per task: where its numbering starts.  Bounded by the task
            # count, so it is broadcast to the tasks.
            starts = sizes.select(
                "_task", (F.sum("n").over(Window.orderBy("_task")) - F.col("n")).alias("_start"))
            records = numbered.join(F.broadcast(starts), "_task").select(
                *extra,
                F.lit(None).cast("binary").alias("key"),
                F.col("value"),
                F.lit(self.name).alias("topic"),
                F.pmod(F.col("_task"), F.lit(self.num_partitions)).cast("int").alias("partition"),
                (F.lit(base) + F.col("_start") + F.col("_row")).cast("long").alias("offset"),
                F.current_timestamp().alias("timestamp"),
                F.lit(CREATE_TIME).alias("timestamp_type"))
            written = Observation()
            hidden = f"{self.path}/_pending/{uuid.uuid4().hex}"
            (records.observe(written, F.count(F.lit(1)).alias("n"))
             .write.mode("errorifexists").parquet(hidden))
            publish_folder(spark, hidden, visible)
        finally:
            numbered.unpersist()
        self._next_offset = base + written.get["n"]
        return True


def floors_before(records: DataFrame, start: datetime | None = None) -> DataFrame:
    """``topic``, ``partition`` and ``floor_offset``, the last offset to skip.

    Without a time that is the highest offset; with one, the offset before the first
    record stamped then or later.
    """
    floor = F.max("offset")
    if start is not None:
        since = F.timestamp_micros(F.lit(int(_utc(start).timestamp() * 1_000_000)))
        floor = F.coalesce(F.min(F.when(F.col("timestamp") >= since, F.col("offset"))) - 1, floor)
    return records.groupBy("topic", "partition").agg(floor.alias("floor_offset"))


def start_floors(spark: SparkSession, topic: FileTopic, checkpoint: str,
                 start: datetime | None = None) -> DataFrame:
    """The offsets below which a query on this checkpoint skips its topic.

    Saved in the checkpoint on the first start and read back afterwards, so a lost
    checkpoint takes them along.
    """
    path = f"{checkpoint.rstrip('/')}/start-floor"
    if not exists(spark, f"{path}/_SUCCESS"):
        floors_before(topic.read(spark), start).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
