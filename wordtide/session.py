"""Session settings and the shared work folder.

Jobs that write (topics, indices, checkpoints, snapshots) put their files in a
fresh folder under the cluster's shared checkpoint root, read from the session
(``spark.checkpoint.dir``).  A local session without that setting gets a
private folder, as in tests; a cluster session without it is an error, because
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every wordtide job relies on or benefits from.
RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Calendar days of event times are UTC days.
    "spark.sql.session.timeZone": "UTC",
    # The changelog wire format lets a repeated field name take its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state grows with the vocabulary; keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the changed keys of each micro-batch, not a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "wordtide",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings above (plus ``extra``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_json_settings(spark: SparkSession) -> None:
    """Make sure JSON parsing keeps the last value of a repeated field."""
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local session may fall back to a private temporary folder, which
    then becomes the session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="wordtide-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses: ``<checkpoint root>/wordtide/<name>-<id>``."""
    return f"{checkpoint_root(spark)}/wordtide/{name}-{uuid.uuid4().hex[:12]}"



def current_run(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being written, if any.

    Spark keeps it in the checkpoint: a restart has the same id, and a query on a
    new checkpoint has a new one even if the path was used before.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def evaluate(rows) -> None:
    """Compute a replayed batch without writing it, so that its streaming state is committed."""
    rows.write.format("noop").mode("overwrite").save()
