"""Small file-system helpers over the Hadoop API (works for any Spark path)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing file (not a folder)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries of a folder, sorted; subfolders are not searched."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(name for name in found if not name.startswith(("_", ".")))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; it is there or it is not, never half-written."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, False).close()


def publish_folder(spark: SparkSession, hidden: str, visible: str) -> None:
    """Make a finished folder visible to readers with one rename."""
    fs, source = _fs(spark, hidden)
    _, target = _fs(spark, visible)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"cannot rename {hidden} to {visible}")


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the folder (and its parents) when it does not exist yet."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)
