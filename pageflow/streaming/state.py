"""Versioned state of the streaming job, kept as small Parquet tables.

Version ``n`` holds the state after micro-batch ``n``: the largest valid
event time per topic partition (``marks``) and the counts of windows still
inside their grace period (``windows``). A version counts only once its
commit marker exists, and the marker is written after every output of the
batch, so a batch retried after a failure reads version ``n - 1`` again and
overwrites whatever it had half-written. Batches run one after another: all up
to the newest committed version are complete, and older versions aren't needed.

Listing and marker files go through Hadoop's FileSystem API, so the same
code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKS_SCHEMA = "topic string, partition int, mark_s bigint"
WINDOWS_SCHEMA = "postcode string, window_start_s bigint, on_time bigint, late bigint, emitted boolean"
COMMIT = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={int(version)}"


def flush_marker(root: str, version: int) -> str:
    """The file that says that the windows open after a version were flushed."""
    return f"{root.rstrip('/')}/flushed={int(version)}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and exists(spark, f"{root.rstrip('/')}/{name}/{COMMIT}"):
            out.append(int(name[2:]))
    return sorted(out)


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return exists(spark, f"{version_path(root, version)}/{COMMIT}")


def last_committed(spark: SparkSession, root: str) -> int | None:
    """The newest version; few are kept, so listing them is cheap."""
    return max(committed_versions(spark, root), default=None)


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest committed version before ``batch_id``: almost always the one before it."""
    if batch_id > 0 and is_committed(spark, root, batch_id - 1):
        return batch_id - 1
    return max((v for v in committed_versions(spark, root) if v < batch_id), default=None)


def discard(spark: SparkSession, root: str, version: int) -> None:
    """Removes a version; only the run that wrote it may ask for that."""
    fs, p = _fs(spark, version_path(root, version))
    fs.delete(p, True)


def load(spark: SparkSession, root: str, version: int | None) -> tuple[DataFrame, DataFrame]:
    if version is None:
        return spark.createDataFrame([], MARKS_SCHEMA), spark.createDataFrame([], WINDOWS_SCHEMA)
    base = version_path(root, version)
    return spark.read.schema(MARKS_SCHEMA).parquet(f"{base}/marks"), spark.read.schema(WINDOWS_SCHEMA).parquet(f"{base}/windows")


def save(spark: SparkSession, root: str, version: int, marks: DataFrame, windows: DataFrame) -> None:
    base = version_path(root, version)
    marks.select("topic", "partition", "mark_s").write.mode("overwrite").parquet(f"{base}/marks")
    windows.select("postcode", "window_start_s", "on_time", "late", "emitted").write.mode("overwrite").parquet(f"{base}/windows")


def commit(spark: SparkSession, root: str, version: int) -> None:
    touch(spark, f"{version_path(root, version)}/{COMMIT}")
