"""Session helpers: UTC time, the shared checkpoint folder, and scratch paths."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """All window bounds and rendered times are UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local session, a private folder is made
    and registered so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="pageflow-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared checkpoint folder.

    Later steps read only the columns they need, and a lost executor costs no
    recomputation.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slice_count(spark: SparkSession) -> int:
    """How many ordered slices a distributed scan cuts its input into."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def share_library(spark: SparkSession) -> None:
    """Sends this package to all executors, so that a start script needs no other option."""
    package = Path(__file__).parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='pageflow-')}/{package.name}", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
