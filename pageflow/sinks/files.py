"""Line-file sinks: UTF-8 text, one record per line.

Files are committed by Spark's output committer, so a reader never sees a
partial file: data lands in a temporary folder and is moved into place when
the job commits. Batch outputs of a stream go to ``batch_id=<n>`` folders
overwritten as a whole, so a retried batch replaces its own output instead
of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest size of one line file in bytes (10 MiB).
MAX_FILE_BYTES = 10 * 1024 * 1024
# Compression of lines that a bounded run stores; readers know it by the files' names.
STORED = "gzip"
# Bytes that one task writes to one folder.
TASK_BYTES = 128 * 1024 * 1024
# A line over so many times the mean length counts as long.
LONG_LINE = 8


def write_lines(df: DataFrame, path: str, line_col: str = "line", partition_cols: Sequence[str] = (), mode: str = "overwrite", max_records: int | None = None, compression: str | None = None) -> None:
    """Writes one text line per row, optionally in partition folders and with a ``compression`` like gzip."""
    out = df.select(*partition_cols, F.col(line_col).alias("value"))
    writer = out.write.mode(mode).option("encoding", "UTF-8").option("lineSep", "\n")
    if max_records:
        writer = writer.option("maxRecordsPerFile", int(max_records))
    if compression:
        writer = writer.option("compression", compression)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.text(path)


def write_rolled(df: DataFrame, path: str, line_col: str = "line", partition_cols: Sequence[str] = ("dt", "hour"), max_bytes: int = MAX_FILE_BYTES) -> None:
    """Line files in partition folders, each file under ``max_bytes``.

    A folder's lines are gathered in as many tasks as their bytes call for, so the
    number of files follows the data, not the tasks that read it. A file ends after
    as many lines as fit whatever their length. Long lines get files of their own,
    so that a few of them do not make all files small. ``df`` is read several times.
    """
    size = F.octet_length(line_col) + F.lit(1)
    # A struct, since nulls in it are equal. There is one row per folder to broadcast.
    folder = F.struct(*partition_cols).alias("_folder")
    tasks = df.groupBy(folder).agg(F.ceil(F.sum(size) / F.lit(TASK_BYTES)).alias("_tasks"))
    spread = df.withColumn("_salt", F.xxhash64(*df.columns)).withColumn("_folder", folder).join(F.broadcast(tasks), "_folder")
    spread = spread.repartition("_folder", F.pmod("_salt", "_tasks"))
    found = df.agg(F.max(size).alias("longest"), F.avg(size).alias("mean")).first()
    longest = found["longest"] or 1
    ordinary = min(longest, int(LONG_LINE * (found["mean"] or 1)))
    write_lines(spread.where(size <= ordinary), path, line_col, partition_cols, max_records=max(1, max_bytes // ordinary))
    if longest > ordinary:
        write_lines(spread.where(size > ordinary), path, line_col, partition_cols, mode="append", max_records=max(1, max_bytes // longest))


def read_lines(spark, path: str) -> DataFrame:
    """Reads line files back; partition folders become columns."""
    return spark.read.option("encoding", "UTF-8").option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"
