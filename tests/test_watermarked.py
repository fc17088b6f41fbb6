"""Spark's own watermark over a small file stream."""

import datetime as dt

from pageflow.config import PipelineSettings
from pageflow.session import scratch_path
from pageflow.streaming.watermarked import watermarked_counts

SCHEMA = "topic string, partition int, offset bigint, received_at timestamp, user_id bigint, postcode string, webpage string, timestamp bigint"


def test_counts_each_window_once_after_the_watermark(spark):
    e0 = 1704067200
    root = scratch_path(spark, "wm-feed")
    batches = [
        [(1, "A", e0 + 10), (2, "A", e0 + 20), (3, "", e0 + 30)],
        [(4, "B", e0 + 70), (5, "A", e0 + 50)],
        [(6, "A", e0 + 200)],
    ]
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for i, rows in enumerate(batches):
        data = [("t", 0, u, base, u, pc, "/p", t) for u, pc, t in rows]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(f"{root}/b{i}")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(root)
    counts = watermarked_counts(stream, PipelineSettings(as_of_s=e0 + 3600))
    q = counts.writeStream.outputMode("append").format("memory").queryName("wm_counts").start()
    q.processAllAvailable()
    q.stop()
    rows = {(r["postcode"], int(r["window_start"].timestamp()) - e0): r["count"] for r in spark.sql("SELECT * FROM wm_counts").collect()}
    # [0, 60) closes once the watermark passes 60 + 35 s; [60, 120) is closed
    # by the row at 200 only if 200 - 35 >= 120.
    assert rows == {("A", 0): 3, ("B", 60): 1}
