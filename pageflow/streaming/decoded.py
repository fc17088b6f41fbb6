"""The streaming job with its decoded events as one more output, a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.config import MESSAGE_KEY, PipelineSettings, StreamPaths
from pageflow.sinks.files import batch_folder
from pageflow.sources.avro import READER_COLUMNS
from pageflow.streaming.job import WindowCountBatch, is_complete

_DECODED = "topic string, partition int, offset bigint, schema_id int, user_id bigint, postcode string, webpage string, timestamp bigint"


def decoded_path(paths: StreamPaths) -> str:
    return f"{paths.raw.rstrip('/')}-decoded"


class DecodedTableBatch(WindowCountBatch):
    """Give this to ``start_stream`` as ``processor_class`` to keep what each batch decodes.

    Every message that decodes gives a row, valid or not, with the id of its writer's schema.
    """

    def _run(self, spark: SparkSession, decoded: DataFrame, n: int, s: PipelineSettings) -> None:
        rows = decoded.where(F.col("error").isNull()).select(*MESSAGE_KEY, "schema_id", *READER_COLUMNS)
        rows.write.mode("overwrite").parquet(batch_folder(decoded_path(self.paths), n))
        super()._run(spark, decoded, n, s)


def decoded_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The decoded events of all committed batches."""
    rows = spark.read.schema(f"{_DECODED}, batch_id bigint").parquet(decoded_path(paths))
    return rows.where(is_complete(spark, paths)).drop("batch_id")
