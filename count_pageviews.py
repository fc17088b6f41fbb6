"""Starts the streaming page-view counts.

    spark-submit count_pageviews.py --servers broker:9092 --topic pageviews --partitions 48 \\
        --schemas s3://bucket/writer_schemas.parquet --output s3://bucket/pageviews

``--help`` lists all options. Stopped and started again with the same ``--output``, the
job goes on where it was.
"""

from pageflow.streaming.main import start

if __name__ == "__main__":
    start()
