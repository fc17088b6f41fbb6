"""Exact duplicates by sorting content, in DataFrame operations alone.

Rows are range-partitioned by their normalised text at sampled splitters and sorted,
so that equal texts stand next to each other and neighbours are compared in full.
A text with very many copies would fill one partition. Rows are therefore sorted in
two steps: first within salted parts of each text, which leaves one row per part,
then across the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLITTER_CHARS = 24


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``, with its ``carried`` columns, saying which of its copies stays.

    ``keep_id`` is the smallest id among equal texts, ``group_size`` their number,
    ``kept`` whether this row stays, and ``text_sha256`` the digest of the
    normalised text. Nulls count as empty texts. A row without an id stays only if
    no copy has one. Rows that repeat both id and text are kept alike, since nothing
    tells them apart. An empty table gives no rows; other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("content"), *carried)
    rows = rows.withColumn("text_sha256", F.sha2("content", 256))
    # The first characters place a text, the digest separates texts that begin alike.
    place = ["head", "text_sha256"]
    placed = rows.select(
        F.substring("content", 1, _SPLITTER_CHARS).alias("head"),
        "text_sha256",
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"),
        "content",
        "doc_id",
    )
    # A minimum over structs is aggregated on sorted rows: neighbours are compared.
    least, count = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id")).alias("least"), F.count("*").alias("n")
    partial = placed.repartitionByRange(*place, "part").groupBy(*place, "part", "content").agg(least, count)
    groups = (
        partial.repartitionByRange(*place)
        .groupBy(*place, "content")
        .agg(F.min("least").alias("least"), F.sum("n").alias("group_size"))
        .select("text_sha256", F.col("least.doc_id").alias("keep_id"), "group_size")
    )
    return (
        rows.select("doc_id", "text_sha256", *carried)
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", *carried)
    )
