"""Cleans a corpus of documents and packs it into training sequences.

    spark-submit corpus_pipeline.py BASE OUTPUT

reads ``documents``, ``labels`` and ``benchmark`` under BASE and writes the packed
sequences to OUTPUT. Each stage takes what the one before kept, and all but the last
return the columns of ``documents``. In every stage a null text counts as empty, and
an empty table passes through. Of copies one row stays, also where ids are missing or
repeated.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm import contamination, exact_copies, packing, simhash, toxicity
from pageflow.llm.queries import tokenizer_path
from pageflow.session import saved, share_library
from pageflow.sources.tables import read_table

TOXIC = 0.7
_BATCH_BYTES = 4_000_000


def small_arrow_batches(spark: SparkSession) -> None:
    """Lets Spark send texts to Python in batches of a few megabytes, not of 10,000 documents.

    Executors and their Python workers each hold whole batches. The setting stays, since a
    stage's result is computed only after the stage has returned.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))


@dataclass(frozen=True)
class StoredRows:
    """Documents stored with a unique ``row``, under column names that clash with none.

    Operators get the row and the columns they judge by, so that whole documents don't
    pass through Python, and what they decide holds for that row alone.
    """

    table: DataFrame
    columns: list[str]

    @staticmethod
    def of(docs: DataFrame) -> StoredRows:
        small_arrow_batches(docs.sparkSession)
        names = [f"column_{i}" for i in range(len(docs.columns))]
        return StoredRows(saved(docs.toDF(*names).withColumn("row", F.monotonically_increasing_id())), docs.columns)

    def select(self, *columns: str) -> DataFrame:
        return self.table.select("row", *(F.col(f"column_{self.columns.index(c)}").alias(c) for c in columns))

    def without(self, gone: DataFrame) -> DataFrame:
        """The documents whose ``row`` is not in ``gone``, with their own columns."""
        # Stored, so that Spark knows its size before it plans the join.
        return self.table.join(saved(gone.select("row")), "row", "left_anti").drop("row").toDF(*self.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents whose nearest labelled examples are toxic."""
    rows = StoredRows.of(docs)
    model = toxicity.fit(rows.select("doc_id", "text"), read_table(spark, base, "labels", "doc_id", "toxic"))
    return rows.without(toxicity.score(rows.select("text"), model, ["row"]).where(F.col("score") >= TOXIC))


def _all_but_first(groups: DataFrame, group: str, doc_id: str, row: str) -> DataFrame:
    """The ``row`` of all rows of a group but that with the smallest id, nulls last."""
    first = F.min(F.struct(F.isnull(doc_id), doc_id, row))[row].alias("first")
    several = saved(groups.groupBy(group).agg(first, F.count("*").alias("n")).where("n > 1").select(group, "first"))
    return groups.join(several, group).where(F.col(row) != F.col("first")).select(F.col(row).alias("row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one row of each text: that with the smallest id."""
    rows = StoredRows.of(docs)
    copies = saved(exact_copies.copy_groups(rows.select("doc_id", "text"), carried=("row",)).where("group_size > 1"))
    # Where an id is repeated with its text, several rows are to stay, but one is enough.
    return rows.without(copies.where("not kept").select("row").union(_all_but_first(copies.where("kept"), "text_sha256", "doc_id", "row")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: that with the smallest id."""
    rows = StoredRows.of(docs)
    # Grouped by row, since different texts may share an id.
    named = rows.select("doc_id", "text").withColumnRenamed("doc_id", "document")
    groups = saved(simhash.near_groups(named, words=3, distance=2, id_column="row", carried=("document",)))
    return rows.without(_all_but_first(groups, "component_id", "document", "doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents of which benchmark passages make up a twentieth or more."""
    rows = StoredRows.of(docs)
    items = read_table(spark, base, "benchmark", "item_id", "text")
    found = contamination.find_passages(rows.select("text"), items, ["row"]).withColumn("n_hit", contamination.words_hit())
    return rows.without(found.where(contamination.contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their ids."""
    small_arrow_batches(spark)
    # Executors still hold memory of the stages before, so this takes less than it would alone.
    return packing.pack(docs, tokenizer_path(), capacity=1024, end_id=0, remembered=300_000, text_bytes=1_000_000)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, base))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    share_library(session)
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
