"""Queries that run the text operators over the tables of a folder.

Each takes a session and the folder, reads whole tables and whole texts, and
returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.llm import contamination, exact_copies, filter_audit, lattice, packing, personal_data, quality, repeats, simhash, token_files, toxicity, warc
from pageflow.sources.tables import read_table

_TOKENIZER = "byte_bpe_50k.json"
_PIECES = "piece_bpe_32k.model"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    groups = simhash.near_groups(read_table(spark, base, "documents", "doc_id", "text"), words=3, distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and gives each one's digest."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    return token_files.round_trip(docs, tokenizer_path(), end_id=2).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = contamination.find_passages(
        read_table(spark, base, "documents", "doc_id", "text"), read_table(spark, base, "benchmark", "item_id", "text"), ["doc_id"]
    )
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.withColumn("n_hit", contamination.words_hit()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the copy that stays and the size of its group."""
    return exact_copies.copy_groups(read_table(spark, base, "documents", "doc_id", "text"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    return packing.pack(docs, tokenizer_path(), capacity=1024, end_id=0).drop("ids")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels are kept from training, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _predicted(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each text is a good one, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    labels = read_table(spark, base, "labels", "doc_id", "quality").where(~_held_out(5, 0))
    scored = quality.score(docs, quality.fit(docs, labels), ["doc_id"])
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", _predicted(0.3).alias("predicted"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each text is toxic, from examples among two thirds of the ids."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    labels = read_table(spark, base, "labels", "doc_id", "toxic").where(~_held_out(3, 1))
    scored = toxicity.score(docs, toxicity.fit(docs, labels), ["doc_id"])
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", _predicted(0.7).alias("predicted"), "evidence")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that repeat are removed."""
    left = repeats.remove_repeats(read_table(spark, base, "documents", "doc_id", "text"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archives all pages and looks each of them up again by its address."""
    pages = read_table(spark, base, "pages", "page_id", "url", "html")
    captures = warc.look_up(pages.select("url"), warc.write_archive(pages))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find(read_table(spark, base, "documents", "doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(known, s -> s.kind = {i})) as bigint)").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    every = found.withColumn("every", F.array_sort(F.concat("known", "learned")))
    return every.select("doc_id", *counts, F.sha2(personal_data.rendered("known"), 256).alias("base_sha256"), personal_data.rendered("every").alias("spans"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five filters remove per language, in each of their 120 orders.

    A: under 200 words. B: under half of the words distinct. C: over 3 % capitals.
    D: holds one of ``#$%&*|``. E: the text of a smaller id.
    """
    docs = read_table(spark, base, "documents", "doc_id", "text", "lang")
    rows = filter_audit.store_rows(docs, "#$%&*|", F.coalesce("lang", F.lit("")))
    labels = read_table(spark, base, "labels", "doc_id", "quality", "toxic").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    later = filter_audit.later_copies(rows).withColumn("copy", F.lit(True))
    filters = {
        "A": F.expr("n_words < 200"),
        "B": F.expr("100 * n_distinct < 50 * n_words"),
        "C": F.expr("100 * n_capitals > 3 * n_points"),
        "D": F.col("marked"),
        "E": F.col("copy"),
    }
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    found = filter_audit.interactions(rows.join(later, "row", "left").join(labels, "doc_id", "left"), filters, losses)
    return found.select(
        "part",
        F.array_join("filter_order", "").alias("filter_order"),
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """How likely each text is under a language model learned from six sevenths of them."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    model = lattice.fit(docs.where(~_held_out(7, 2)), os.path.join(os.environ["TOKENIZER_DIR"], _PIECES))
    return lattice.score(docs, model).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
