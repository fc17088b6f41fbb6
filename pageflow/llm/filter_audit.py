"""How text filters overlap: what each removes, depending on which ran before it.

The ids that fail a filter are stored as a table of their own. An anti-join with the
tables of the filters that ran earlier leaves what a filter removes, and a semi-join
what it would have removed had they not been there. Both are computed once for each
set of earlier filters rather than for each order, since their order changes nothing.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import map_texts
from pageflow.session import saved, scratch_path

#: The orders grow with the factorial of the number of filters.
MOST_FILTERS = 6
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SALTS = 64


def measure(docs: DataFrame, marks: str, carried: list[str], text_column: str = "text") -> DataFrame:
    """The ``carried`` columns with figures that filters judge a text by, and its digest.

    ``n_words`` and ``n_distinct`` count words between ASCII white space, ``n_capitals``
    the letters A to Z and ``n_points`` all code points. ``marked`` says whether the
    text holds any of ``marks``, which are ASCII characters. A null counts as empty.
    """
    marked = marks.encode("ascii")

    def figures(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            data = text.encode()
            words = data.split()
            capitals = len(data) - len(data.translate(None, _CAPITALS))
            rows.append((len(words), len(set(words)), capitals, len(text), len(data.translate(None, marked)) < len(data), hashlib.sha256(data).digest()))
        return [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

    kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
    added = "n_words bigint, n_distinct bigint, n_capitals bigint, n_points bigint, marked boolean, digest binary"
    return map_texts(docs, text_column, carried, added, lambda: figures)


def later_copies(rows: DataFrame) -> DataFrame:
    """The ``row`` of each row whose ``digest`` a row with a smaller ``doc_id`` has too.

    A row without an id counts as the last, and rows with equal ids aren't later than
    each other. The copies of one text are spread over many tasks.
    """
    spread = rows.select(
        "row",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"),
        "digest",
        F.pmod(F.xxhash64("row"), F.lit(_SALTS)).alias("salt"),
    )
    least = spread.groupBy("digest", "salt").agg(F.min("doc_id").alias("first"))
    first = least.select("digest", "salt", F.min("first").over(Window.partitionBy("digest")).alias("first"))
    return spread.join(first, ["digest", "salt"]).where("doc_id > first").select("row")


def interactions(rows: DataFrame, filters: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """What every filter does at every place, in each order of ``filters``.

    ``rows`` has a unique ``row`` and a ``part``. A filter's column is true for rows that
    fail it; null counts as false. The result has a row per part, order and step:

    * ``filter_order`` (names), ``step`` from 1 and ``filter``, the name at that step;
    * ``removed`` here, ``redundant`` (failing, but removed earlier), ``kept`` after it;
    * ``unique_fails``, the rows that fail this filter alone;
    * ``shapley``, the filter's ``removed`` summed over all orders;
    * for each of ``losses``, the removed rows for which its column is true.

    Parts are never dropped: one where nothing fails has zeros. Without rows there are
    no parts and so no result.
    """
    names = sorted(filters)
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    failed = _stored_failures(rows, filters, losses)
    # One shuffle by row serves both joins; the sets of earlier filters are listed after it.
    failed = failed.withColumn("bit", _bit(names, F.col("filter"))).repartition("row")
    before = failed.withColumn("earlier", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1)))).where("earlier & bit = 0").alias("a")
    others = failed.select("row", "bit").alias("b")
    met = F.expr("a.row = b.row and (a.earlier & b.bit) <> 0")
    key = ["part", "filter", "earlier"]
    removed = before.join(others, met, "left_anti").groupBy(key).agg(F.count("*").alias("removed"), *(F.count_if(name).alias(name) for name in losses))
    redundant = before.join(others, met, "left_semi").groupBy(key).agg(F.count("*").alias("redundant"))

    counts = ["removed", "redundant", *losses]
    placed = _steps(rows.groupBy("part").agg(F.count("*").alias("total")), names).join(removed, key, "left").join(redundant, key, "left").fillna(0, counts)
    one_filter = Window.partitionBy("part", "filter")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return placed.select(
        "part",
        "filter_order",
        "step",
        "filter",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        *counts,
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(one_filter).alias("unique_fails"),
        F.sum("removed").over(one_filter).alias("shapley"),
    )


def _stored_failures(rows: DataFrame, filters: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """``row``, ``part`` and losses of failing rows, in one stored table for each filter."""
    failing = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in filters.items())))
    failed = rows.select("row", "part", *(F.coalesce(lost, F.lit(False)).alias(name) for name, lost in losses.items()), F.explode(failing).alias("filter"))
    path = scratch_path(rows.sparkSession, "failing-ids")
    failed.write.partitionBy("filter").parquet(path)
    return rows.sparkSession.read.schema(failed.schema).parquet(path)


def _bit(names: list[str], name: Column) -> Column:
    """A filter's place among ``names`` as a single set bit."""
    return F.call_function("shiftleft", F.lit(1), F.array_position(F.lit(names), name).cast("int") - 1)


def _steps(parts: DataFrame, names: list[str]) -> DataFrame:
    """Each part with every order of the filters, step by step, and the ``earlier`` ones as bits."""
    ordered = parts.withColumn("filter_order", F.explode(F.lit([list(order) for order in permutations(names)])))
    stepped = ordered.select("*", F.posexplode("filter_order").alias("step", "filter")).withColumn("step", F.col("step") + 1)
    bits = F.aggregate(F.slice("filter_order", F.lit(1), F.col("step") - 1), F.lit(0), lambda mask, name: mask.bitwiseOR(_bit(names, name)))
    return stepped.withColumn("earlier", bits)


def store_rows(docs: DataFrame, marks: str, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` as stored, measured rows with a unique ``row``, their ``doc_id`` and ``part``."""
    named = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), part.alias("part"), F.col(text_column).alias("text"))
    return saved(measure(named, marks, ["row", "doc_id", "part"]))
