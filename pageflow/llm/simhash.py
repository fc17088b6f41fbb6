"""Near-duplicate groups from SimHash fingerprints, without missing a close pair.

Covering hashing: each fingerprint is stored under several bit masks. The masks are
built so that any few differing bits are all left out by at least one of them, and
two close fingerprints therefore agree in some table. Buckets with one fingerprint
end there. The others are compared through the fingerprints that lie between them:
two that differ in two bits share a neighbour at one bit from both. Work thus grows
with the number of fingerprints, never with pairs in a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import LOWER, map_texts, text_bytes, word_bounds
from pageflow.llm.components import components
from pageflow.session import saved

_SLICE = 100_000
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def covering_masks(distance: int) -> list[int]:
    """64-bit masks such that some mask leaves out any ``distance`` given bits.

    Each bit position gets a non-zero vector of ``distance + 1`` bits, and there is
    a mask for each such vector v: the positions whose vector is not orthogonal to
    v. Vectors of ``distance`` positions cannot span the space, so some v is
    orthogonal to all of them.
    """
    vectors = range(1, 2 ** (distance + 1))
    code = [vectors[i % len(vectors)] for i in range(64)]
    return [sum(1 << i for i in range(64) if (code[i] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def simhash(column: pa.Array, words: int) -> np.ndarray:
    """The fingerprint of each text as a signed 64-bit integer."""
    data, bounds = text_bytes(column)
    data = LOWER[data]
    starts, ends = word_bounds(data, ~_SPACE)
    first_word = np.searchsorted(starts, bounds)
    # Words joined by one space each; the byte after a word is always a separator.
    kept = ~_SPACE[data]
    kept[ends] = True
    joined = data[kept]
    joined[_SPACE[joined]] = 0x20
    lengths = ends - starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    count = np.diff(first_word)
    shingles = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    before = np.concatenate([[0], np.cumsum(shingles)])
    doc = np.repeat(np.arange(len(count)), shingles)
    first = np.arange(before[-1]) - before[doc] + first_word[doc]
    last = np.minimum(first + words, first_word[doc + 1]) - 1
    text = joined.tobytes()
    ones = np.zeros((len(count), 64), np.int64)
    for at in range(0, len(first), _SLICE):
        part = slice(at, at + _SLICE)
        hashes = [xxhash.xxh64_intdigest(text[a:b], 42) for a, b in zip(starts[first[part]].tolist(), ends[last[part]].tolist(), strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        docs, begins = np.unique(doc[part], return_index=True)
        ones[docs] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").astype(np.int64).ravel()


def fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``carried`` columns and ``fingerprint`` of each row.

    Texts are lower-cased (A to Z) and cut at white space; the hashes of all runs of
    ``words`` words vote on each bit. A shorter text votes with its whole sequence,
    and one without words, or a null, has fingerprint 0.
    """

    return map_texts(
        docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"), *carried),
        "text",
        ["doc_id", *carried],
        "fingerprint bigint",
        lambda: lambda texts: [pa.array(simhash(texts, words))],
    )


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that join all fingerprints within ``distance`` bits, directly or in steps.

    ``prints`` holds distinct fingerprints. Only distances up to 2 are supported:
    beyond, the fingerprints between two others are too many to list.
    """
    if distance not in (0, 1, 2):
        raise ValueError("distance must be 0, 1 or 2")
    masks = covering_masks(distance)
    keys = F.array(*(F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("k")) for i, m in enumerate(masks)))
    tables = prints.select("fingerprint", F.inline(keys))
    shared = tables.groupBy("t", "k").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi")).where("lo <> hi").select("t", "k")
    free = F.element_at(F.array(*(F.lit(_signed(~m & (2**64 - 1))) for m in masks)), F.col("t") + 1)
    near = tables.join(shared, ["t", "k"]).groupBy("fingerprint").agg(F.bit_or(free).alias("free"))

    between = near.selectExpr(
        "fingerprint",
        "explode(concat(array(fingerprint), transform(filter(sequence(0, 63), i -> getbit(free, i) = 1), i -> fingerprint ^ shiftleft(1L, i)))) as between",
    )
    # At most 65 distinct fingerprints lie within one bit of any value.
    met = between.groupBy("between").agg(F.collect_set("fingerprint").alias("met")).where("size(met) > 1")
    if distance == 2:
        return met.selectExpr("explode(met) as a", "array_min(met) as b").where("a <> b").distinct()
    return met.where("array_contains(met, between)").selectExpr("explode(met) as a", "between as b").where("a <> b").distinct()


def near_groups(
    docs: DataFrame, words: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text", carried: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` and the ``carried`` columns of each row.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and the
    component is the smallest id that links lead to. Rows with equal ids are kept
    apart. A null id stays null and never names a component, unless no row of the
    component has an id. An empty table gives no rows; other columns are ignored.
    """
    prints = saved(fingerprints(docs, words, id_column, text_column, carried))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    links = close_links(distinct.select("fingerprint"), distance) if distance else None
    if links is None:
        named = distinct.select("fingerprint", F.col("least").alias("component_id"))
    else:
        roots = components(links).withColumnRenamed("node", "fingerprint")
        rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
        names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
        named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", *carried)
