"""Finds benchmark passages in training documents with suffix arrays.

Each shard of documents gets a suffix array over its words, and every suffix of the
benchmark is looked up there by binary search. The array leaves out suffixes that
begin with words no benchmark item has, for they cannot match. Neighbouring matches
are joined into the longest verbatim passages, with their place in document and item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import LOWER, RollingHash, map_texts, text_bytes, word_bounds

#: Benchmark text that is looked up in one pass; a larger benchmark takes several.
BLOCK_BYTES = 16_000_000
_SHARD_BYTES = 2_000_000

_CODES = np.arange(256)
_WORD = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)

MATCHES = "array<struct<item_id: string, item_word: bigint, doc_word: bigint, n_words: bigint>>"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the number of each text's first word."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, _WORD)
    return RollingHash(data).of(starts, ends), np.searchsorted(starts, bounds)


def _keys(words: np.ndarray, at: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` words from each position as one byte string that sorts like them."""
    place = at[:, None] + np.arange(depth)
    inside = place < end[:, None]
    ids = np.where(inside, words[np.minimum(place, len(words) - 1)], 0).astype(">u4")
    return np.ascontiguousarray(ids).view(f"S{4 * depth}").ravel()


class Passages:
    """The windows of one block of benchmark items, ready to be looked up."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int):
        words, first = words_of(pa.array(texts, pa.string()))
        self.window, self.names = window, np.array(item_ids, object)
        self.vocabulary = np.unique(words)
        ids = self.number(words)
        count = np.diff(first)
        windows = np.where(count >= window, count - window + 1, np.minimum(count, 1))
        self.item = np.repeat(np.arange(len(count)), windows)
        before = np.concatenate([[0], np.cumsum(windows)])
        self.offset = np.arange(before[-1]) - before[self.item]
        at = first[self.item] + self.offset
        self.length = np.minimum(count, window)[self.item]
        self.shortest = int(self.length.min()) if len(self.length) else 0
        self.low = _keys(ids, at, at + self.length, window) if len(at) else np.zeros(0, f"S{4 * window}")
        # Everything that begins with the window sorts below this.
        tail = np.arange(window) >= self.length[:, None]
        high = np.where(tail, 0xFFFFFFFF, self.low.view(">u4").reshape(-1, window)) if len(at) else np.zeros((0, window))
        self.high = np.ascontiguousarray(high.astype(">u4")).view(f"S{4 * window}").ravel()

    def number(self, words: np.ndarray) -> np.ndarray:
        """1, 2, ... for words that the items have, 0 for others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a benchmark window and the word at which it occurs in the shard."""
        none = np.zeros(0, np.int64)
        if not len(self.low) or not len(words):
            return none, none
        ids = self.number(words)
        # Words with so many known words from them on, in their document, can match.
        stops = np.concatenate([np.flatnonzero(ids == 0), first[1:]])
        stops.sort()
        all_words = np.arange(len(ids))
        run = stops[np.searchsorted(stops, all_words, side="right")] - all_words
        end = np.repeat(first[1:], np.diff(first))
        run = np.where(ids == 0, 0, np.minimum(run, end - all_words))
        suffixes = np.flatnonzero(run >= self.shortest)
        if not len(suffixes):
            return none, none
        keys = _keys(ids, suffixes, end[suffixes], self.window)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.low, "left"), np.searchsorted(keys, self.high, "right")
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        before = np.cumsum(count) - count
        return window, suffixes[np.arange(len(window)) - before[window] + low[window]]


def matches(passages: Passages, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The number of words in each text, and its longest matches with the items."""
    words, first = words_of(texts)
    window, at = passages.find(words, first)
    item, offset, length = passages.item[window], passages.offset[window], passages.length[window]
    order = np.lexsort((at, at - offset, item))
    item, offset, length, at = item[order], offset[order], length[order], at[order]
    doc = np.searchsorted(first, at, side="right") - 1
    # A match that begins one word after the last, in the same item, document and alignment, goes on.
    begins = np.ones(len(at), bool)
    begins[1:] = (np.diff(item) != 0) | (np.diff(at) != 1) | (np.diff(at - offset) != 0) | (np.diff(doc) != 0)
    start = np.flatnonzero(begins)
    last = np.append(start[1:], len(at)) - 1
    total = at[last] + length[last] - at[start] if len(at) else at
    item, offset, doc, at = item[start], offset[start], doc[start], at[start]
    order = np.argsort(doc, kind="stable")
    found = pa.StructArray.from_arrays(
        [
            pa.array(passages.names[item[order]], pa.string()),
            pa.array(offset[order], pa.int64()),
            pa.array((at - first[doc])[order], pa.int64()),
            pa.array(total[order], pa.int64()),
        ],
        names=["item_id", "item_word", "doc_word", "n_words"],
    )
    bounds = np.searchsorted(doc[order], np.arange(len(first)))
    return pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.coalesce(F.col(text_column), F.lit("")))
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text.encode())
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_passages(
    docs: DataFrame, benchmark: DataFrame, carried: list[str], window: int = 13, doc_text: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``carried`` columns of each document with ``n_words`` and ``matches``.

    A match is a passage of at least ``window`` words, or a whole shorter item, that
    stands word for word in the document. Case of A to Z and everything between
    words are ignored. Null and empty texts have no words and no matches; items
    without words match nothing; an item without an id is named "". Items that
    repeat match each for themselves. With an empty benchmark nothing matches.

    The benchmark is broadcast in blocks of bounded size, each looked up in a pass
    of its own over the same rows.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(benchmark, item_column, item_text)]
    found = docs.withColumn("__matches", F.array().cast(MATCHES))
    for i, block in enumerate(blocks):

        def start(block=block) -> Callable[[pa.Array], list[pa.Array]]:
            passages = Passages(*block.value, window)
            return lambda column: list(matches(passages, column))

        text = [doc_text] if doc_text not in carried and i + 1 < len(blocks) else []
        found = map_texts(found, doc_text, [*carried, *text, "__matches"], f"n_words bigint, matches {MATCHES}", start, _SHARD_BYTES)
        found = found.withColumn("__matches", F.concat("__matches", "matches"))
    return found.select(*(F.col(f"`{c}`") for c in carried if c not in ("n_words", "matches")), "n_words", F.col("__matches").alias("matches"))


def words_hit(found: str = "matches") -> Column:
    """The number of document words inside any match."""
    return F.expr(
        f"aggregate(array_sort(transform({found}, m -> struct(m.doc_word as s, m.doc_word + m.n_words as e))), "
        "struct(0L as n, 0L as e), "
        "(a, r) -> struct(a.n + greatest(0L, r.e - greatest(r.s, a.e)) as n, greatest(a.e, r.e) as e), a -> a.n)"
    )


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """A document goes if a twentieth of its words, at least, stand in benchmark passages."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
