"""Texts inside Arrow batches as plain byte arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each begins.

    A line feed is put after every text, so no word or string runs from one text
    into the next. Nulls count as empty texts.
    """
    nothing, line_feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), nothing), nothing, line_feed)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str | int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or of a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def map_texts(
    docs: DataFrame,
    text_column: str,
    carried: list[str],
    added: str,
    start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    max_bytes: int = 2_000_000,
) -> DataFrame:
    """The ``carried`` columns of ``docs`` with columns made from each row's text.

    ``start`` runs once in each task and returns the function from a column of
    texts to the columns that the schema string ``added`` names. As with
    ``withColumn``, an added column replaces a carried one of its name.
    """
    names = [field.name for field in _parse(added)]
    carried = [c for c in carried if c not in names]
    read = carried if text_column in carried else [*carried, text_column]
    source = docs.select(*(F.col(f"`{c}`") for c in read))
    schema = StructType([*source.schema.fields[: len(carried)], *_parse(added)])
    text = read.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in small_batches(batches, text, max_bytes):
            columns = batch.columns[: len(carried)]
            yield pa.RecordBatch.from_arrays([*columns, *make(batch.column(text))], names=[*carried, *names])
        # The worker waits for its next task, maybe of another stage.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


def _parse(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes for which ``is_word`` is set."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Any odd multiplier works; 5 modulo 8 mixes the low bits best.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64, out=out)


class RollingHash:
    """64-bit polynomial hashes of any substring, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        rng = np.random.default_rng(20240501)
        codes = rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = codes[data]
        terms *= _powers(_BASE, len(data))
        np.cumsum(terms, out=self._sums[1:])
        self._inverse = _powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of ``data[i : i + length]`` for each i that has so many bytes."""
        if len(self._sums) <= length:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[length:] - self._sums[:-length]) * self._inverse[: len(self._sums) - length])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of each value over all its bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
