"""Removes long strings that occur more than once in a corpus.

Two equal strings are neighbours in the sorted order of all suffixes. Sorting every
suffix at once would take many times the corpus in memory, so the order is built in
blocks, with the help of a difference cover. The cover is a set of positions, modulo
a period, such that any two suffixes soon reach positions that both are in it. The
strings at cover positions are ranked first. A suffix can only tie with another over
the whole length if a cover string that it soon reaches is repeated, and just these
suffixes are sorted, one bucket of the order at a time.

Text stays in block files in the shared folder. Only sort keys travel, and what
comes back is one bit per key. A key is a hash of the string, so buckets are ranges
of hashes and have equal sizes whatever the text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import RollingHash, small_batches, text_bytes
from pageflow.llm.storage import filesystem, new_folder
from pageflow.session import saved

#: Differences modulo this period all occur between two positions of the cover.
PERIOD = 181
_BLOCK_BYTES = 4_000_000
_SLICE = 1_000_000

_KEYS = "bucket int, block string, step int, keys binary"
_REPORT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def difference_cover() -> np.ndarray:
    """The cover's positions, by the construction of Colbourn and Ling for r = 2."""
    r = 2
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return np.concatenate([[0], np.cumsum(steps)])


class Block:
    """The texts of one block, with the positions at which long strings can start."""

    def __init__(self, table: pa.Table, length: int):
        self.ids = table.column("doc_id").to_pylist()
        self.data, self.bounds = text_bytes(table.column("text").combine_chunks())
        self.length = length

    def starts(self, length: int) -> np.ndarray:
        """Whether a string of ``length`` bytes from each position ends in its document."""
        change = np.zeros(len(self.data) + 1, np.int8)
        last = np.maximum(self.bounds[1:] - length, self.bounds[:-1])
        np.add.at(change, self.bounds[:-1], 1)
        np.add.at(change, last, -1)
        return np.cumsum(change[:-1], dtype=np.int8) > 0

    def keys(self, length: int, wanted: np.ndarray) -> np.ndarray:
        """The key of the string from each wanted position, in that order."""
        out = [np.zeros(0, np.uint64)]
        for at in range(0, len(self.data), _SLICE):
            part = wanted[at : at + _SLICE]
            if part.any():
                hashes = RollingHash(self.data[at : at + _SLICE + length - 1]).windows(length)
                out.append(hashes[np.flatnonzero(part)])
        return np.concatenate(out)

    def cover(self) -> tuple[int, np.ndarray]:
        """The length of cover strings, and where they start."""
        length = self.length - PERIOD + 1
        in_cover = np.zeros(PERIOD, bool)
        in_cover[difference_cover()] = True
        return length, self.starts(length) & np.resize(in_cover, len(self.data))

    def suffixes(self, repeated_cover: np.ndarray) -> np.ndarray:
        """Suffixes that reach a repeated cover string within one period."""
        near = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(repeated_cover, out=near[1:])
        ahead = np.minimum(np.arange(len(self.data)) + PERIOD, len(self.data))
        return self.starts(self.length) & (near[ahead] > near[:-1])


def _by_bucket(keys: np.ndarray, buckets: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, which of them each key is, and where each bucket begins.

    Keys keep the ``width`` bytes below those that name the bucket.
    """
    step = 2**64 // buckets + 1
    distinct, which = np.unique(keys, return_inverse=True)
    begins = np.searchsorted(distinct, np.arange(buckets, dtype=np.uint64) * np.uint64(step))
    bucket = distinct // np.uint64(step)
    rest = distinct - bucket * np.uint64(step)
    if width == 4:
        rest = (rest // np.uint64(step // 2**32 + 1)).astype(np.uint32)
    return rest, which, np.append(begins, len(distinct))


def _send(block: str, step: int, keys: np.ndarray, buckets: int, width: int) -> pa.RecordBatch:
    rest, which, begins = _by_bucket(keys, buckets, width)
    parts = [rest[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(buckets), pa.int32()), pa.array([block] * buckets), pa.array([step] * buckets, pa.int32()), pa.array(parts, pa.binary())],
        names=["bucket", "block", "step", "keys"],
    )


def _received(keys: np.ndarray, flags: list[bytes], buckets: int, width: int) -> np.ndarray:
    """Whether each key is repeated, from the answers of all buckets in order."""
    rest, which, begins = _by_bucket(keys, buckets, width)
    sizes = np.diff(begins)
    elsewhere = np.concatenate([np.zeros(0, np.uint8), *(np.unpackbits(np.frombuffer(f, np.uint8), count=n) for f, n in zip(flags, sizes, strict=True))])
    return (elsewhere[which] > 0) | (np.bincount(which, minlength=len(rest))[which] > 1)


def _repeated(width: int):
    """Sorts one bucket and tells each block which of its keys have an equal neighbour."""

    def run(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(keys, np.uint32 if width == 4 else np.uint64) for keys in table.column("keys").to_pylist()]
        order = np.sort(np.concatenate(parts))
        twice = np.unique(order[1:][order[1:] == order[:-1]])
        flags = []
        for part in parts:
            at = np.searchsorted(twice, part)
            found = twice[np.minimum(at, len(twice) - 1)] == part if len(twice) else np.zeros(len(part), bool)
            flags.append(np.packbits(found).tobytes())
        return table.set_column(3, "keys", pa.array(flags, pa.binary()))

    return run


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each text without strings that also start anywhere else.

    Every byte inside a string of ``length`` bytes that occurs at another place, in
    the same document or another, is removed. Strings are compared as they stand in
    the input, and overlaps count. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed) and ``kept`` (the remaining bytes, which may cut a
    character). Null and shorter texts lose nothing. Rows are judged one by one, so
    null and repeated ids do no harm. Other columns are ignored.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_folder(spark, "blocks")

    def cover_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
        size, at = block.cover()
        return at, block.keys(size, at)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again must name its blocks as before, for answers may be under way.
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(small_batches(batches, "text", _BLOCK_BYTES)):
            name = f"{folder}/{task:07d}-{number:05d}.arrow"
            store, path = filesystem(name)
            part = f"{path}.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as sink, pa.ipc.new_file(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            store.move(part, path)
            _, keys = cover_keys(Block(pa.table(batch), length))
            yield _send(name, 0, keys, buckets, 4)

    def opened(table: pa.Table) -> tuple[str, Block, list[list[bytes]]]:
        rows = sorted(zip(*(table.column(c).to_pylist() for c in ("step", "bucket", "keys")), strict=True))
        name = table.column("block")[0].as_py()
        store, path = filesystem(name)
        with store.open_input_file(path) as source:
            texts = pa.ipc.open_file(source).read_all()
        return name, Block(texts, length), [[keys for s, _, keys in rows if s == step] for step in (0, 1)]

    def suffix_keys(block: Block, flags: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        at, keys = cover_keys(block)
        repeated = np.zeros(len(at), bool)
        repeated[at] = _received(keys, flags, buckets, 4)
        wanted = block.suffixes(repeated)
        return wanted, block.keys(length, wanted)

    def sort_suffixes(table: pa.Table) -> pa.Table:
        name, block, (flags, _) = opened(table)
        _, keys = suffix_keys(block, flags)
        return pa.Table.from_batches([_send(name, 1, keys, buckets, 8)])

    def cut(table: pa.Table) -> pa.Table:
        _, block, (flags, more) = opened(table)
        wanted, keys = suffix_keys(block, flags)
        change = np.zeros(len(wanted) + 1, np.int32)
        begins = np.flatnonzero(wanted)[_received(keys, more, buckets, 8)]
        change[begins] += 1
        change[begins + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        rows = []
        for doc_id, a, b in zip(block.ids, block.bounds[:-1], block.bounds[1:] - 1, strict=True):
            out = gone[a:b]
            spans = int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1))
            rows.append((doc_id, int(b - a), int(out.sum()), spans, block.data[a:b][~out].tobytes()))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.table(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    source = docs.select(F.col(f"`{id_column}`").cast("bigint").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    cover = saved(source.mapInArrow(write, _KEYS).groupBy("bucket").applyInArrow(_repeated(4), _KEYS))
    # A fixed number of tasks: answers are small, but the blocks they open are not.
    suffixes = cover.repartition(buckets, "block").groupBy("block").applyInArrow(sort_suffixes, _KEYS)
    suffixes = suffixes.groupBy("bucket").applyInArrow(_repeated(8), _KEYS)
    return cover.unionAll(suffixes).repartition(buckets, "block").groupBy("block").applyInArrow(cut, _REPORT)

