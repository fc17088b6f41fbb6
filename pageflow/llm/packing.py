"""Packs documents into token sequences of equal length with little padding.

Each document is encoded and ended by a separator id. Documents longer than a
sequence fill whole sequences first. What remains is packed in groups: pieces are
spread over a number of windows by Karmarkar-Karp differencing, which joins
partial partitions so that large sums meet small ones. If a window would overflow,
the group gets one window more. Tasks pack their own rows, so nothing is shuffled
and no group of documents meets in one task.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark import TaskContext

from pageflow.llm.arrow_text import small_batches
from pageflow.llm.tokenizing import REMEMBERED, encoder

#: Windows that one group of pieces fills, and the share of them it may fill at
#: most. The rest is room for unequal windows.
GROUP_WINDOWS = 128
GROUP_FILL = 0.99
#: Remainders are cut to this share of a window, so that windows can be balanced.
PIECES_PER_WINDOW = 3
#: Text that a task encodes at once.
TEXT_BYTES = 4_000_000
_SEQUENCES_PER_TASK = 1 << 33

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Spreads items over ``windows`` so that their sums differ little.

    Karmarkar-Karp differencing: every item begins as a partition whose other
    windows are empty. The two partitions with the widest spread of sums are
    joined, the largest sum of one with the smallest of the other, until a single
    partition is left. Returns the item numbers in each window.
    """
    if not sizes:
        return [[] for _ in range(windows)]
    # A partition keeps only its non-empty windows, smallest sum first; the number
    # of empty ones is implied.
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        if len(a) + len(b) <= windows:
            joined = a + b
        else:
            # The largest of b meet the smallest of a, and the other way round.
            overlap = len(a) + len(b) - windows
            joined = a[overlap:] + b[overlap:]
            joined += [(x + y, items + more) for (x, items), (y, more) in zip(a[:overlap], reversed(b[:overlap]), strict=True)]
        joined.sort(key=lambda window: window[0])
        least = joined[0][0] if len(joined) == windows else 0
        heapq.heappush(heap, (least - joined[-1][0], count, joined))
        count += 1
    packed = [items for _, items in heap[0][2]]
    return packed + [[] for _ in range(windows - len(packed))]


def fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows of at most ``capacity``, as few as balancing allows."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = balance(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in packed):
            return packed
        windows += 1


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    remembered: int = REMEMBERED,
    text_bytes: int = TEXT_BYTES,
) -> DataFrame:
    """One row per piece of a document, with its sequence and its place in there.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.
    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of its
    ids with the end id. ``offset`` counts from 0 without gaps in each sequence.
    A null or empty text gives the end id alone. Null and repeated document ids are
    carried as they are: every row is packed on its own. An empty table gives no
    rows. Other columns are ignored.

    A worker remembers how it encoded ``remembered`` pieces of text and takes up to
    ``text_bytes`` at once. Less of both saves memory, costs time and changes no id.
    """
    piece = max(1, capacity // PIECES_PER_WINDOW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, remembered).encode
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        rows: list[tuple] = []
        waiting: list[tuple] = []
        held = 0
        room = int(GROUP_WINDOWS * capacity * GROUP_FILL)

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in pieces:
                length = len(ids) // 4
                rows.append((doc_id, start, length, zlib.crc32(ids), total, sequence, offset, ids))
                offset += length
            sequence += 1

        def close_group() -> None:
            nonlocal held
            for window in fit([len(ids) // 4 for _, _, ids, _ in waiting], capacity):
                if window:
                    place([waiting[i] for i in window])
            waiting.clear()
            held = 0

        for batch in small_batches(batches, "text", text_bytes):
            texts = batch.column("text").to_pylist()
            for doc_id, ids in zip(batch.column("id").to_pylist(), encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                at = 0
                while total - at >= capacity:
                    place([(doc_id, at, ids[4 * at : 4 * (at + capacity)], total)])
                    at += capacity
                while at < total:
                    length = min(piece, total - at, room - held)
                    waiting.append((doc_id, at, ids[4 * at : 4 * (at + length)], total))
                    at += length
                    held += length
                    if held == room:
                        close_group()
            yield _batch(rows)
            rows.clear()
        close_group()
        yield _batch(rows)

    return docs.selectExpr(f"cast(`{id_column}` as bigint) as id", f"`{text_column}` as text").mapInArrow(run, SCHEMA)


_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)
