"""Token ids of a corpus as Arrow files that training jobs can map into memory.

Documents are encoded in ascending id order and joined into one stream per file,
cut into sequences of equal length. Each record batch holds the same number of
sequences as fixed-size lists, beside a mask that is false on the padding at the
end of the file. Sequence k is thus found by arithmetic alone and read without a
copy. An index table says where in which file each document lies.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import small_batches
from pageflow.llm.storage import filesystem, new_folder
from pageflow.session import saved
from pageflow.llm.tokenizing import encoder

SEQUENCE = 2048
_BATCH_SEQUENCES = 512
#: A file is closed at the end of the document that takes it past so many ids.
FILE_IDS = 128_000_000
_TEXT_BYTES = 4_000_000

INDEX_SCHEMA = "file string, doc_id bigint, start bigint, n_tokens bigint"


class TokenFileWriter:
    """Writes one file; keeps at most one record batch of ids in memory."""

    def __init__(self, location: str, width: np.dtype, sequence: int):
        store, path = filesystem(location)
        self._width, self._sequence = width, sequence
        self._sink = store.open_output_stream(path)
        self._writer = pa.ipc.new_file(self._sink, token_schema(width, sequence))
        self._held: list[np.ndarray] = []
        self._count = 0
        self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._held.append(ids.astype(self._width))
        self._count += len(ids)
        self.written += len(ids)
        full = self._sequence * _BATCH_SEQUENCES
        if self._count >= full:
            stream = np.concatenate(self._held)
            cut = len(stream) - len(stream) % full
            for at in range(0, cut, full):
                self._write(stream[at : at + full], full)
            self._held, self._count = [stream[cut:]], len(stream) - cut

    def _write(self, ids: np.ndarray, real: int) -> None:
        schema = token_schema(self._width, self._sequence)
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self._sequence) for values in (ids, mask)]
        self._writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))

    def close(self) -> None:
        stream = np.concatenate([*self._held, np.zeros(-self._count % self._sequence, self._width)])
        if len(stream):
            self._write(stream, self._count)
        self._writer.close()
        self._sink.close()


def token_schema(width: np.dtype, sequence: int) -> pa.Schema:
    item = pa.field("item", pa.from_numpy_dtype(width))
    return pa.schema([("ids", pa.list_(item, sequence)), ("mask", pa.list_(pa.field("item", pa.bool_()), sequence))])


class TokenFile:
    """Random access to one file; local files are mapped, not read."""

    def __init__(self, location: str):
        store, path = filesystem(location)
        self._source = pa.memory_map(path) if store.type_name == "local" else store.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)
        self._sequence = self._reader.schema.field("ids").type.list_size
        self._at, self._values = -1, None

    def ids(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in runs that do not cross record batches."""
        full = self._sequence * _BATCH_SEQUENCES
        while length:
            batch, offset = divmod(start, full)
            if batch != self._at:
                self._at, self._values = batch, self._reader.get_batch(batch).column("ids").flatten().to_numpy()
            run = self._values[offset : offset + length]
            yield run
            start += len(run)
            length -= len(run)

    def close(self) -> None:
        self._values = None
        self._source.close()


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """Writes the token files of ``docs`` and returns their index.

    A null or empty text is written as the end id alone. Null ids come first, and
    rows with equal ids stand next to each other in any order. An empty table gives
    an empty index. Other columns are ignored. A task that runs again writes new
    files; the index names only those of the attempt that counted.
    """
    folder = new_folder(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        file, writer, number = "", None, 0
        for batch in small_batches(batches, "text", _TEXT_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("id").to_pylist(), encode.encode(batch.column("text").to_pylist()), strict=True):
                if writer is None:
                    file = f"{folder}/{TaskContext.get().partitionId():07d}-{number:05d}-{uuid.uuid4().hex}.arrow"
                    writer = TokenFileWriter(file, encode.width, sequence)
                    number += 1
                tokens = np.frombuffer(ids + end, "<u4")
                rows.append((file, doc_id, writer.written, len(tokens)))
                writer.add(tokens)
                if writer.written >= FILE_IDS:
                    writer.close()
                    writer = None
            yield _index_batch(rows)
        if writer is not None:
            writer.close()

    source = docs.selectExpr(f"cast(`{id_column}` as bigint) as id", f"`{text_column}` as text")
    return saved(source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, INDEX_SCHEMA))


def _index_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=["file", "doc_id", "start", "n_tokens"])


def read_digests(index: DataFrame) -> DataFrame:
    """Reads every document back and adds ``ids_crc32``, the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, tokens = None, None
        for batch in batches:
            sums = []
            for file, start, length in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "n_tokens")), strict=True):
                if file != name:
                    if tokens:
                        tokens.close()
                    name, tokens = file, TokenFile(file)
                crc = 0
                for run in tokens.ids(start, length):
                    crc = zlib.crc32(run.astype("<u4"), crc)
                sums.append(crc)
            yield batch.append_column("ids_crc32", pa.array(sums, pa.int64()))

    placed = index.repartition("file").sortWithinPartitions("file", "start")
    return placed.mapInArrow(read, f"{INDEX_SCHEMA}, ids_crc32 bigint")


def corpus_starts(index: DataFrame) -> DataFrame:
    """For each file, the number of ids in all files before it.

    The window runs over one row per file, not over documents.
    """
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("ids_before"))


def round_trip(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the files, reads them back, and places each document in the corpus."""
    index = write_tokens(docs, tokenizer, end_id)
    return read_digests(index).join(corpus_starts(index), "file").withColumn("start", F.col("start") + F.col("ids_before"))
