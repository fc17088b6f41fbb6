"""Web archives in WARC format with a two-level index of captures.

Captures are sorted by their key, the address with its host reversed, so that the
pages of a site lie together. Each task writes one range of keys as an archive of
gzip members, one per record, and beside it the index: lines of key, offset and
length in compressed blocks, and a sparse directory with the first key of each block.
A look-up searches the directory, opens one block and reads only the byte ranges of
the records it wants.

Of captures with the same payload one is stored as a response. The others are
revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import small_batches
from pageflow.llm.storage import filesystem, new_folder
from pageflow.session import saved

BLOCK_LINES = 500
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SHARDS = "archive string, first_key string, last_key string, captures bigint"
_CAPTURES = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def capture_key(url: Column) -> Column:
    """The sort key of an address: ``https://www.a.org/b`` becomes ``org,a,www)/b``."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(plain, r"^[^/?#]*", 0))
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(reversed_host, F.lit(")"), F.substring(plain, F.length(host) + 1, F.length(plain)))


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # As JSON, so that no character of an address can end the line.
        "WARC-Target-URI": json.dumps(url),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> tuple:
    """The row of a record, with digest and length taken from the payload if it is there."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = fields["WARC-Record-ID"][len("<urn:page:") : -1]
    page_id, url = int(number) if number else None, json.loads(fields["WARC-Target-URI"])
    if fields["WARC-Type"] == "revisit":
        target = int(fields["WARC-Refers-To"][len("<urn:page:") : -1])
        return page_id, url, "revisit", target, fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["Payload-Length"]), None
    payload = rest[len(_HTTP) : int(fields["Content-Length"])]
    return page_id, url, "response", None, sha1_base32(payload), len(payload), payload


class IndexWriter:
    """Collects index lines in key order and writes them in compressed blocks."""

    def __init__(self, sink: pa.NativeFile):
        self._sink, self._lines, self.directory = sink, [], []

    def add(self, key: str, offset: int, length: int) -> None:
        self._lines.append((key, offset, length))
        if len(self._lines) == BLOCK_LINES:
            self.flush()

    def flush(self) -> None:
        if self._lines:
            block = gzip.compress("\n".join(map(json.dumps, self._lines)).encode(), 6, mtime=0)
            self.directory.append((self._lines[0][0], self._sink.tell(), len(block)))
            self._sink.write(block)
            self._lines = []


def write_archive(pages: DataFrame, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Writes all pages and returns one row per archive file with its range of keys.

    Payloads are UTF-8; a null counts as empty. Of equal payloads of ``least_bytes``
    or more, the largest page id is the response. A page without an id is always a
    response, and so is each of several rows with that largest id. Null addresses
    share the key of the empty one. An empty table gives no files. Other columns are
    ignored.
    """
    folder = new_folder(pages.sparkSession, "warc")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = f"{folder}/{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"
        store, path = filesystem(base)
        first, last, count = None, None, 0
        archive = index = writer = None
        for batch in small_batches(batches, "payload", 16_000_000):
            if archive is None:
                archive, index = store.open_output_stream(f"{path}.warc.gz", compression=None), store.open_output_stream(f"{path}.cdx.gz", compression=None)
                writer = IndexWriter(index)
            for key, page_id, url, payload, target in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                member = record(page_id, url, payload.encode(), target, date)
                writer.add(key, archive.tell(), len(member))
                archive.write(member)
                first, last, count = key if first is None else first, key, count + 1
        if archive is None:
            return
        writer.flush()
        archive.close()
        index.close()
        with store.open_output_stream(f"{path}.idx.gz", compression=None) as directory:
            directory.write(gzip.compress(json.dumps(writer.directory).encode(), 6, mtime=0))
        yield pa.RecordBatch.from_pylist([{"archive": base, "first_key": first, "last_key": last, "captures": count}])

    rows = pages.select(
        capture_key(F.col(url_column)).alias("key"),
        F.col(id_column).cast("bigint").alias("page_id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # Stored first, so that Spark knows its size: if it is small, payloads need no shuffle to meet it.
    equal = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("page_id").alias("n"))
    stored = saved(equal.where("n > 1").select("digest", "stored"))
    target = F.when(F.col("page_id") < F.col("stored"), F.col("stored")).alias("refers_to")
    placed = rows.join(stored, "digest", "left").select("key", "page_id", "url", "payload", target)
    # The id is part of the order, so that one address with many captures can fill many files.
    return saved(placed.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(write, _SHARDS))


def look_up(urls: DataFrame, archives: DataFrame, url_column: str = "url") -> DataFrame:
    """All captures of the given addresses, read from the archives by byte range.

    Repeated addresses count once, and a null looks for captures without an address.
    Addresses that share a key, such as those that differ in protocol, are found
    together.
    """
    # One row per file, as few as the files that Spark itself lists to read a table.
    shards = archives.orderBy("first_key", "last_key").collect()
    first, last = [s["first_key"] for s in shards], [s["last_key"] for s in shards]
    names = [s["archive"] for s in shards]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(names[i], key) for key in batch.column(0).to_pylist() for i in range(bisect_left(last, key), bisect_right(first, key))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["archive", "key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, found, size = None, [], 0
        for batch in batches:
            for archive, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if archive != name:
                    name, shard = archive, Shard(archive)
                for row in shard.captures(key):
                    found.append(row)
                    size += row[5]
                    if size > 16_000_000:
                        yield _rows(found)
                        found, size = [], 0
        yield _rows(found)

    keys = urls.select(capture_key(F.col(url_column)).alias("key")).distinct()
    routed = keys.mapInArrow(route, "archive string, key string")
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return routed.repartition(tasks, "archive").sortWithinPartitions("archive", "key").mapInArrow(read, _CAPTURES)


class Shard:
    """One archive file, opened through its directory."""

    def __init__(self, base: str):
        store, path = filesystem(base)
        with store.open_input_file(f"{path}.idx.gz") as source:
            self._directory = json.loads(gzip.decompress(source.read()))
        self._first = [entry[0] for entry in self._directory]
        self._index, self._archive = store.open_input_file(f"{path}.cdx.gz"), store.open_input_file(f"{path}.warc.gz")
        self._at, self._lines = -1, []

    def _block(self, number: int) -> list[tuple[str, int, int]]:
        if number != self._at:
            _, offset, length = self._directory[number]
            self._at = number
            self._lines = [json.loads(line) for line in gzip.decompress(self._index.read_at(length, offset)).split(b"\n")]
        return self._lines

    def captures(self, key: str) -> Iterator[tuple]:
        """The records of one key. They may begin before the first block that starts with it."""
        for number in range(max(0, bisect_left(self._first, key) - 1), bisect_right(self._first, key)):
            lines = self._block(number)
            for _, offset, length in lines[bisect_left(lines, key, key=lambda x: x[0]) : bisect_right(lines, key, key=lambda x: x[0])]:
                yield parse_record(self._archive.read_at(length, offset))


_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ("page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(_TYPES)], names=names)
