"""Web archives that can be read from any record on.

Pages are written as WARC records into bundles: Zstandard files whose frames each
hold about a megabyte of whole records and can be decompressed on their own. A
footer in a skippable frame lists the sizes of all frames (the public seekable
format), and an index maps each record to its bundle, frame and offset within the
frame. One record is then read with one seek and one frame.

Payloads are stored once: of equal payloads above a size, one page keeps the
response and the others become revisit records that name it.

Bundles lie in a folder that all executors share. A task names its bundles anew at
every attempt, and only the index of finished tasks counts, so a lost executor
leaves at most files that no index names.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmart.llm.joins import join_groups
from signalmart.session import shared_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
MIN_SHARED_PAYLOAD = 1000

SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
RECORD_URI = "<urn:page:%s>"
NO_ID = "none"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes int, record_offset int, record_bytes int"
RECORDS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "bundle string, frame int, record_offset int, record_bytes int"
)


def record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP head alone."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {RECORD_URI % (NO_ID if page_id is None else page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        f"Payload-Length: {size}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        head.append(f"WARC-Refers-To: {RECORD_URI % refers_to}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(frame: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and payload of each record in a frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        lines = frame[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        block = frame[end + 4 : end + 4 + int(headers["Content-Length"])]
        length = end + 4 + len(block) + 4 - at
        yield at, length, headers, block[block.index(b"\r\n\r\n") + 4 :]
        at += length


class Bundle:
    """A seekable file that is being written."""

    def __init__(self, folder: str):
        store, path = fs.FileSystem.from_uri(folder)
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name.rpartition('/')[2]}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written = 0
        self.waiting: list[tuple[int, bytes]] = []
        self.waiting_bytes = 0

    def add(self, page_id: int, data: bytes) -> None:
        self.waiting.append((page_id, data))
        self.waiting_bytes += len(data)

    def end_frame(self) -> pa.RecordBatch:
        """Write the waiting records as one frame; return their index rows."""
        raw = b"".join(data for _, data in self.waiting)
        packed = zstandard.ZstdCompressor(level=3).compress(raw)
        self.out.write(packed)
        at, rows = 0, []
        for page_id, data in self.waiting:
            rows.append((page_id, self.name, len(self.frames), self.written, len(packed), at, len(data)))
            at += len(data)
        self.frames.append((len(packed), len(raw)))
        self.written += len(packed)
        self.waiting, self.waiting_bytes = [], 0
        types = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        names = [column.split()[0] for column in INDEX.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def close(self) -> None:
        """Append the table of frame sizes that makes the file seekable."""
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def read_frames(bundle: str) -> Iterator[bytes]:
    """Decompress a bundle frame by frame, found through its footer."""
    store, path = fs.FileSystem.from_uri(bundle)
    with store.open_input_file(path) as file:
        size = file.size()
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{bundle} has no seek table")
        file.seek(size - 9 - 8 * count)
        sizes = list(struct.iter_unpack("<II", file.read(8 * count)))
        file.seek(0)
        for packed, raw in sizes:
            yield zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=raw)


def read_record(entry) -> tuple[dict[str, str], bytes]:
    """Headers and payload of the record that a row of the index points to."""
    store, path = fs.FileSystem.from_uri(entry.bundle)
    with store.open_input_file(path) as file:
        file.seek(entry.frame_start)
        frame = zstandard.ZstdDecompressor().decompress(file.read(entry.frame_bytes))
    return next(parse_records(frame[entry.record_offset : entry.record_offset + entry.record_bytes]))[2:]


def write_archive(
    pages: DataFrame, folder: str | None = None, min_shared: int = MIN_SHARED_PAYLOAD, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write every row of (page_id, url, html) as a record; return the index, one row per record.

    Of equal payloads of at least ``min_shared`` bytes the one with the largest
    page id is the response. Null html is an empty payload, a null URL is
    ``about:blank``. ``folder`` defaults to a new one in the session's shared folder.
    ``date`` is the capture time the records state. Rows that repeat a page id are each
    a record under that id, and a row without one is a response under the id ``none``.
    """
    shared = shared_dir(pages.sparkSession)
    folder = folder or f"{shared}/warc-{uuid.uuid4().hex}"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                bundle = bundle or Bundle(folder)
                page_id, url, payload, size, sha1, refers_to = row
                bundle.add(page_id, record(page_id, url, payload, size, sha1, refers_to, date))
                if bundle.waiting_bytes >= FRAME_BYTES:
                    yield bundle.end_frame()
                    if bundle.written >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle:
            if bundle.waiting:
                yield bundle.end_frame()
            bundle.close()

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.length("payload").alias("size"), F.sha1("payload").alias("sha1"), F.sha2("payload", 256).alias("same")
    )
    groups = (
        rows.where(F.col("size") >= min_shared)
        .groupBy("same")
        .agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    return (
        join_groups(rows, groups, ["same"], "left")
        .select("page_id", "url", "payload", "size", "sha1", refers_to.alias("refers_to"))
        .mapInArrow(write, INDEX)
        .checkpoint()
    )


def read_archive(index: DataFrame) -> DataFrame:
    """Read every bundle of an index back: one row per record with its payload's size and digest, type, reference and place.

    A response's size and digest are taken from the payload read, and an error is
    raised if its header states another digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
        for batch in batches:
            for bundle in batch["bundle"].to_pylist():
                for number, frame in enumerate(read_frames(bundle)):
                    rows = []
                    for at, length, headers, payload in parse_records(frame):
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        size, target = int(headers["Payload-Length"]), headers.get("WARC-Refers-To")
                        if target is None:
                            size = len(payload)
                            if hashlib.sha1(payload).hexdigest() != digest:
                                raise ValueError(f"{headers['WARC-Record-ID']} in {bundle} is damaged")
                        ids = [int(x[10:-1]) if x and x != RECORD_URI % NO_ID else None for x in (headers["WARC-Record-ID"], target)]
                        rows.append((ids[0], size, digest, headers["WARC-Type"], ids[1], bundle, number, at, length))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    bundles = index.select("bundle").distinct().checkpoint()
    return (
        bundles.repartition(max(1, bundles.count()))  # a task each: the names are few, what they stand for is not
        .mapInArrow(read, RECORDS)
    )
