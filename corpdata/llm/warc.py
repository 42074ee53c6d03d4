"""Web archives as seekable Zstandard bundles.

Records are grouped into Zstandard frames that decompress on their own.  A file
is a row of frames, each followed by an empty skippable frame; at its end stand
a skippable frame that maps record ids to places in frames, and a seek table in
the layout of the Zstandard seekable format.  Any Zstandard tool decompresses a
whole file to plain WARC.

The empty skippable frame doubles as the line separator of Spark's text source,
so files are written and read through Spark's own committers and file systems.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import scratch_path
from corpdata.sources.tables import read_table

GAP = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
"""An empty skippable frame."""
INDEX_MAGIC = 0x184D2A51
SEEK_MAGIC = 0x184D2A5E
SEEK_FOOTER = 0x8F92EAB1
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
FRAME_BYTES = 1 << 20
"""Uncompressed bytes gathered before a frame is closed."""

RECORD_PREFIX = "urn:page:"


def _frame(data: bytes) -> bytes:
    """``data`` as one frame that doesn't hold the separator."""
    for level in range(3, 20):
        packed = zstandard.ZstdCompressor(level=level, write_checksum=True).compress(data)
        if GAP not in packed:
            return packed
    raise ValueError("every compression level yields the frame separator")


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_PREFIX}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_PREFIX}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, size = end + 4, int(head["Content-Length"])
        yield head, data[start:start + size]
        at = start + size + 4


def link_repeats(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with payload digest and ``refers_to``: the smallest id with an equal payload, else null.

    Payloads of fewer than ``least_bytes`` always stand for themselves.  A null
    html is an empty payload; rows without an id refer to others but are never
    referred to.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"),
                        F.octet_length(payload).cast("long").alias("size"))
    firsts = (rows.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull())
              .groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("sha1", "first"))
    other = ~F.col("first").eqNullSafe(F.col("page_id"))
    return (rows.join(firsts, "sha1", "left")
            .withColumn("refers_to", F.when(other & (F.col("size") >= least_bytes), F.col("first")))
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    "sha1", "size", "refers_to"))


def write_bundles(records: DataFrame, path: str, date: str) -> None:
    """Write the rows of :func:`link_repeats` as archive files below ``path``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, places, index, seek = bytearray(), [], [], []
        start = 0

        def close() -> pa.RecordBatch:
            nonlocal start, waiting, places
            packed = _frame(bytes(waiting))
            index.extend(f"{name}\t{start}\t{len(packed)}\t{at}\t{size}" for name, at, size in places)
            seek.append((len(packed) + len(GAP), len(waiting)))
            start += len(packed) + len(GAP)
            waiting, places = bytearray(), []
            return _row(packed)

        for batch in batches:
            for i in range(batch.num_rows):
                r = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                digest = base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                data = record(r["page_id"], r["url"], r["payload"], digest, r["size"], r["refers_to"], date)
                places.append(("" if r["page_id"] is None else r["page_id"], len(waiting), len(data)))
                waiting += data
                if len(waiting) >= FRAME_BYTES:
                    yield close()
        if waiting:
            yield close()
        if seek:
            yield _row(_skippable(INDEX_MAGIC, _frame("\n".join(index).encode())))
            table = b"".join(struct.pack("<II", *sizes) for sizes in seek)
            yield _row(_skippable(SEEK_MAGIC, table + struct.pack("<IBI", len(seek), 0, SEEK_FOOTER)))

    frames = records.mapInArrow(pack, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", GAP.decode()).text(path)


def _row(frame: bytes) -> pa.RecordBatch:
    return pa.record_batch([pa.array([frame], pa.binary())], ["frame"])


def _skippable(magic: int, data: bytes) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


def _frames(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.option("lineSep", GAP.decode()).text(path)
            .select(F.col("value").cast("binary").alias("frame"), F.col("_metadata.file_path").alias("file")))


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Every record's id, type, target and payload facts, read from the archives.

    A response's payload is checked against its digest.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in batch.column(0):
                rows = [_facts(*r) for r in parse_records(zstandard.ZstdDecompressor().decompress(frame.as_py()))]
                yield pa.RecordBatch.from_pylist(rows, schema=facts)

    facts = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    return (_frames(spark, path).where(F.substring("frame", 1, 4) == F.lit(ZSTD_MAGIC)).select("frame")
            .mapInArrow(unpack, "page_id long, url string, payload_bytes long, payload_digest string, "
                                "record_type string, refers_to long"))


def _number(name: str | None) -> int | None:
    digits = (name or "").strip("<>").removeprefix(RECORD_PREFIX)
    return int(digits) if digits else None


def _facts(head: dict[str, str], block: bytes) -> dict:
    http, payload = block.split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    if head["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
    return {"page_id": _number(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": head["WARC-Type"], "refers_to": _number(head.get("WARC-Refers-To"))}


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: file, its frame's place and size, and the record's place inside the frame."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame, file in zip(batch.column(0), batch.column(1).to_pylist()):
                lines = zstandard.ZstdDecompressor().decompress(frame.as_py()[8:]).decode().split("\n")
                rows = [[int(x) if x else None for x in line.split("\t")] for line in lines]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] + [pa.array([file] * len(rows))],
                                      ["page_id", "frame_start", "frame_bytes", "offset", "bytes", "file"])

    magic = struct.pack("<I", INDEX_MAGIC)
    return (_frames(spark, path).where(F.substring("frame", 1, 4) == F.lit(magic))
            .mapInArrow(entries, "page_id long, frame_start long, frame_bytes long, offset long, bytes long, file string"))


def read_record(stream, frame_start: int, frame_bytes: int, offset: int, size: int) -> tuple[dict[str, str], bytes]:
    """One record from an open archive file, decompressing its frame only."""
    stream.seek(frame_start)
    data = zstandard.ZstdDecompressor().decompress(stream.read(frame_bytes))
    return next(parse_records(data[offset:offset + size]))


def page_archive(spark: SparkSession, data_dir: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive every page, repeated payloads as revisits, and report the records as read back."""
    path = scratch_path(spark, "warc")
    write_bundles(link_repeats(read_table(spark, data_dir, "pages")), path, date)
    return read_bundles(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
