"""Web pages in WARC archives that allow reading single records.

An archive is a bundle of Zstandard frames. Each frame holds some whole records and can
be decompressed alone. A last frame, which decompressors skip, lists the sizes of all frames
(the seekable format of Zstandard), so any tool for compressed WARC files reads a
bundle from start to end, and a reader that knows a record's frame and its place in there
decompresses no more than that. Bundles are rows of a table, with that index beside them.

Pages of equal content are stored once: the others become revisit records, which refer to
the page of smallest id.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.texts import parts, read_table
from roadcount.session import new_run_folder

#: Contents of fewer bytes are stored each time, as a reference would take as much.
LEAST_SHARED_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 16 << 20
LEVEL = 3
BUNDLES = "bundle string, content binary, records array<struct<page_id: bigint, frame: int, offset: int, length: int>>"
_INDEX = pa.list_(pa.struct([("page_id", pa.int64()), ("frame", pa.int32()), ("offset", pa.int32()), ("length", pa.int32())]))
_BUNDLES = pa.schema([("bundle", pa.string()), ("content", pa.binary()), ("records", _INDEX)])
PAGES = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
_PAGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:x-page:"


class Bundle:
    """Records gathered into frames; ``finish`` gives the archive and its index."""

    def __init__(self, frame_bytes: int = FRAME_BYTES) -> None:
        self.frame_bytes, self.compressor = frame_bytes, zstandard.ZstdCompressor(level=LEVEL)
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.index: list[dict] = []
        self.open: list[bytes] = []
        self.held = self.size = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.index.append({"page_id": page_id, "frame": len(self.frames), "offset": self.held, "length": len(record)})
        self.open.append(record)
        self.held += len(record)
        if self.held >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compressor.compress(b"".join(self.open)))
            self.sizes.append((len(self.frames[-1]), self.held))
            self.size += len(self.frames[-1])
            self.open, self.held = [], 0

    def finish(self) -> dict:
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        return {"content": b"".join([*self.frames, struct.pack("<II", _SKIPPABLE, len(table)), table]), "records": self.index}


def frame_places(bundle: bytes) -> list[tuple[int, int, int]]:
    """Of each frame, from the table at the bundle's end: where it begins and ends, and
    its size when decompressed."""
    count, flags, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE or flags & 0x7F:
        raise ValueError("the bundle does not end in a seek table")
    width = 12 if flags & 0x80 else 8  # with checksums or without
    begin, places = 0, []
    for at in range(len(bundle) - 9 - count * width, len(bundle) - 9, width):
        packed, size = struct.unpack_from("<II", bundle, at)
        places.append((begin, begin + packed, size))
        begin += packed
    return places


def read_frame(bundle: bytes, place: tuple[int, int, int]) -> bytes:
    """The records of one frame."""
    begin, end, size = place
    return zstandard.ZstdDecompressor().decompress(memoryview(bundle)[begin:end], max_output_size=size) if size else b""


def _clean(value: str) -> str:
    """A header's value; characters that would end it are percent-encoded."""
    return re.sub("[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with the page, or a revisit record of the page ``refers_to``. The
    headers of the HTTP answer, which both hold, tell the size of the full page."""
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if refers_to is not None else answer + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _clean(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_PAGE}{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[dict]:
    """The records in ``data``, as rows of ``PAGES``. The size and digest of a response are
    those of its payload; a revisit, whose payload is null, tells those of the full page."""
    at = 0
    named = lambda head: {k.lower(): v for k, v in (line.split(": ", 1) for line in head.split("\r\n")[1:])}
    number = lambda uri: int(uri[len(_PAGE) + 1 : -1]) if uri and uri[len(_PAGE) + 1 : -1] else None
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        fields = named(data[at : body - 4].decode())
        end = body + int(fields["content-length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        answer = named(data[body : payload - 4].decode())
        found = {"page_id": number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"], "refers_to": number(fields.get("warc-refers-to"))}
        if fields["warc-type"] == "response":
            found |= {"payload_bytes": end - payload, "payload_digest": hashlib.sha256(memoryview(data)[payload:end]).hexdigest(), "payload": data[payload:end]}
        else:
            found |= {"payload_bytes": int(answer["content-length"]), "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"), "payload": None}
        yield found
        at = end + 4


def with_first_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with the digest of each content and ``refers_to``, the
    smallest page_id of equal content, null for that page itself and for short contents."""
    digested = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    long = digested.where(F.octet_length("html") >= LEAST_SHARED_BYTES)
    # only contents that occur again; partial sums keep a very common one small
    shared = long.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when((F.octet_length("html") >= LEAST_SHARED_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return digested.join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("first_id")


def write_archives(pages: DataFrame, path: str, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to bundles at ``path``,
    each of about ``bundle_bytes``, in frames of about ``frame_bytes`` before compression.

    A null html is an empty page, a null url is left out. Repeated rows are written each;
    those of the smallest id of equal contents are all responses. Pages without an id can be
    read in sequence only.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written, bundle = TaskContext.get().partitionId(), 0, Bundle(frame_bytes)

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"bundle": f"{part}-{written}"} | bundle.finish()], _BUNDLES)

        for batch in batches:
            start = 0
            for texts in parts(batch.column("html")):
                rest = batch.slice(start, len(texts)).drop_columns(["html"]).to_pylist()
                start += len(texts)
                for row, payload in zip(rest, texts.cast(pa.large_binary()).to_pylist()):
                    bundle.add(row["page_id"], page_record(row["page_id"], row["url"], payload, row["digest"], row["refers_to"], date))
                    if bundle.size >= bundle_bytes:
                        yield finished()
                        written, bundle = written + 1, Bundle(frame_bytes)
        if bundle.index:
            yield finished()

    # bundles are compressed already
    with_first_pages(pages).mapInArrow(bundles, BUNDLES).write.option("compression", "none").option("parquet.block.size", 2 * BUNDLE_BYTES).parquet(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the bundles at ``path``: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, payload (null for revisits)."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle in batch.column(0):
                content = bundle.as_py()
                for place in frame_places(content):
                    yield pa.RecordBatch.from_pylist(list(read_records(read_frame(content, place))), _PAGES)

    return spark.read.parquet(path).select("content").mapInArrow(records, PAGES)


def read_pages(spark: SparkSession, path: str, page_ids: DataFrame) -> DataFrame:
    """The records of the pages named in ``page_ids`` (page_id), as ``read_archives`` gives
    them. Only the frames that hold them are decompressed."""
    bundles = spark.read.parquet(path)
    records = bundles.select("bundle", F.explode("records").alias("record")).withColumn("page_id", F.col("record.page_id"))
    wanted = records.join(page_ids.select(F.col("page_id").cast("bigint")).distinct(), "page_id", "left_semi").groupBy("bundle").agg(F.array_sort(F.collect_list(F.struct("record.frame", "record.offset", "record.length"))).alias("wanted"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, wanted in zip(batch.column(0), batch.column(1)):
                content, rows, last, frame = bundle.as_py(), [], None, b""
                places = frame_places(content)
                for record in wanted.as_py():
                    if record["frame"] != last:
                        last, frame = record["frame"], read_frame(content, places[record["frame"]])
                    rows += read_records(frame[record["offset"] : record["offset"] + record["length"]])
                yield pa.RecordBatch.from_pylist(rows, _PAGES)

    return bundles.join(wanted, "bundle").select("content", "wanted").mapInArrow(found, PAGES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read them back: page_id, payload_bytes, payload_digest,
    record_type and refers_to."""
    path = new_run_folder(spark, "web_archives")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
