"""Web pages as WARC records in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with the format's seek table, and an index maps every record to its frame and
its place inside, so one record costs one frame to read.  A page whose payload
another page has too becomes a revisit record without the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.files import new_file, shared_file
from sessionlake.llm.tables import stored
from sessionlake.session import work_dir

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 30
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table
INDEX = "page_id long, file string, frame int, frame_start long, frame_bytes long, start long, length long"


REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id, url, html, digest: str, refers_to, written: str) -> bytes:
    """One WARC record; the headers of a revisit keep the size of the absent payload."""
    payload = (html or "").encode() if refers_to is None else b""
    # Only a payload's holder is referred to, so only its id has to be known elsewhere.
    named = page_id is not None and refers_to is None
    record_id = f"<urn:page:{page_id}:{digest}>" if named else f"<urn:uuid:{uuid.uuid4()}>"
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id),
               ("WARC-Date", written), ("WARC-Target-URI", (url or "").replace("\n", "%0A").replace("\r", "%0D")),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", len((html or "").encode())),
               ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}:{digest}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + payload + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


class Bundle:
    """A bundle being written; ``index`` has a row for every record of its closed frames."""

    def __init__(self, folder: str):
        self.name = new_file(folder, ".warc.zst")
        filesystem, path = shared_file(self.name)
        self.file = filesystem.open_output_stream(path, compression=None)
        self.packer = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.size = self.held = 0
        self.records: list[tuple[int | None, bytes]] = []
        self.index: list[tuple] = []

    def add(self, page_id, record: bytes) -> None:
        self.records.append((page_id, record))
        self.held += len(record)
        if self.held >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        plain = b"".join(r for _, r in self.records)
        frame, start = self.packer.compress(plain), 0
        self.file.write(frame)
        for page_id, record in self.records:
            self.index.append((page_id, self.name, len(self.frames), self.size, len(frame), start, len(record)))
            start += len(record)
        self.frames.append((len(frame), len(plain)))
        self.size += len(frame)
        self.records, self.held = [], 0

    def close(self) -> None:
        if self.records:
            self.close_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def frame_offsets(file, size: int) -> list[tuple[int, int]]:
    """(start, bytes) of every frame of an open bundle, from the seek table in its last bytes."""
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    sizes = struct.iter_unpack("<II", file.read_at(8 * count, size - 9 - 8 * count))
    starts, at = [], 0
    for packed, _ in sizes:
        starts.append((at, packed))
        at += packed
    return starts


def _written(folder: str):
    def index_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4)
        columns = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          [c.split()[0] for c in INDEX.split(", ")])

    written = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, digest, refers_to = (v.as_py() for v in row)
                bundle = bundle or Bundle(folder)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                bundle.add(page_id, _record(page_id, url, html, digest, refers_to, written))
                if bundle.size >= BUNDLE_BYTES:
                    bundle.close()
                    yield index_batch(bundle.index)
                    bundle = None
        if bundle:
            bundle.close()
            yield index_batch(bundle.index)
    return run


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to bundles in ``folder``; returns the record index.

    Of pages with equal payloads the one with the largest page_id keeps it and
    the others refer to it; a null html is an empty payload.  Rows without a
    page_id, and rows that repeat one, keep their own payload; the records of a page
    that is listed twice with the same payload share an id.  Files of failed task
    attempts aren't in the index.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
                        F.sha1(F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")).alias("digest"))
    shared = stored(rows.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "holder"), "shared-payloads")
    refers = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    linked = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    return stored(linked.mapInArrow(_written(folder), INDEX), "record-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpacker = zstandard.ZstdDecompressor()
    name = file = frame_at = plain = None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["file"] != name:
                filesystem, path = shared_file(row["file"])
                name, frame_at, file = row["file"], None, filesystem.open_input_file(path)
            if row["frame_start"] != frame_at:
                frame_at = row["frame_start"]
                plain = unpacker.decompress(file.read_at(row["frame_bytes"], frame_at))
            headers, payload = parse_record(plain[row["start"]:row["start"] + row["length"]])
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            kind, refers_to = headers["WARC-Type"], headers.get("WARC-Refers-To")
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"the payload of page {row['page_id']} in {name} doesn't match its digest")
            rows.append((row["page_id"], headers["WARC-Target-URI"], payload if kind == "response" else None,
                         int(headers["X-Payload-Length"]), digest, kind,
                         int(refers_to.removeprefix("<urn:page:").partition(":")[0]) if refers_to else None))
        columns = list(zip(*rows)) or [()] * 7
        kinds = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["page_id", "url", "payload", "payload_bytes", "payload_digest",
                                          "record_type", "refers_to"])


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists (all, or any selection), read frame by frame."""
    return index.sortWithinPartitions("file", "frame", "start").mapInArrow(
        _read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long")


def warc_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC bundles and read back."""
    index = write_bundles(spark.read.parquet(f"{data_dir}/pages.parquet"), work_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
