"""Web archives in seekable Zstandard bundles.

Records of WARC 1.1 are gathered into frames that each decompress on their own. A bundle
ends in a seek table of the frames' sizes (the published seekable format, a skippable frame
that any Zstandard reader passes over). The index maps each record to its bundle, its frame
and its place in the frame, so that one record costs one frame.

Of pages with equal payloads, the one with the smallest id is stored as a response; the
others are revisits of it and store no payload. Payloads under ``least_bytes`` are always
stored. A NULL payload is empty. Among equal payloads a page without an id is a revisit,
unless none has an id. Rows that repeat the stored page's id are stored again.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm.tables import shared_folder, text_bytes, written

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and end
INDEX = "page_id long, bundle string, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None, url: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """One WARC record; ``response`` is the page that a revisit refers to."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if response is not None else http + payload
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20%]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if response is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Page-ID": page_id,
        "Refers-To-Page-ID": response,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(frame: bytes) -> Iterator[tuple[dict[str, Any], bytes | None]]:
    """The records of a decompressed frame: columns of RECORD, and the payload if stored."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        begin, size = end + 4, int(fields["Content-Length"])
        http_end = frame.index(b"\r\n\r\n", begin) + 4
        length = int(re.search(rb"Content-Length: (\d+)", frame[begin:http_end])[1])
        stored = fields["WARC-Type"] == "response"
        payload = frame[http_end:begin + size] if stored else None
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        number = lambda name: int(fields[name]) if name in fields else None
        url = fields.get("WARC-Target-URI")
        yield {
            "page_id": number("Page-ID"), "payload_bytes": length, "payload_digest": digest,
            "url": None if url is None else re.sub("%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url),
            "record_type": fields["WARC-Type"], "refers_to": number("Refers-To-Page-ID"),
        }, payload
        at = begin + size + 4


class BundleWriter:
    """Writes one bundle: frames, then the seek table."""

    def __init__(self, out: BinaryIO) -> None:
        self.out, self.frames, self.size = out, [], 0

    def write_frame(self, raw: bytes) -> tuple[int, int]:
        packed = zstandard.ZstdCompressor(level=3).compress(raw)
        self.out.write(packed)
        self.frames.append((len(packed), len(raw)))
        self.size += len(packed)
        return self.size - len(packed), len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(file: BinaryIO, size: int) -> list[tuple[int, int]]:
    """(offset, bytes) of each frame of an open bundle of ``size`` bytes."""
    file.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * n)
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * n)):
        places.append((at, packed))
        at += packed
    return places


def read_frame(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return zstandard.ZstdDecompressor().decompress(file.read(size))


def with_responses(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, payload and ``response``: the page whose equal payload is stored."""
    rows = pages.select("page_id", "url", text_bytes("html").alias("payload")).withColumn("digest", F.sha1("payload"))
    size = F.length("payload")
    repeated = rows.where(size >= least_bytes).groupBy(F.col("digest").alias("of_digest"), size.alias("of_size")).agg(
        F.min("page_id").alias("response"), F.count("*").alias("n")
    ).where("n > 1 and response is not null").drop("n")
    rows = rows.join(written(repeated, "responses"), (F.col("digest") == F.col("of_digest")) & (size == F.col("of_size")), "left")
    other = ~F.col("page_id").eqNullSafe(F.col("response"))
    return rows.select("page_id", "url", "payload", F.when(other, F.col("response")).alias("response"))


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write ``pages`` as bundles into ``folder`` and return the index (columns of INDEX).

    ``folder`` is a path or URI that every executor can write. Each attempt of a task writes
    bundles of its own names, and the index lists only those of attempts that succeeded.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        bundle, name, raw, places, rows = None, "", bytearray(), [], []

        def end_frame() -> None:
            offset, size = bundle.write_frame(bytes(raw))
            rows.extend((page, name, offset, size, at, length) for page, at, length in places)
            raw.clear()
            places.clear()

        def index() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 6
            rows.clear()
            types = [pa.int64(), pa.string()] + [pa.int64()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in INDEX.split(", ")]
            )

        for batch in batches:
            for page, url, payload, response in zip(*batch.columns):
                one = record(page.as_py(), url.as_py(), payload.as_py(), response.as_py(), date)
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = BundleWriter(filesystem.open_output_stream(f"{root}/{name}", compression=None))
                places.append((page.as_py(), len(raw), len(one)))
                raw += one
                if len(raw) >= frame_bytes:
                    end_frame()
                    if bundle.size >= bundle_bytes:
                        bundle.close()
                        bundle = None
                        yield index()
        if bundle is not None:
            if raw:
                end_frame()
            bundle.close()
        yield index()

    return written(with_responses(pages, least_bytes).mapInArrow(packed, INDEX), "index")


def read_bundles(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """All records of the bundles that ``index`` lists, frame by frame: columns of RECORD.

    With ``with_payload`` also ``payload``, which is NULL for revisits.
    """
    bundles = index.select("bundle").distinct()
    names = [f.split()[0] for f in RECORD.split(", ")] + ["payload"] * with_payload

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * with_payload
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    for offset, size in seek_table(file, file.size()):
                        rows = [r | {"payload": p} for r, p in records(read_frame(file, offset, size))]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names
                        )

    spread = bundles.repartition(max(1, bundles.count()))  # a task for each bundle
    return spread.mapInArrow(unpacked, RECORD + ", payload binary" * with_payload)


def archive(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to a new folder of the shared storage and read the archives back."""
    folder = shared_folder(pages.sparkSession, "warc")
    return read_bundles(write_bundles(pages, folder, least_bytes), folder)


def fetch(folder: str, place: dict[str, Any]) -> tuple[dict[str, Any], bytes | None]:
    """One record, by its row of the index: reads only the frame that holds it."""
    filesystem, root = FileSystem.from_uri(folder)
    with filesystem.open_input_file(f"{root}/{place['bundle']}") as file:
        frame = read_frame(file, place["frame_offset"], place["frame_bytes"])
    return next(records(frame[place["record_offset"]:place["record_offset"] + place["record_bytes"]]))
