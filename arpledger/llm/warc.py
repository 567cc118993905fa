"""Web archives in seekable Zstandard bundles, with copies stored as revisits."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from datetime import datetime, timezone
from urllib.parse import quote_from_bytes

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed, job_dir
from arpledger.llm.text import batched, read, rows

RECORD_ID = "<urn:x-page:{}>"
# The seek table is a skippable frame: its magic, then two sizes per frame, then a footer with its own magic.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, path string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder that executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names another's."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
               "WARC-Date": date, "WARC-Target-URI": quote_from_bytes((url or "about:blank").encode("utf-8", "replace"), safe=bytes(range(33, 127))),
               "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": RECORD_ID.format(refers_to)}
    headers["Content-Length"] = str(len(block))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers of a record by name, with the HTTP headers and the payload under ``http`` and ``payload``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    headers["http"] = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return headers | {"payload": payload}


class Bundle:
    """Writes records into independent Zstandard frames and ends with their seek table."""

    def __init__(self, stream, frame_bytes: int):
        self.stream, self.limit, self.compress = stream, frame_bytes, zstandard.ZstdCompressor(level=3).compress
        self.held, self.sizes, self.start = bytearray(), [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Start and length of the record within the frame being filled."""
        self.held += record
        return len(self.held) - len(record), len(record)

    def flush(self) -> tuple[int, int]:
        """Write the frame; its place in the file."""
        data = self.compress(bytes(self.held))
        self.stream.write(data)
        self.sizes.append((len(data), len(self.held)))
        self.held, self.start = bytearray(), self.start + len(data)
        return self.start - len(data), len(data)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.stream.close()


def seek_table(file) -> list[tuple[int, int, int]]:
    """Start, compressed and full length of each frame, from the end of a bundle."""
    file.seek(file.size() - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    file.seek(file.size() - 9 - 8 * frames)
    start, found = 0, []
    for packed, full in struct.iter_unpack("<II", file.read(8 * frames)):
        found.append((start, packed, full))
        start += packed
    return found


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = 1 << 18, bundle_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to bundles in ``folder``.

    Returns the index: each record's file, frame and place within the frame.  Of
    equal payloads the one with the largest ``page_id`` is stored, the others
    refer to it; a null ``html`` is an empty payload, and a null ``page_id``
    always stores its own.  A task that runs again writes files of new names, and
    the index names only those of tasks that succeeded.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit(""))
    digests = pages.select("page_id", F.sha2(html, 256).alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    copies = digests.join(stored, "digest").filter("page_id < refers_to").select(F.col("page_id").alias("copy_id"), "refers_to").distinct()
    records = pages.select("page_id", "url", html.alias("html")).join(copies, F.col("page_id") == F.col("copy_id"), "left")

    def write(batches):
        def index():
            system, root = open_folder(folder)
            system.create_dir(root, recursive=True)
            bundle = path = None
            waiting: list[tuple] = []

            def flush():
                start, length = bundle.flush()
                for page_id, *place in waiting:
                    yield page_id, path, start, length, *place
                waiting.clear()

            for page_id, url, text, refers_to in rows(batches, "page_id", "url", "html", "refers_to"):
                if bundle is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                    bundle = Bundle(system.open_output_stream(path, compression=None), frame_bytes)
                waiting.append((page_id, *bundle.add(warc_record(page_id, url, text.encode("utf-8", "replace"), refers_to, date))))
                if len(bundle.held) >= frame_bytes:
                    yield from flush()
                    if bundle.start >= bundle_bytes:
                        bundle = bundle.close()
            if bundle:
                if waiting:
                    yield from flush()
                bundle.close()
        yield from batched(index(), pa.schema([(f, pa.string() if f == "path" else pa.int64()) for f in
                                               ("page_id", "path", "frame_start", "frame_bytes", "record_start", "record_bytes")]))
    return checkpointed(records.mapInArrow(write, INDEX))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back, each frame once if its rows stay together.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest``; a stored payload is measured and digested anew.
    """
    number = re.compile(r"\d+|-\d+")

    def fetch(batches):
        def records():
            system, _ = open_folder(folder)
            held, data = None, b""
            for path, start, length, at, size in rows(batches, "path", "frame_start", "frame_bytes", "record_start", "record_bytes"):
                if held != (path, start):
                    with system.open_input_file(path) as file:
                        data = zstandard.ZstdDecompressor().decompress(file.read_at(length, start))
                    held = path, start
                record = parse_record(data[at:at + size])
                name = lambda field: (m := number.search(record.get(field, ""))) and int(m[0])
                payload, full = record["payload"], int(record["http"]["Content-Length"])
                digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                if record["WARC-Type"] == "response":
                    full, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                else:
                    payload = None
                yield name("WARC-Record-ID"), record["WARC-Target-URI"], record["WARC-Type"], name("WARC-Refers-To"), payload, full, digest
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        yield from batched(records(), schema, byte_column=4)

    return index.mapInArrow(fetch, "page_id long, url string, record_type string, refers_to long, payload binary, "
                                   "payload_bytes long, payload_digest string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    folder = job_dir(spark, "archives")
    index = write_archives(read(spark, data_dir, "pages").select("page_id", "url", "html"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
