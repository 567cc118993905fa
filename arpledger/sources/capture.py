"""Classic pcap capture files as frame rows.

A pcap file is a 24-byte header and then records of a 16-byte header
(seconds, fraction, captured length, original length) plus the captured
bytes.  Records are variable-length and must be walked in order, so a file
is the unit of parallelism: ``mapInPandas`` walks each file's records in the
task that holds it, and Spark spreads the files.  Both byte orders and both
time precisions (micro- and nanoseconds) are read; only Ethernet (link type 1)
gives frames.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.functions.pyudf import ship_by_value

# Magic numbers of classic pcap: microsecond and nanosecond timestamps.
MAGIC_MICRO = 0xA1B2C3D4
MAGIC_NANO = 0xA1B23C4D
HEADER_BYTES = 24
RECORD_HEADER_BYTES = 16
LINKTYPE_ETHERNET = 1

RECORD_SCHEMA = "path string, record_no bigint, ts_us bigint, wire_len int, frame binary"
STATUS_SCHEMA = ("path string, status string, byte_order string, precision string, "
                 "link_type bigint, records bigint")


def scan_pcap(content: bytes, want_records: bool):
    """Walk one file.  Returns (status, byte_order, precision, link_type, records).

    ``records`` lists (record_no, ts_us, wire_len, frame) when ``want_records``,
    else holds only the number of complete records.
    """
    n = len(content)
    order = precision = None
    if n >= 4:
        for code, name in (("<", "little"), (">", "big")):
            magic = struct.unpack_from(code + "I", content, 0)[0]
            if magic in (MAGIC_MICRO, MAGIC_NANO):
                order, precision = code, ("us" if magic == MAGIC_MICRO else "ns")
                byte_order = name
                break
    if order is None:
        return "bad_magic", None, None, None, [] if want_records else 0
    if n < HEADER_BYTES:
        return "short_header", byte_order, precision, None, [] if want_records else 0
    link_type = struct.unpack_from(order + "I", content, 20)[0]
    if link_type != LINKTYPE_ETHERNET:
        return "bad_link_type", byte_order, precision, link_type, [] if want_records else 0
    records = []
    count = 0
    pos = HEADER_BYTES
    truncated = False
    head = struct.Struct(order + "IIII")
    while pos < n:
        if pos + RECORD_HEADER_BYTES > n:
            truncated = True
            break
        sec, frac, caplen, origlen = head.unpack_from(content, pos)
        end = pos + RECORD_HEADER_BYTES + caplen
        if end > n:
            truncated = True
            break
        count += 1
        if want_records:
            micros = frac if precision == "us" else frac // 1000
            records.append((count, sec * 1_000_000 + micros, origlen, content[pos + RECORD_HEADER_BYTES:end]))
        pos = end
    status = "truncated" if truncated else ("empty" if count == 0 else "ok")
    return status, byte_order, precision, link_type, records if want_records else count


def _records(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            _, _, _, _, recs = scan_pcap(bytes(content), True)
            out.extend((path, r, t, w, f) for r, t, w, f in recs)
        yield pd.DataFrame(out, columns=["path", "record_no", "ts_us", "wire_len", "frame"])


def _statuses(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            status, order, precision, link, count = scan_pcap(bytes(content), False)
            rows.append((path, status, order, precision, link, count))
        yield pd.DataFrame(rows, columns=["path", "status", "byte_order", "precision", "link_type", "records"])


def read_capture_folder(spark: SparkSession, path: str) -> DataFrame:
    """A folder of capture files as (path, modified, length, content), like the landed table."""
    return spark.read.format("binaryFile").load(path).select(
        "path", F.col("modificationTime").alias("modified"), "length", "content")


def capture_records(files: DataFrame) -> DataFrame:
    """One row per complete record: path, record_no, ifname, ts, wire_len, frame."""
    recs = files.select("path", "content").mapInPandas(_records, RECORD_SCHEMA)
    return recs.select(
        "path", "record_no", F.regexp_extract("path", r"/captures/([^/]+)/", 1).alias("ifname"),
        F.timestamp_micros("ts_us").alias("ts"), "wire_len", "frame")


def capture_status(files: DataFrame) -> DataFrame:
    """Whether each capture file could be read, its format and its complete record count."""
    return files.select("path", "content").mapInPandas(_statuses, STATUS_SCHEMA)


ship_by_value(__name__)
