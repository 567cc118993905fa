"""Words and batches: what the text operators share."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

# A-Z to a-z, every other byte as it is.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# The same, and every ASCII byte that is neither letter nor digit to a space.
ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space (what ``bytes.split`` splits at)."""
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(ALNUM).split()


class Cache(dict):
    """Remembers ``make(key)``; forgets everything at ``limit`` keys to bound memory."""

    def __init__(self, make, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


WORD_HASHES = Cache(xxhash.xxh3_64_intdigest)


def rows(batches, *names: str):
    """Tuples of the named columns of Arrow batches."""
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names), strict=True)


def batched(records, schema: pa.Schema, size: int = 8192, byte_column: int | None = None, max_bytes: int = 1 << 25):
    """Arrow batches of at most ``size`` records, or about ``max_bytes`` in one column."""
    held, weight = [], 0
    for record in records:
        held.append(record)
        if byte_column is not None:
            weight += len(record[byte_column] or b"")
        if len(held) >= size or weight >= max_bytes:
            yield _batch(held, schema)
            held, weight = [], 0
    if held:
        yield _batch(held, schema)


def _batch(held: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                                      schema=schema)


def sorted_groups(batches, key: str):
    """Tables of the rows with equal ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = 0
        while start < len(keys):
            end = start + int((keys[start:] != keys[start]).argmax() or len(keys) - start)
            if held and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield pa.Table.from_batches(held)
