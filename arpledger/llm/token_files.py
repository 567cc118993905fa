"""Token ids in binary shard files, with a minimal perfect hash index for access by document key.

A store is a folder:

* ``shard-N``: the ids of many documents one after another, as raw little-endian
  16- or 32-bit numbers; then the place where each document begins, and the end of
  the last, as 64-bit numbers; then the footer (number of documents, bytes per id, magic).
  Documents are in ascending order of their key within a shard and from shard to shard.
* ``index-N``: the arrays of :class:`KeyIndex` for the keys that hash to part N.

All files are a function of the input alone, so a task that runs again writes the same bytes.
"""

from __future__ import annotations

import io
import os
import struct
import uuid
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arpledger.config import checkpointed, job_dir
from arpledger.llm.text import batched, read, rows, sorted_groups
from arpledger.llm.warc import open_folder

FOOTER, MAGIC = "<QII", 0x54494453
# Keys that one part of the index holds on average.
PART_KEYS = 1 << 18
PLACES = "doc_id long, shard int, first long, copies long"
PLACE = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("first", pa.int64()), ("copies", pa.int64())])


class WordIds(dict):
    """Packed ids of each word; long words are not kept, and all are forgotten at ``limit`` words."""

    def __init__(self, path: str, limit: int = 400_000):
        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.type = id_type(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[:-1].isalpha():  # letters and marks are split before merging
            return self[word[:-1]] + self[word[-1]]
        value = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, self.type).tobytes()
        if len(word) < 100:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def id_type(tokenizer: Tokenizer) -> str:
    return "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def packed_ids(text: str | None, path: str) -> bytes:
    """Ids of a text as raw numbers, for tokenizers that drop white space and never join over it."""
    return b"".join(map(_word_ids(path).__getitem__, text.replace("\n", " ").split(" "))) if text else b""


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys, another for each seed."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


class KeyIndex:
    """Minimal perfect hash of distinct integer keys, with a fingerprint and the places of each.

    A key takes the first level where no other key has its bit; its slot is the number of bits
    set before that one.  ``starts`` gives the range of each slot in ``places``, whose rows are
    (shard, first document, documents).
    """

    def __init__(self, sizes, bits, fingerprints, starts, places):
        self.sizes, self.bits, self.fingerprints, self.starts, self.places = sizes, bits, fingerprints, starts, places
        self.before = np.r_[0, np.cumsum(np.bitwise_count(bits), dtype=np.int64)]
        self.bases = np.r_[0, np.cumsum(sizes)]

    @classmethod
    def build(cls, keys: np.ndarray, places: np.ndarray) -> KeyIndex:
        """``keys`` are sorted and may repeat, once for each row of ``places``."""
        distinct, starts = np.unique(keys, return_index=True)
        counts = np.diff(np.r_[starts, len(keys)])
        sizes, levels, left = [], [], distinct
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            spot = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(spot, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[spot]]
        index = cls(np.array(sizes, np.int64), np.concatenate([*levels, np.zeros(1, np.uint64)]), None, None, places)
        slots = index.slots(distinct)
        order = np.argsort(slots)
        index.fingerprints = fingerprint(distinct)[order]
        index.starts = np.r_[0, np.cumsum(counts[order])]
        moved = np.repeat(starts[order] - index.starts[:-1], counts[order]) + np.arange(len(keys))
        index.places = places[moved]
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; any slot, or -1, for a key that is not in the index."""
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            spot = self.bases[level] + (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[spot >> 6], (spot & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[spot >> 6] + below)[hit]
            open_ = open_[~hit]
        return found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows in ``places`` for each key, 0 rows for unknown keys."""
        slots = self.slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == fingerprint(keys[known])
        slots = np.where(known, slots, 0)
        first = self.starts[slots]
        return first, np.where(known, self.starts[slots + 1] - first, 0)

    def dump(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, sizes=self.sizes, bits=self.bits, fingerprints=self.fingerprints, starts=self.starts, places=self.places)
        return file.getvalue()

    @classmethod
    def load(cls, data: bytes) -> KeyIndex:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys, -2) >> np.uint64(32)).astype(np.uint32)


def index_part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(keys, -3) % np.uint64(parts)).astype(np.int32)


class Publisher:
    """A new file that takes its name only when it is whole."""

    def __init__(self, folder: str, name: str):
        self.system, root = open_folder(folder)
        self.system.create_dir(root, recursive=True)
        self.path, self.part = f"{root}/{name}", f"{root}/.{name}-{uuid.uuid4().hex}"
        self.stream = self.system.open_output_stream(self.part, compression=None)

    def close(self) -> None:
        self.stream.close()
        self.system.move(self.part, self.path)


class Shard:
    """Reads single documents of a shard file, each at a cost that does not depend on the file's size."""

    def __init__(self, folder: str, number: int):
        system, root = open_folder(folder)
        self.file = system.open_input_file(f"{root}/shard-{number}")
        self.documents, width, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), self.file.size() - struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError(f"shard {number} of {folder} has no footer")
        self.type = f"<u{width}"
        self.table = self.file.size() - struct.calcsize(FOOTER) - 8 * (self.documents + 1)

    def read(self, first: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where ``count`` documents from ``first`` on begin, with the last one's end, and their ids."""
        bounds = np.frombuffer(self.file.read_at(8 * (count + 1), self.table + 8 * first), "<u8").astype(np.int64)
        width = np.dtype(self.type).itemsize
        return bounds, np.frombuffer(self.file.read_at(int(bounds[-1] - bounds[0]) * width, int(bounds[0]) * width), self.type)


def write_shards(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the ids of each whole text, and ``end_id``, in ascending order of ``doc_id``.

    Returns the places ``(doc_id, shard, first, copies)``: rows that share a ``doc_id``, ordered
    by their text's hash, have one row for each shard they reach.  A null text has only the end
    id; rows without ``doc_id`` come first.
    """
    def write(batches):
        def places():
            number, bounds, held = TaskContext.get().partitionId(), [0], None
            kind = _word_ids(tokenizer).type
            width, end, out = np.dtype(kind).itemsize, np.array([end_id], kind).tobytes(), None
            for doc_id, text in rows(batches, "doc_id", "text"):
                out = out or Publisher(folder, f"shard-{number}")
                ids = packed_ids(text, tokenizer) + end
                out.stream.write(ids)
                if held is None or held[0] != doc_id:
                    if held:
                        yield held[0], number, held[1], len(bounds) - 1 - held[1]
                    held = doc_id, len(bounds) - 1
                bounds.append(bounds[-1] + len(ids) // width)
            if out:
                yield held[0], number, held[1], len(bounds) - 1 - held[1]
                out.stream.write(np.array(bounds, "<u8").tobytes() + struct.pack(FOOTER, len(bounds) - 1, width, MAGIC))
                out.close()
        yield from batched(places(), PLACE)

    text = F.xxhash64("text")
    return checkpointed(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .repartitionByRange("doc_id", text).sortWithinPartitions("doc_id", text)
                        .mapInArrow(write, PLACES))


def _with_part(df: DataFrame, parts: int) -> DataFrame:
    part = F.pandas_udf(lambda keys: pd.Series(index_part(keys.to_numpy(), parts)), "int")
    return df.filter("doc_id is not null").withColumn("part", part("doc_id")).repartition(parts, "part").sortWithinPartitions("part", "doc_id")


def write_index(places: DataFrame, folder: str, part_keys: int = PART_KEYS) -> int:
    """Write the index of all places; returns its number of parts."""
    parts = max(1, -(-places.count() // part_keys))

    def build(batches):
        for group in sorted_groups(batches, "part"):
            keys = group.column("doc_id").to_numpy()
            table = np.stack([group.column(c).to_numpy().astype(np.int64) for c in ("shard", "first", "copies")], axis=1)
            out = Publisher(folder, f"index-{group.column('part')[0].as_py()}")
            out.stream.write(KeyIndex.build(keys, table).dump())
            out.close()
            yield pa.RecordBatch.from_pydict({"keys": [len(np.unique(keys))]})

    _with_part(places, parts).mapInArrow(build, "keys long").agg(F.sum("keys")).collect()
    return parts


def find_documents(keys: DataFrame, folder: str, parts: int) -> DataFrame:
    """Places ``(doc_id, shard, first, copies)`` of the given ``doc_id`` values; unknown ones have none."""
    def find(batches):
        held = index = None
        system, root = open_folder(folder)
        for batch in batches:
            ids, numbers = batch.column("doc_id").to_numpy(), batch.column("part").to_numpy()
            for part in np.unique(numbers):
                if part != held:
                    held = part
                    path = f"{root}/index-{part}"
                    index = None
                    if system.get_file_info(path).is_file:
                        with system.open_input_file(path) as file:
                            index = KeyIndex.load(file.read())
                if index is None:
                    continue
                own = ids[numbers == part]
                first, count = index.find(own)
                at = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                shard, start, copies = index.places[at].T
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, count)), pa.array(shard.astype(np.int32)),
                                                  pa.array(start), pa.array(copies)], schema=PLACE)

    return _with_part(keys.select(F.col("doc_id").cast("long")), parts).mapInArrow(find, PLACES)


def read_documents(places: DataFrame, folder: str) -> DataFrame:
    """Read documents at their places: ``doc_id``, ``shard``, ``at`` (ids before it in the shard) and ``ids`` (32-bit, little-endian)."""
    def fetch(batches):
        def documents():
            held = shard = None
            for doc_id, number, first, copies in rows(batches, "doc_id", "shard", "first", "copies"):
                if number != held:
                    held, shard = number, Shard(folder, number)
                for document in range(first, first + copies):
                    bounds, ids = shard.read(document, 1)
                    yield doc_id, number, int(bounds[0]), ids.astype("<u4").tobytes()
        schema = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("at", pa.int64()), ("ids", pa.binary())])
        yield from batched(documents(), schema, byte_column=3, max_bytes=1 << 22)

    return places.mapInArrow(fetch, "doc_id long, shard int, at long, ids binary")


def get(folder: str, parts: int, doc_id: int) -> list[np.ndarray]:
    """Ids of each document with this key, read directly: one part of the index and the documents themselves."""
    system, root = open_folder(folder)
    key = np.array([doc_id], np.int64)
    with system.open_input_file(f"{root}/index-{index_part(key, parts)[0]}") as file:
        index = KeyIndex.load(file.read())
    (first,), (count,) = index.find(key)
    found = []
    for shard, start, copies in index.places[first:first + count].tolist():
        bounds, ids = Shard(folder, shard).read(start, copies)
        found += np.split(ids, bounds[1:-1] - bounds[0])
    return found


def stored_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write a store of all documents and read every one back through the index.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    for each row of ``docs``.  Rows that share a ``doc_id`` each have their own; those
    without one are stored but have no key, and are read in place.  An empty table gives none.
    """
    places = write_shards(docs, tokenizer, folder, end_id)
    parts = write_index(places, folder)
    found = find_documents(places.select("doc_id").distinct(), folder, parts).unionByName(places.filter("doc_id is null"))
    shards = max(1, places.select("shard").distinct().count())

    def measure(batches):
        for batch in batches:
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "shard", "at")), pa.array([len(i) // 4 for i in ids.to_pylist()], pa.int64()),
                 pa.array([zlib.crc32(i) for i in ids.to_pylist()], pa.int64())], ["doc_id", "shard", "at", "n_tokens", "ids_crc32"])

    read_back = checkpointed(read_documents(found.repartition(shards, "shard").sortWithinPartitions("shard", "first"), folder)
                             .mapInArrow(measure, "doc_id long, shard int, at long, n_tokens long, ids_crc32 long"))
    # One row per shard file, so this window is small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = read_back.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return read_back.join(sizes, "shard").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids with an end id each, and read back by key."""
    return stored_tokens(read(spark, data_dir, "documents").select("doc_id", "text"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), job_dir(spark, "tokens"))
