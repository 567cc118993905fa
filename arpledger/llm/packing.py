"""Pack tokenized documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arpledger.config import checkpointed
from arpledger.llm.text import Cache, batched, read, rows

# How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Where tokens always end, whatever surrounds them: between a visible character and a space before another.
BORDER = re.compile(r"(?<=\S) (?=\S)")
# White space other than single spaces and line ends; a text without it splits at every space.
RARE_SPACE = ["  ", " \n", "\n ", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
# Stands for the first id after the vocabulary's own, wherever a text holds it.
END_OF_TEXT = "<|endoftext|>"

PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64())])


@cache
def _encoders(path: str) -> tuple[Cache, Cache, bytes]:
    """Token ids, as little-endian 32-bit numbers, of the first stretch of a text, of later ones after a space, and of the end mark."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    ids = struct.Struct
    return (Cache(lambda text: ids(f"<{len(found := encode(text))}I").pack(*found), 20_000),
            Cache(lambda text: ids(f"<{len(found := encode(' ' + text))}I").pack(*found), 1_000_000),
            struct.pack("<I", len(ranks)))


def token_bytes(text: str | None, path: str) -> bytes:
    """All token ids of ``text`` as little-endian unsigned 32-bit numbers (null text: none)."""
    if not text:
        return b""
    first, later, end_mark = _encoders(path)
    if END_OF_TEXT in text:
        return end_mark.join(token_bytes(part, path) for part in text.split(END_OF_TEXT))
    uneven = text[0] == " " or text[-1] == " " or any(space in text for space in RARE_SPACE)
    parts = BORDER.split(text) if uneven else text.split(" ")
    return first[parts[0]] + b"".join(map(later.__getitem__, parts[1:]))


def token_pieces(docs: DataFrame, vocabulary: str, sequence_length: int = 2048) -> DataFrame:
    """Tokenize whole documents, end each with id 0, and cut those longer than a sequence.

    ``vocabulary`` is a file of byte-level merge ranks that every executor can
    open.  Returns ``(doc_id, piece, start, length, ids_crc32)``.  All pieces but
    the first are full sequences, so a document adds one odd length at most.
    """
    def cut(batches):
        def pieces():
            for doc_id, text in rows(batches, "doc_id", "text"):
                ids = token_bytes(text, vocabulary) + b"\0\0\0\0"
                start, count = 0, len(ids) // 4
                end = count % sequence_length or sequence_length
                for piece in range(-(-count // sequence_length)):
                    yield doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])
                    start, end = end, end + sequence_length
        yield from batched(pieces(), PIECE)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, taken from the longest to the shortest.

    An item goes where the sum over all gaps of (number of open bins with that
    gap) squared grows least; a full bin counts for nothing, a new bin is opened
    when that is better than every open one.  Ties go to the smallest gap.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    made = 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        # Growth by taking a bin with gap g >= size: one bin fewer there, one more at g - size.
        growth = 2 * (count[:capacity + 1 - size] - count[size:]) + 2
        growth[0] = 1 - 2 * count[size]
        growth[count[size:] == 0] = np.iinfo(np.int64).max
        best = int(growth.argmin())
        fresh = 2 * count[capacity - size] + 1 if size < capacity else 0
        if count[best + size] and growth[best] <= fresh:
            gap = best + size
            bin_id = opened[gap].pop()
            count[gap] -= 1
        else:
            gap, bin_id = capacity, made
            made += 1
        bins[item], offsets[item] = bin_id, capacity - gap
        if gap > size:
            opened[gap - size].append(bin_id)
            count[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, sequence_length: int = 2048, pieces_per_group: int = 4096) -> DataFrame:
    """Place every row with a ``length`` up to ``sequence_length`` into a sequence.

    Adds ``sequence_id`` (unique, with gaps) and ``offset`` (gapless from 0 within
    a sequence); equal columns of the input are replaced.  Rows are dealt evenly
    into groups of about ``pieces_per_group``, each packed by one task with the
    sum-of-squares rule; a group wastes a few sequences at most, under 1 % here.
    An empty table gives an empty result; repeated rows are packed like any other.
    """
    kept = checkpointed(pieces.drop("sequence_id", "offset"))
    groups = max(1, round(kept.count() / pieces_per_group))
    names = kept.columns
    schema = StructType([*kept.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        bins, offsets = sum_of_squares(table.column("length").to_numpy().astype(np.int64), sequence_length)
        numbers = (np.int64(TaskContext.get().partitionId()) << 32) + bins
        table = table.select(names).append_column("sequence_id", pa.array(numbers)).append_column(
            "offset", pa.array(offsets))
        yield from table.to_batches()

    # Round robin over checkpointed rows: even whatever the keys, and the same when a task runs again.
    return kept.repartition(groups).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, vocabulary: str, sequence_length: int = 2048) -> DataFrame:
    """Tokenize and pack whole documents: one row per piece with its sequence and offset.

    Null or empty text packs as the single end id; a null ``doc_id`` is kept.
    """
    return pack(token_pieces(docs, vocabulary, sequence_length), sequence_length)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
