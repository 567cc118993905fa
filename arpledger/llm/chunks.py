"""Documents as numbers of words, next to the dictionary of each chunk of documents.

Work that depends on a word alone is then done once per distinct word, and its
result returns to the documents through the small dictionaries: no row is made
for each word of each document.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpledger.config import job_dir
from arpledger.llm.text import batched, rows

# A chunk ends at so many documents or distinct words, so that one task can hold it.
CHUNK_DOCS, CHUNK_WORDS = 8192, 300_000
SCHEMA = pa.schema([("chunk", pa.int64()), ("is_doc", pa.bool_()), ("id", pa.int64()), ("flag", pa.bool_()), ("data", pa.binary()),
                    ("count", pa.int64())])


def numbered_words(docs: DataFrame, split, flag: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split whole texts by ``split`` (text to list of bytes) and number their words chunk by chunk.

    Returns documents ``(chunk, doc_id, flag, numbers)``, whose numbers are 32-bit in
    compressed form, and dictionaries ``(chunk, number, word, count)`` with each word's
    count in the documents whose ``flag`` is true.  Both are written to the shared
    folder, since two passes over the texts might cut chunks differently.
    """
    def number(batches):
        def records():
            compress = zstandard.ZstdCompressor(level=1).compress
            chunk, numbers, counts, held = uuid.uuid4().int >> 65, {}, np.zeros(CHUNK_WORDS, np.int64), 0

            def dictionary():
                for word, place in numbers.items():
                    yield chunk, False, place, None, word, int(counts[place])

            for doc_id, text, flagged in rows(batches, "doc_id", "text", "flag"):
                found = split(text)
                own = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32, len(found))
                if len(numbers) > len(counts):
                    counts = np.concatenate([counts, np.zeros(len(numbers), np.int64)])
                if flagged:
                    np.add.at(counts, own, 1)
                yield chunk, True, doc_id, flagged, compress(own.tobytes()), len(own)
                held += 1
                if held >= CHUNK_DOCS or len(numbers) >= CHUNK_WORDS:
                    yield from dictionary()
                    chunk, numbers, counts, held = uuid.uuid4().int >> 65, {}, np.zeros(CHUNK_WORDS, np.int64), 0
            yield from dictionary()
        yield from batched(records(), SCHEMA, byte_column=4)

    spark = docs.sparkSession
    folder = job_dir(spark, "chunks")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), (F.lit(True) if flag is None else flag).alias("flag"))
     .mapInArrow(number, "chunk long, is_doc boolean, id long, flag boolean, data binary, count long")
     .write.partitionBy("is_doc").option("compression", "zstd").parquet(folder))
    schema = "chunk long, id long, flag boolean, data binary, count long, is_doc boolean"
    table = spark.read.schema(schema).parquet
    return (table(folder).filter("is_doc").select("chunk", F.col("id").alias("doc_id"), "flag", F.col("data").alias("numbers")),
            table(folder).filter("not is_doc").select("chunk", F.col("id").cast("int").alias("number"), F.col("data").alias("word"), "count"))


def unpack(numbers: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(numbers), np.int32)
