"""Drop lines that repeat across documents, keeping each in its first document."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.llm.text import read

SPACES = " \t\n\x0b\x0c\r"
PROBES = 4
# Lines whose filters one task builds, and bits per line of its once-seen filter.
SEGMENT_LINES, LINE_BITS = 1 << 19, 16


def _spots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bit positions of each hash: one row per probe."""
    low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(i) * high) % np.uint64(bits) for i in range(PROBES)])


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(segments)


def repeated_lines_filter(hashes: DataFrame, filter_bytes: int = 1 << 24) -> tuple[int, np.ndarray]:
    """Bloom filter of the hashes that occur at least twice in the one column ``h``.

    Segments of the hash space are filtered apart.  In its segment a hash enters
    the once-seen filter first and the twice-seen filter when it comes again, so
    none that repeats is missed.  All twice-seen segments together take at most
    ``filter_bytes``; with more repeats than fit, more lines are merely suspected.
    """
    def thin(batches):  # a hash that a batch holds often is sent twice, which is enough
        for batch in batches:
            found, counts = np.unique(batch.column(0).to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([found, found[counts > 1]]))], ["h"])

    hashes = checkpointed(hashes.select("h").mapInArrow(thin, "h long"))
    segments = max(16, -(-hashes.count() // SEGMENT_LINES))
    once_bits, twice_bits = SEGMENT_LINES * LINE_BITS, max(64, filter_bytes * 8 // segments // 8 * 8)

    def build(batches):
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            all_hashes = batch.column(0).to_numpy().view(np.uint64)
            where = _segment(all_hashes, segments)
            for segment in np.unique(where):
                if segment not in filters:
                    filters[segment] = np.zeros(once_bits, bool), np.zeros(twice_bits, bool)
                once, twice = filters[segment]
                found, counts = np.unique(all_hashes[where == segment], return_counts=True)
                spots = _spots(found, once_bits)
                again = found[once[spots].all(axis=0) | (counts > 1)]
                once[spots] = True
                twice[_spots(again, twice_bits)] = True
        for segment, (_, twice) in filters.items():
            yield pa.RecordBatch.from_pydict({"segment": [int(segment)], "bits": [np.packbits(twice).tobytes()]})

    mark = F.pandas_udf(lambda h: pd.Series(_segment(h.to_numpy().view(np.uint64), segments).astype(np.int64)), "long")
    bits = np.zeros((segments, twice_bits // 8), np.uint8)
    for row in hashes.repartition(segments, mark("h")).mapInArrow(build, "segment long, bits binary").toLocalIterator():
        bits[row.segment] |= np.frombuffer(row.bits, np.uint8)
    return twice_bits, bits


def drop_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Remove lines whose key stands in two or more documents, except from the smallest ``doc_id``.

    A key is the line without ASCII white space at its ends, A-Z lower-cased;
    keys under ``min_length`` code points never count as repeats.  Returns the
    columns of ``docs`` with the remaining ``text`` (null text: one empty line)
    and adds ``n_lines`` (before) and ``n_dropped``, replacing columns of those names.

    Two Bloom filters find suspected repeats; only those are shuffled by key, and
    confirmed on the key itself.  Rows with one ``doc_id`` count as one document;
    rows without ``doc_id`` keep all their lines and repeat nobody's.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.translate(F.col("line"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    lines = (docs.filter("doc_id is not null")
             # The text's hash first, so that no line carries its whole text along.
             .select("doc_id", F.xxhash64(text).alias("version"), F.split(text, "\n", -1).alias("lines"))
             .select("doc_id", "version", F.posexplode("lines").alias("at", "line"))
             .select("doc_id", "version", "at", F.btrim(lower, F.lit(SPACES)).alias("key"))
             .filter(F.char_length("key") >= min_length)
             .withColumn("h", F.xxhash64("key")))
    twice_bits, bits = repeated_lines_filter(lines)
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def suspected(h: pd.Series) -> pd.Series:
        hashes = h.to_numpy().view(np.uint64)
        spots, segment = _spots(hashes, twice_bits), _segment(hashes, len(shared.value)).astype(np.int64)
        found = shared.value[segment, (spots >> np.uint64(3)).astype(np.int64)] >> (7 - (spots & np.uint64(7)).astype(np.uint8))
        return pd.Series((found & 1).all(axis=0))

    suspects = checkpointed(lines.filter(suspected("h")).drop("h"))
    repeats = suspects.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    drops = (suspects.join(repeats, "key").filter("doc_id > first").select("doc_id", "version", "at").distinct()
             .groupBy("doc_id", "version").agg(F.collect_list("at").alias("__dropped"))
             .select(F.col("doc_id").alias("__id"), F.col("version").alias("__version"), "__dropped"))
    joined = docs.join(drops, (F.col("doc_id") == F.col("__id")) & (F.xxhash64(text) == F.col("__version")), "left")
    split = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), "__dropped")
    return joined.withColumns({
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
        "text": F.when(F.col("__dropped").isNull(), text)
                 .otherwise(F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n")),
    }).drop("__id", "__version", "__dropped")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats, and the SHA-256 of the rest."""
    return drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
