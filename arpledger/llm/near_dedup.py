"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.llm.text import WORD_HASHES, batched, read, rows, sorted_groups, words
from arpledger.operators.components import connected_components

SHINGLE = 5
# A signature has 13 chunks of 4 symbols of 16 bits.  Signatures that differ in up to 25
# symbols agree, in some chunk, in all symbols but one: 13 * (1 + 1) - 1 = 25.
CHUNKS, WIDTH = 13, 4
SYMBOLS = CHUNKS * WIDTH
MAX_DIFFERENCE = 2 * CHUNKS - 1
_random = np.random.default_rng(1)
FACTORS = _random.integers(0, 1 << 63, SHINGLE + 1 + SYMBOLS + WIDTH + 1, np.uint64) * np.uint64(2) + np.uint64(1)
SHINGLE_FACTORS, SYMBOL_FACTORS, KEY_FACTORS = np.split(FACTORS, [SHINGLE + 1, SHINGLE + 1 + SYMBOLS])
# Shingles that one verification task compares at a time.
BLOCK_SHINGLES = 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles (fewer words: one of them all)."""
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(WORD_HASHES.__getitem__, found), np.uint64, len(found))
    width = min(SHINGLE, len(ids))
    total = np.full(len(ids) - width + 1, width, np.uint64) * SHINGLE_FACTORS[SHINGLE]
    for i in range(width):
        total += ids[i:len(ids) - width + 1 + i] * SHINGLE_FACTORS[i]
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of each of the MinHash values."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[start:start + 4096] * SYMBOL_FACTORS[:, None]).min(axis=1))
    return _mixed(least).astype(np.uint16)


def signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_hash, signature)`` of whole documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_hash", pa.binary()), ("signature", pa.binary())])

    def sign(batches):
        def records():
            for doc_id, text in rows(batches, "doc_id", "text"):
                found = shingles(text)
                yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found).tobytes()
        yield from batched(records(), schema)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, signature binary")


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of each signature (rows): every chunk with every one of its symbols left out."""
    wide = symbols.astype(np.uint64).reshape(len(symbols), CHUNKS, WIDTH) + np.uint64(1)
    parts = wide * KEY_FACTORS[:WIDTH]
    keys = parts.sum(axis=2, keepdims=True, dtype=np.uint64) - parts
    place = np.arange(CHUNKS * WIDTH, dtype=np.uint64).reshape(CHUNKS, WIDTH) * KEY_FACTORS[WIDTH]
    return _mixed(keys + place).reshape(len(symbols), CHUNKS * WIDTH)


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).sum(axis=-1) <= MAX_DIFFERENCE


def _joined(symbols: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect all rows of one key which lie within the signature distance."""
    edges, left = [], np.arange(len(ids))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            hit = _near(symbols[node], symbols[left])
            edges += [(ids[node], ids[other]) for other in left[hit]]
            frontier += list(left[hit])
            left = left[~hit]
    return edges


def candidate_links(signed: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect every two documents within ``MAX_DIFFERENCE`` symbols.

    Each signature is sent to the keys of its chunks with one symbol left out, so
    two within the distance meet at a key.  Of one key's documents only a
    spanning forest leaves the task, not all pairs.  A key with very many
    documents spans several batches, whose documents are then tied together
    without comparing: that can only add pairs to verify, never lose one.
    """
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("symbols", pa.binary())])

    def spread(batches):
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                symbols = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
                if len(symbols):
                    # The low byte of each symbol is enough to tell distant signatures apart.
                    short = pa.array([s.tobytes() for s in symbols.astype(np.uint8)], pa.binary())
                    which = np.repeat(np.arange(len(symbols)), SYMBOLS)
                    yield pa.RecordBatch.from_arrays([pa.array(chunk_keys(symbols).ravel().view(np.int64)),
                                                      part.column("doc_id").take(pa.array(which)), short.take(pa.array(which))],
                                                     schema=schema)

    def link(batches):
        carried = None, None  # the key that the last batch ended with and its documents there
        for batch in batches:
            keys, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            symbols = np.frombuffer(b"".join(batch.column("symbols").to_pylist()), np.uint8).reshape(-1, SYMBOLS)
            bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            edges = []
            if carried[0] == keys[0]:  # one key in two batches: tie all its documents together
                tied = np.concatenate([carried[1], ids[:bounds[1]]])
                edges += zip(tied[:-1], tied[1:], strict=True)
            same = np.flatnonzero(keys[1:] == keys[:-1])
            near = _near(symbols[same], symbols[same + 1])
            pairs = np.stack([ids[same[near]], ids[same[near] + 1]], axis=1)
            # Neighbours that differ too much: compare that key's documents with one another.
            for run in np.unique(np.searchsorted(bounds, same[~near], "right") - 1):
                start, end = bounds[run], bounds[run + 1]
                if end - start > 2:
                    edges += _joined(symbols[start:end], ids[start:end])
            carried = keys[-1], ids[bounds[-2]:]
            pairs = np.concatenate([pairs, np.array(edges, np.int64).reshape(-1, 2)])
            pairs = np.unique(np.sort(pairs, axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (signed.select("doc_id", "signature").mapInArrow(spread, "key long, doc_id long, symbols binary")
            .repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
            .filter("a < b").distinct())


def linked_forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose intersection is at least ``percent`` % of their union."""
    sizes = np.array([len(s) for s in sets])
    vocabulary, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(vocabulary), bool)
    starts = np.r_[0, np.cumsum(sizes)]
    own = [flat[starts[i]:starts[i + 1]] for i in range(len(sets))]
    edges, left = [], np.arange(len(sets))
    pool, pool_flat, pool_starts = left, flat, starts[:-1]  # rows that the flat arrays still hold
    open_ = np.ones(len(sets), bool)
    while open_.any():
        node = int(np.argmax(open_))
        open_[node] = False
        frontier = [node]
        while frontier and open_.any():
            node = frontier.pop()
            if 2 * open_.sum() < len(pool):
                pool = np.flatnonzero(open_)
                pool_flat = np.concatenate([own[i] for i in pool])
                pool_starts = np.r_[0, np.cumsum(sizes[pool])][:-1]
            marked[own[node]] = True
            common = np.add.reduceat(marked[pool_flat].astype(np.int64), pool_starts)
            marked[own[node]] = False
            hit = pool[(100 * common >= percent * (sizes[pool] + sizes[node] - common)) & open_[pool]]
            open_[hit] = False
            edges += [(int(ids[node]), int(ids[other])) for other in hit]
            frontier += hit.tolist()
    return edges


def verified_links(docs: DataFrame, clusters: DataFrame, percent: int = 75) -> DataFrame:
    """Links ``(a, b)`` on full shingle sets that connect all near copies of each cluster.

    ``clusters`` has ``doc_id``, ``n_shingles`` and ``cluster``.  A cluster is compared in
    blocks of about ``BLOCK_SHINGLES``: one task at a time holds two of them.
    """
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = (clusters.join(blocks, "cluster")
               .select(F.col("doc_id").alias("__id"), "cluster", "blocks", F.expr("pmod(xxhash64(doc_id), blocks)").cast("int").alias("block")))
    texts = (docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("__id")).drop("__id")
             .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                 F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block")))))
             .withColumn("task", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))))

    def verify(batches):
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def links():
            for group in sorted_groups(batches, "task"):
                sets = [shingles(text) for text in group.column("text").to_pylist()]
                if len(sets) > 1:
                    yield from linked_forest(group.column("doc_id").to_numpy(), sets, percent)
        yield from batched(links(), schema)

    return (texts.select("task", "doc_id", "text").repartition("task").sortWithinPartitions("task")
            .mapInArrow(verify, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of 0.75 or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to) and ``kept`` (whether that is its own).
    Texts without words link with nothing.  Rows that share a ``doc_id`` count as
    one document; a null ``doc_id`` links with nothing and is kept.

    Equal sets are grouped first, so that copies cost one comparison.  A pair at
    exactly 0.75 differs in 13 of 52 symbols on average and is missed when it
    differs in over 25, less than once in 10,000 such pairs.
    """
    signed = checkpointed(signatures(docs))
    sets = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_hash").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "signature"), "doc_id").alias("s"))
    distinct = checkpointed(sets.select("set_hash", "s.*"))
    clusters = connected_components(candidate_links(distinct)).withColumnRenamed("component", "cluster")
    sized = distinct.join(clusters, F.col("doc_id") == F.col("node")).select("doc_id", "n_shingles", "cluster")
    groups = connected_components(verified_links(docs, checkpointed(sized)))
    named = distinct.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("component", "doc_id").alias("component"))
    found = signed.join(named, "set_hash", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return near_duplicates(read(spark, data_dir, "documents"))
