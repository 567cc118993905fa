"""Ranked lexical search with Block-Max MaxScore over an inverted index of document shards.

Each shard indexes some documents by itself, so no postings are shuffled and a term that
stands in every document burdens no single task.  A query walks its lists from the one that can add
most to a score.  The first, essential lists are read whole, until the bounds of the rest together
cannot lift an unseen document to the score to beat.  In the other lists a candidate
is first held against the maximum of the block that it would be in; only blocks with a
candidate that may still get there are unpacked.  The best of all shards are then merged.

Scores are integers.  With ``N`` documents, ``L`` terms in all and ``df`` documents with a term, the
term weighs ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.  A document of ``n`` terms gets ``w * (10 ** 9 * tf // (1000 *
tf + 8 * m))`` for it, where ``m = 10 + 90 * n * N // L``.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arpledger.config import checkpointed, job_dir
from arpledger.llm.text import WORD_HASHES, batched, plain_words, read, rows
from arpledger.llm.warc import open_folder

# A shard ends at so many documents or terms, so that one task can hold it.
SHARD_DOCS, SHARD_TERMS = 1 << 14, 1 << 22
BLOCK = 128
NO_ID = np.iinfo(np.int64).max
# Arrays of a shard: per document; per term, sorted by hash; per block of postings; and the postings.
ARRAYS = {"doc_ids": "<i8", "lengths": "<i8", "terms": "<u8", "frequencies": "<i4", "blocks": "<i4",
          "last": "<i4", "ends": "<i8", "most": "<i4", "spread": "<f4", "postings": "u1"}


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers below 2 ** 35 as 7-bit groups, the last with the high bit set, and where each ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in (7, 14, 21, 28):
        sizes += values >> bits > 0
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for place in range(int(sizes.max(initial=0))):
        has = sizes > place
        out[ends[has] - sizes[has] + place] = values[has] >> 7 * place & 127
    out[ends - 1] |= 128
    return out, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    starts = np.r_[0, np.flatnonzero(data & 128)[:-1] + 1]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def index_shard(doc_ids: list, words: list[np.ndarray], hashes: np.ndarray, block: int = BLOCK) -> dict[str, np.ndarray]:
    """Index documents given as numbers of terms; ``hashes`` has the hash of each number."""
    order = np.argsort(hashes)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    lengths = np.array([len(w) for w in words], np.int64)
    at = rank[np.concatenate(words)] * len(words) + np.repeat(np.arange(len(words)), lengths)
    at, tf = np.unique(at, return_counts=True)
    term, doc = np.divmod(at, len(words))
    frequencies = np.bincount(term, minlength=len(order))
    begins = np.r_[0, np.cumsum(frequencies)]
    # Blocks start anew with each term.  Gaps run on over the blocks of a term, the first counts from -1.
    place = np.arange(len(term)) - begins[term]
    gaps = np.diff(doc, prepend=-1)
    gaps[begins[:-1]] = doc[begins[:-1]] + 1
    postings, ends = pack_numbers(np.stack([gaps, tf], axis=1).ravel())
    starts = np.flatnonzero(place % block == 0)
    finish = np.r_[starts[1:], len(term)] - 1
    return {"doc_ids": np.array([NO_ID if d is None else d for d in doc_ids], np.int64), "lengths": lengths, "terms": hashes[order],
            "frequencies": frequencies, "blocks": np.r_[0, np.cumsum(-(-frequencies // block))], "last": doc[finish],
            "ends": ends[2 * finish + 1], "most": np.maximum.reduceat(tf, starts),
            "spread": np.nextafter(np.minimum.reduceat(lengths[doc] / tf, starts).astype(np.float32), np.float32(0)), "postings": postings}


class ShardSearch:
    """One shard, ready to be searched: ``total`` documents and ``terms`` terms in the whole table set its scores."""

    def __init__(self, shard: dict[str, np.ndarray], total: int, terms: int):
        self.__dict__ |= shard
        self.marks = 8 * (10 + 90 * shard["lengths"] * total // terms)
        # The most a posting of each block can score: its greatest tf and its smallest n / tf, if one document had both.
        self.peaks = (10 ** 9 / (1000 + 8 * (9 / self.most + 90 * self.spread * (total / terms)))).astype(np.int64) + 1
        self.tops = np.maximum.reduceat(self.peaks, self.blocks[:-1])
        self.unpacked = 0

    def read(self, start: int, end: int, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores before weighting of blocks ``start`` to ``end`` of a term whose first block is ``first``."""
        self.unpacked += end - start
        gaps, tf = unpack_numbers(self.postings[self.ends[start - 1] if start else 0:self.ends[end - 1]]).reshape(-1, 2).T
        docs = np.cumsum(gaps) + (self.last[start - 1] if start > first else -1)
        return docs, 10 ** 9 * tf // (1000 * tf + self.marks[docs])

    def best(self, hashes: np.ndarray, weights: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Places in the shard and scores of the ``k`` best documents that score ``floor`` or more."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        at, weights = at[known], weights[known]
        order = np.argsort(-weights * self.tops[at], kind="stable")
        at, weights = at[order], weights[order]
        rest = np.r_[np.cumsum((weights * self.tops[at])[::-1])[::-1], 0]
        scores, used = np.zeros(len(self.lengths), np.int64), 0

        def raised(found):
            return max(floor, int(np.partition(found, -k)[-k])) if len(found) >= k else floor

        while used < len(at) and rest[used] >= floor:
            first, end = self.blocks[at[used]], self.blocks[at[used] + 1]
            docs, part = self.read(first, end, first)
            scores[docs] += weights[used] * part
            floor, used = raised(scores), used + 1
        candidates = np.flatnonzero(scores + rest[used] >= floor)
        candidates = candidates[scores[candidates] > 0]
        for i in range(used, len(at)):
            first, end = self.blocks[at[i]], self.blocks[at[i] + 1]
            block = first + np.searchsorted(self.last[first:end], candidates)
            inside = block < end
            limit = np.where(inside, weights[i] * self.peaks[np.minimum(block, end - 1)], 0)
            kept = scores[candidates] + limit + rest[i + 1] >= floor
            candidates, needed = candidates[kept], np.unique(block[kept & inside])
            for run in np.split(needed, np.flatnonzero(np.diff(needed) > 1) + 1):
                if len(run):
                    docs, part = self.read(run[0], run[-1] + 1, first)
                    scores[docs] += weights[i] * part
            floor = raised(scores[candidates])
        candidates = candidates[scores[candidates] >= floor]
        candidates = candidates[np.lexsort((self.doc_ids[candidates], -scores[candidates]))[:k]]
        return candidates, scores[candidates]


def build_index(docs: DataFrame, folder: str, shard_docs: int = SHARD_DOCS, block: int = BLOCK) -> DataFrame:
    """Index whole texts (``doc_id``, ``text``) and write the shards to ``folder``.

    Documents without terms are left out: they count for nothing and match nothing.  Terms
    are told apart by 64-bit hashes.  The index serves any queries.
    """
    def build(batches):
        def shards():
            numbers, ids, found, held = {}, [], [], 0

            def shard():
                hashes = np.fromiter(map(WORD_HASHES.__getitem__, numbers), np.uint64, len(numbers))
                arrays = index_shard(ids, found, hashes, block)
                return tuple(arrays[name].astype(kind).tobytes() for name, kind in ARRAYS.items())

            for doc_id, text in rows(batches, "doc_id", "text"):
                words = plain_words(text)
                if not words:
                    continue
                found.append(np.fromiter([numbers.setdefault(w, len(numbers)) for w in words], np.int32, len(words)))
                ids.append(doc_id)
                held += len(words)
                if len(ids) >= shard_docs or held >= SHARD_TERMS:
                    yield shard()
                    numbers, ids, found, held = {}, [], [], 0
            if ids:
                yield shard()
        yield from batched(shards(), pa.schema([(name, pa.binary()) for name in ARRAYS]), size=1)

    schema = ", ".join(f"{name} binary" for name in ARRAYS)
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(build, schema).write.option(
        "compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query as ``(item_id, term)``, terms as hashes."""
    def split(batches):
        schema = pa.schema([("item_id", pa.int64()), ("term", pa.int64())])
        yield from batched(((item, int(np.uint64(WORD_HASHES[word]).view(np.int64))) for item, text in rows(batches, "item_id", "text")
                            for word in dict.fromkeys(plain_words(text))), schema)
    return queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(split, "item_id long, term long").distinct()


def stored_batches(folder: str):
    """Batches of a Parquet table that every task reads through, however large it is."""
    system, root = open_folder(folder)
    for info in system.get_file_info(fs.FileSelector(root)):
        if info.path.endswith(".parquet"):
            with system.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches()


def term_frequencies(index: DataFrame, terms: str) -> DataFrame:
    """``(term, df)``: in how many documents each of the distinct terms stored in folder ``terms`` stands, if in any."""
    def count(batches):
        for own, frequencies in rows(batches, "terms", "frequencies"):
            own, frequencies = np.frombuffer(own, "<u8"), np.frombuffer(frequencies, "<i4")
            for wanted in stored_batches(terms):
                wanted = wanted.column("term").to_numpy()
                at = np.minimum(np.searchsorted(own, wanted.view(np.uint64)), len(own) - 1)
                known = own[at] == wanted.view(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(wanted[known]), pa.array(frequencies[at[known]].astype(np.int64))], ["term", "df"])
    return index.select("terms", "frequencies").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def rank_documents(index: DataFrame, queries: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores are ranked by ``doc_id``, a null
    one last.  Rows that share an ``item_id`` are one query with the terms of all.  A query whose terms are
    in no document has no rows.  ``folder`` takes the prepared queries.
    """
    def measure(batches):
        for (lengths,) in rows(batches, "lengths"):
            lengths = np.frombuffer(lengths, "<i8")
            yield pa.RecordBatch.from_pydict({"documents": [len(lengths)], "terms": [int(lengths.sum())]})

    size = index.select("lengths").mapInArrow(measure, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    documents, all_terms = size[0] or 0, size[1] or 1
    terms = checkpointed(query_terms(queries))
    terms.select("term").distinct().write.parquet(f"{folder}/terms")
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    (terms.join(term_frequencies(index, f"{folder}/terms"), "term").groupBy("item_id")
     .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("q"))
     .select("item_id", "q.term", "q.weight").write.parquet(f"{folder}/queries"))

    def search(batches):
        def found():
            heaps: dict[int, list[int]] = {}
            for arrays in rows(batches, *ARRAYS):
                shard = ShardSearch({n: np.frombuffer(a, kind) for (n, kind), a in zip(ARRAYS.items(), arrays)}, documents, all_terms)
                for item, hashes, weights in rows(stored_batches(f"{folder}/queries"), "item_id", "term", "weight"):
                    heap = heaps.setdefault(item, [])
                    floor = heap[0] if len(heap) == k else 1
                    places, scores = shard.best(np.array(hashes, np.int64).view(np.uint64), np.array(weights, np.int64), k, floor)
                    for doc_id, score in zip(shard.doc_ids[places].tolist(), scores.tolist()):
                        heapq.heappush(heap, score) if len(heap) < k else heapq.heappushpop(heap, score)
                        yield item, doc_id, score
        yield from batched(found(), pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (index.mapInArrow(search, "item_id long, doc_id long, score long").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of every benchmark item."""
    folder = job_dir(spark, "ranking")
    index = build_index(read(spark, data_dir, "documents"), f"{folder}/index")
    return rank_documents(index, read(spark, data_dir, "benchmark"), folder)
