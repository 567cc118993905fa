"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.llm.text import batched, read, sorted_groups
from arpledger.llm.vectors import matrix, usable_vectors

# Candidates that one task compares with its queries at a time.
BLOCK_ROWS = 8192


class Forest:
    """Trees that split by the plane between two random points, down to leaves of a sample."""

    def __init__(self, sample: np.ndarray, trees: int, leaves: int, seed: int = 0):
        self.depth = max(0, int(np.log2(max(1, min(leaves, len(sample) // 8)))))
        rng = np.random.default_rng(seed)
        inner = (1 << self.depth) - 1
        self.planes = np.zeros((trees, inner, sample.shape[1]))
        self.offsets = np.zeros((trees, inner))
        for tree in range(trees):
            parts = {0: np.arange(len(sample))}
            for node in range(inner):
                rows = parts.pop(node)
                if len(rows) > 1:
                    a, b = sample[rng.choice(rows, 2, replace=False)]
                    length = np.linalg.norm(a - b)
                    self.planes[tree, node] = (a - b) / (length or 1)
                side = sample[rows] @ self.planes[tree, node]
                self.offsets[tree, node] = np.median(side) if len(rows) else 0
                right = side > self.offsets[tree, node]
                parts[2 * node + 1], parts[2 * node + 2] = rows[~right], rows[right]

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree (columns), numbered over all trees."""
        found = np.zeros((len(vectors), len(self.planes)), np.int64)
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, planes[node]) > offsets[node]
                node = 2 * node + 1 + side
            found[:, tree] = (tree << self.depth) + node - ((1 << self.depth) - 1)
        return found

    def search(self, vector: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
        """Leaves to look into, nearest first, until they hold ``wanted`` rows.

        One queue serves all trees; its priority is how far the query lies
        on the wrong side of the worst plane on the way.
        """
        margins = self.planes @ vector - self.offsets
        inner, queue, found = (1 << self.depth) - 1, [(0.0, tree, 0) for tree in range(len(self.planes))], []
        while queue and wanted > 0:
            far, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            leaf = (tree << self.depth) + node - inner
            found.append(leaf)
            wanted -= sizes[leaf]
        return found


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """``(ids, embedding)``: each distinct vector once, with the ``copies`` smallest ids that have it."""
    rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return vectors.withColumn("rank", rank).filter(F.col("rank") <= copies).groupBy("embedding").agg(
        F.sort_array(F.collect_set("vec_id")).alias("ids")).select("ids", "embedding")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 4, leaves: int = 64, search_share: float = 1.2,
                       sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries`` by Euclidean distance.

    Both have ``vec_id`` and ``embedding`` of one length; a query is not its own
    neighbour.  Returns ``(query_id, rank, vec_id, score)``, ties to the smaller id.  The planes
    are chosen on about ``sample_rows`` vectors, but every vector is indexed, equal ones
    as one with as many ids as a result can need.  A query looks into leaves that hold
    ``search_share`` times all distinct vectors, counted over all ``trees``; the trees overlap,
    so fewer are compared.  Distances are
    exact, in double precision.  Leaves with many rows are split over several
    tasks, and each task returns the ``k`` nearest it saw.  Null, zero and
    non-finite vectors take no part; of repeated ids the nearest row counts.
    """
    base = checkpointed(distinct_vectors(usable_vectors(vectors), k + 1))
    schema = "query_id long, rank int, vec_id long, score double"
    # A threshold on the hash, so that only rows of the sample ever reach the driver.
    share = sample_rows / max(1, base.count())
    first = F.col("ids")[0]
    sample = base.filter(F.pmod(F.xxhash64(first, F.lit(11)), F.lit(1_000_000)) < share * 1_000_000).orderBy(first, "embedding").select("embedding").toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(Forest(matrix(sample.column(0)), trees, leaves))

    def place(batches):
        for batch in batches:
            found = shared.value.leaf(matrix(batch.column("embedding")))
            which = pa.array(np.repeat(np.arange(len(batch)), found.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), batch.column("ids").take(which), batch.column("embedding").take(which)],
                                             ["leaf", "ids", "embedding"])

    placed = base.mapInArrow(place, "leaf long, ids array<long>, embedding array<double>")
    sizes = np.zeros(trees * leaves, np.int64)
    for r in placed.groupBy("leaf").count().collect():  # one row per leaf
        sizes[r.leaf] = r["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))
    wanted = search_share * sizes.sum() / trees

    def probe(batches):
        leaf_schema = pa.schema([("leaf", pa.int64()), ("block", pa.int64()), ("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])

        def probes():
            for batch in batches:
                for vec_id, vector in zip(batch.column("vec_id").to_pylist(), matrix(batch.column("embedding")), strict=True):
                    for leaf in shared.value.search(vector, sizes, wanted):
                        for block in range(blocks[leaf]):
                            yield leaf, block, vec_id, vector
        yield from batched(probes(), leaf_schema)

    asked = usable_vectors(queries).mapInArrow(probe, "leaf long, block long, vec_id long, embedding array<double>")
    count = F.element_at(F.array(*(F.lit(int(b)) for b in blocks)), F.col("leaf").cast("int") + 1)
    held = placed.withColumn("block", F.pmod(F.xxhash64(F.col("ids")[0]), count).cast("long"))
    task = F.xxhash64("leaf", "block").alias("task")
    both = held.select(task, F.lit(False).alias("asks"), "ids", "embedding").union(asked.select(task, F.lit(True), F.array("vec_id"), "embedding"))

    def compare(batches):
        def found():
            for group in sorted_groups(batches, "task"):
                asks = group.column("asks").to_numpy()
                if not asks.any() or asks.all():
                    continue
                points, ids = matrix(group.column("embedding")), group.column("ids").to_pylist()
                held = [i for i, ask in zip(ids, asks, strict=True) if not ask]
                firsts, single = np.array([i[0] for i in held]), np.array([len(i) == 1 for i in held])
                for (query,), vector in zip((i for i, ask in zip(ids, asks, strict=True) if ask), points[asks], strict=True):
                    distance = np.sqrt(((points[~asks] - vector) ** 2).sum(axis=1))
                    distance[single & (firsts == query)] = np.inf
                    # All vectors as near as the k-th, so that ties are settled by id.
                    limit = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
                    near = np.flatnonzero((distance <= limit) & np.isfinite(distance))
                    for score, vec_id in heapq.nsmallest(k, ((distance[i], other) for i in near for other in held[i] if other != query)):
                        yield query, vec_id, score
        yield from batched(found(), pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    near = (both.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings for every hundredth of them."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
