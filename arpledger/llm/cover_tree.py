"""Near-duplicate embeddings by traversing pairs of cover trees."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.llm.text import read, sorted_groups
from arpledger.llm.vectors import matrix, usable_vectors
from arpledger.operators.components import connected_components

BLOCK_ROWS = 8192
LEAF_ROWS, CHILDREN = 256, 64
SLACK = 1e-9  # bounds leave room for rounding; the cosine itself decides


class Node:
    """Rows around a centre; every row lies within ``radius`` of it."""

    __slots__ = ("rows", "centre", "radius", "children")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray, level: float):
        self.rows, self.centre, self.children = rows, centre, []
        self.radius = float(np.sqrt(((points[rows] - centre) ** 2).sum(axis=1)).max())
        if len(rows) <= LEAF_ROWS or self.radius < SLACK:
            return
        # Children cover the rows at half the radius; rows that CHILDREN of them leave over form one more leaf.
        level, left = min(level, self.radius) / 2, rows
        while len(left) and len(self.children) < CHILDREN:
            own = points[left[0]]
            inside = ((points[left] - own) ** 2).sum(axis=1) <= level * level
            self.children.append(Node(points, left[inside], own, level))
            left = left[~inside]
        for start in range(0, len(left), LEAF_ROWS * 8):
            self.children.append(Node.leaf(points, left[start:start + LEAF_ROWS * 8], centre))

    @classmethod
    def leaf(cls, points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Node:
        node = cls.__new__(cls)
        node.rows, node.centre, node.children = rows, centre, []
        node.radius = float(np.sqrt(((points[rows] - centre) ** 2).sum(axis=1)).max())
        return node


def close_pairs(points: np.ndarray, a: Node, b: Node, cosine: float):
    """Pairs of row sets of two trees with a mask of the pairs at ``cosine`` or more (None: all).

    ``points`` have length one, so a cosine is a distance.  Node pairs farther apart
    than their radii and that distance are pruned; pairs of nodes so tight
    that all their rows must be near are not compared row by row.
    """
    reach, stack = math.sqrt(2 - 2 * cosine), [(a, b)]
    while stack:
        x, y = stack.pop()
        apart = float(np.linalg.norm(x.centre - y.centre))
        if apart > x.radius + y.radius + reach + SLACK:
            continue
        if apart + x.radius + y.radius < reach - SLACK:
            yield x.rows, y.rows, None
        elif x.children and (x.radius >= y.radius or not y.children):
            stack += [(child, y) for child in x.children]
        elif y.children:
            stack += [(x, child) for child in y.children]
        else:
            near = points[x.rows] @ points[y.rows].T >= cosine
            if near.any():
                yield x.rows, y.rows, near


def links(points: np.ndarray, first: np.ndarray, second: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Of each row: how many rows of the other side are near, and a label shared by all it is linked with."""
    counts, label = np.zeros(len(points), np.int64), np.arange(len(points))
    if not len(first) or not len(second):
        return counts, label
    same = first is second
    tree = Node(points, first, points[first[0]], 2.0)
    other = tree if same else Node(points, second, points[second[0]], 2.0)

    def join(rows: np.ndarray) -> None:
        found = np.unique(label[rows])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]

    for x, y, near in close_pairs(points, tree, other, cosine):
        counts[x] += len(y) if near is None else near.sum(axis=1)
        if not same:
            counts[y] += len(x) if near is None else near.sum(axis=0)
        if near is None:
            join(np.concatenate([x, y]))
        else:
            for i in np.flatnonzero(near.any(axis=1)):
                join(np.append(y[near[i]], x[i]))
    if same:
        counts[first] -= 1  # itself
    return counts, label


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Group vectors linked by a cosine of at least ``cosine``, exactly.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (others linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (its own).  Vectors that are null,
    zero or not finite link with nothing, nor do rows without ``vec_id``.

    Rows are dealt into blocks of about ``BLOCK_ROWS``; a task builds a cover tree for
    each of two blocks and traverses both.  Only counts and one link per row leave
    it, however many pairs are near.
    """
    base = checkpointed(usable_vectors(vectors))
    blocks = max(1, -(-base.count() // BLOCK_ROWS))
    pairs = (base.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long"))
             .withColumn("other", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
             .withColumn("task", F.least("block", "other") * blocks + F.greatest("block", "other")))

    def traverse(batches):
        for group in sorted_groups(batches, "task"):
            ids, block, points = group.column("vec_id").to_numpy(), group.column("block").to_numpy(), matrix(group.column("embedding"))
            points = points / np.abs(points).max(axis=1, keepdims=True)
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            task = group.column("task")[0].as_py()
            first = np.flatnonzero(block == task // blocks)
            second = first if task // blocks == task % blocks else np.flatnonzero(block == task % blocks)
            counts, label = links(points, first, second, cosine)
            linked = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(counts[linked])], ["a", "b", "n"])

    found = checkpointed(pairs.select("task", "block", "vec_id", "embedding").repartition("task").sortWithinPartitions("task")
                         .mapInArrow(traverse, "a long, b long, n long"))
    counted = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    known = counted.join(connected_components(found), F.col("id") == F.col("node"), "left")
    result = vectors.select(F.col("vec_id").cast("long")).join(known, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near copies counted and grouped."""
    return linked_vectors(read(spark, data_dir, "embeddings"))
