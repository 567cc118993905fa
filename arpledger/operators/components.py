"""Connected components of an undirected graph, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpledger.config import checkpointed


def _lowest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """The smallest neighbour of each ``node``, counting the node itself."""
    return edges.groupBy(F.col(node).alias("n")).agg(F.min(other).alias("m")).select(
        "n", F.least("n", "m").alias("m"))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that an edge names with the smallest node it can reach.

    Returns ``(node, component)``, one row per node.  Null ends and loops are
    ignored apart from naming no node; repeated edges are harmless.  Each round
    links the larger neighbours of every node to its smallest neighbour, then
    does the same for the smaller ones, which roughly squares the distance
    covered; rounds run until no edge changes.  A node with very many edges is
    reduced by partial aggregation and a join that adaptive execution can
    split, never gathered into one row.
    """
    x, y = F.col(a), F.col(b)
    links = checkpointed(edges.filter(x != y).select(F.greatest(x, y).alias("hi"), F.least(x, y).alias("lo")).distinct())
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        large = (both.filter("v > u").join(_lowest(both, "u", "v"), F.col("u") == F.col("n"))
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        large = checkpointed(large)
        lowest = _lowest(large, "hi", "lo")
        small = (large.join(lowest, F.col("hi") == F.col("n")).filter("lo != m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        links = checkpointed(small.union(lowest.select("n", "m")).distinct())
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(links.select("lo", "lo").distinct()))
