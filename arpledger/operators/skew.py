"""Joins whose heavy keys are dealt over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that one task joins, and how many of the heaviest keys are dealt: any other key
# holds less than a thousandth of all rows.
ROWS_PER_SHARE, HEAVY_KEYS = 1_000_000, 1000


def heavy_keys(rows: DataFrame, keys: list[str], rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """The heaviest keys with more than ``rows_per_share`` rows, and over how many shares to deal each."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_share)
    return counts.orderBy(F.desc("_n")).limit(HEAVY_KEYS).select(*keys, F.ceil(F.col("_n") / rows_per_share).cast("int").alias("_shares"))


def join_dealt(requests: DataFrame, rows: DataFrame, keys: list[str], rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Inner join of ``requests`` with many more ``rows`` on ``keys``.

    The rows of a heavy key are dealt over shares by a hash, and the requests for it are
    repeated once per share, so one key never fills one task.  Null keys match nothing.
    """
    heavy = F.broadcast(heavy_keys(rows, keys, rows_per_share))  # HEAVY_KEYS rows at most
    shares = F.coalesce("_shares", F.lit(1))
    asked = requests.join(heavy, keys, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("_shares")
    dealt = rows.join(heavy, keys, "left").withColumn("_share", F.pmod(F.xxhash64(*rows.columns), shares).cast("int")).drop("_shares")
    return asked.join(dealt, [*keys, "_share"]).drop("_share")
