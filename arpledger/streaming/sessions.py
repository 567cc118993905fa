"""When each device was on each network, from the frame stream.

A device's sightings are one session while each comes less than ``GAP_SECONDS`` after the one before.
Time is cut into blocks of that length, so all sightings in one block are in one session, and a
block is summed up by its first and last sighting.  Such sums can be added in any order: every
batch writes its own, and the sessions are read from all of them together.  A late frame adds to its block
whenever it lands, and no state is held for devices, present or gone.  The only state is which
``seq`` numbers have been counted, as merged ranges (see ``repeats``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arpledger.config import MICROS_PER_SECOND

GAP_SECONDS = 28800
BLOCK_MICROS = GAP_SECONDS * MICROS_PER_SECOND
PRESENCE = "ifname string, hwaddr string, ipaddr string, block bigint, first bigint, last bigint, sightings bigint"
DEVICE = ["ifname", "hwaddr"]


def presence(sightings: DataFrame) -> DataFrame:
    """Sightings (ifname, hwaddr, ipaddr, us), each counted once, summed up by device, address and block of time."""
    return sightings.groupBy(*DEVICE, "ipaddr", F.floor(F.col("us") / BLOCK_MICROS).alias("block")).agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.count(F.lit(1)).alias("sightings"))


def write_presence(root: str):
    """A per-batch function that adds the batch's sums to the table; a replayed batch replaces its own."""
    def each(sightings: DataFrame, batch_id: int) -> None:
        presence(sightings).write.mode("overwrite").parquet(f"{root}/presence/batch={batch_id}")
    return each


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All sessions so far; readers can call this while the stream runs."""
    return sessions(spark.read.schema(PRESENCE).parquet(f"{root}/presence"))


def sessions(presence: DataFrame) -> DataFrame:
    """One row per session, from sums by block.  A device has at most three blocks a day to put in order."""
    blocks = presence.groupBy(*DEVICE, "block").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("sightings").alias("sightings"))
    in_order = Window.partitionBy(*DEVICE).orderBy("block")
    pause = F.col("first") - F.lag("last").over(in_order)
    begun = blocks.withColumn("begins", F.when(pause.isNull() | (pause >= BLOCK_MICROS), F.col("first")))
    placed = begun.withColumn("start", F.last("begins", ignorenulls=True).over(in_order)).select(*DEVICE, "block", "start", "last", "sightings")
    spans = placed.groupBy(*DEVICE, "start").agg(F.max("last").alias("end"), F.sum("sightings").alias("sightings"))
    addresses = presence.select(*DEVICE, "block", "ipaddr").distinct().join(placed, [*DEVICE, "block"]).groupBy(*DEVICE, "start").agg(
        F.array_sort(F.collect_set("ipaddr")).alias("ipaddrs"))
    return spans.join(addresses, [*DEVICE, "start"]).select(
        *DEVICE, F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "sightings", "ipaddrs")
