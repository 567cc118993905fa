"""A directory of all addresses and MACs: where each was seen, with which partners, and who holds it now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.operators.history import KEY
from arpledger.sources import snapshots

ENTRIES = ("kind string, address string, ifname string, iptype int, partner string, bindings bigint, first_seen timestamp, "
           "last_update bigint, current boolean")
# The directory is dealt over so many folders by a hash of the address, and one lookup opens one of them.
SHARES = 64


def address_directory(history: DataFrame) -> DataFrame:
    """One row per address, interface and partner, each pair listed under its IP address and under its MAC.

    ``history`` has merged history rows (see ``history.merge_history``).  Of an address's MACs the one whose run began
    last is current; runs opened by new sightings come after all stored ones.
    """
    began = F.struct(~F.col("stored"), "first_seen", F.coalesce("seq", F.lit(-1)), "hwaddr")
    pairs = checkpointed(history.groupBy(*KEY, "hwaddr").agg(
        F.count(F.lit(1)).alias("bindings"), F.min("first_seen").alias("first_seen"), F.max("utime").alias("last_update"), F.max(began).alias("began")))
    newest = pairs.groupBy(*KEY).agg(F.max("began").alias("newest"))
    sides = F.array(F.struct(F.lit("ip").alias("kind"), F.col("ipaddr").alias("address"), F.col("hwaddr").alias("partner")),
                    F.struct(F.lit("mac").alias("kind"), F.col("hwaddr").alias("address"), F.col("ipaddr").alias("partner")))
    listed = pairs.join(newest, KEY).withColumn("current", F.col("began") == F.col("newest")).withColumn("side", F.explode(sides))
    return listed.select("side.kind", "side.address", "ifname", "iptype", "side.partner", "bindings", "first_seen", "last_update", "current")


def _share(address: Column) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(SHARES)).cast("int")


def publish_directory(directory: DataFrame, root: str) -> None:
    """Write the directory as a new version below ``root``; readers keep the old one until it is whole.

    Rows are sorted by address, so the statistics in the files lead a lookup to the few row groups that can hold it.
    A share that is much larger than others is written by several tasks.
    """
    placed = directory.withColumn("share", _share(F.col("address"))).hint("rebalance", "share").sortWithinPartitions("share", "address")
    snapshots.publish(placed, root, ["share"])


def read_directory(spark: SparkSession, root: str, address: str | None = None) -> DataFrame:
    """The newest complete directory, or its entries for one address or MAC in canonical text."""
    entries = spark.read.schema(f"{ENTRIES}, share int").parquet(snapshots.latest_version(spark, root))
    if address is not None:
        entries = entries.where((F.col("share") == _share(F.lit(address))) & (F.col("address") == address))
    return entries.drop("share")
