"""Archive of raw frames, laid out by interface and UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.functions.timeutil import utc_date
from arpledger.schemas import FRAMES
from arpledger.sources.snapshots import path_exists

# Frames of one interface and day are written by up to this many tasks.
WRITERS_PER_DAY = 16


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Frames of the archive with their ``day``; filters on ``ifname`` and ``day`` choose the folders read."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FRAMES.fields)
    return spark.read.schema(f"{columns}, day date").parquet(path)


def archive_frames(frames: DataFrame, path: str) -> None:
    """Add a delivery of frames to the archive at ``path``; frames that it already has are left out.

    Late frames go to the day of their timestamp.  Deliveries may come in any
    order and again, also after a failed run.  Only the days that the delivery touches
    are compared with it, and there only ``(ifname, seq)`` is read.
    """
    spark = frames.sparkSession
    new = frames.select(*FRAMES.fieldNames(), utc_date(F.col("ts")).alias("day")).dropDuplicates(["ifname", "seq"])
    if path_exists(spark, path):
        new = new.join(read_archive(spark, path).select("ifname", "day", "seq"), ["ifname", "day", "seq"], "left_anti")
    (new.repartition("ifname", "day", F.pmod(F.xxhash64("seq"), F.lit(WRITERS_PER_DAY)))
     .write.mode("append").partitionBy("ifname", "day").parquet(path))


def archive_summary(archive: DataFrame) -> DataFrame:
    """Frames, stored bytes and time span of each interface and day."""
    return archive.groupBy("ifname", "day").agg(
        F.count(F.lit(1)).alias("frames"), F.sum(F.octet_length("frame").cast("long")).alias("bytes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
