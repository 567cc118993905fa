"""Tracking jobs over the landed frames: changes, heartbeats, sweeps and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.operators import decode as dec
from arpledger.operators import filters
from arpledger.operators import tracking as trk
from arpledger.plans.frames import landed_frames
from arpledger.sources.tables import read_table


def sightings(spark: SparkSession, data_dir: str, frames: DataFrame | None = None) -> DataFrame:
    """Accepted sightings of the landed frames, repeated deliveries not yet removed.

    The narrow sighting rows are checkpointed to the shared checkpoint folder:
    the tracking jobs read them several times, and decoding the frames again
    for every read would cost more than writing them once.
    """
    frames = frames if frames is not None else landed_frames(spark, data_dir)
    return dec.observations_with_duplicates(frames).checkpoint()


def decode_once(frames: DataFrame) -> DataFrame:
    """Decode frames into narrow rows, for jobs that write them before reading them several times.

    Carries what the tracking jobs need from each frame: the sighting (if
    accepted), the refusal reason, and whether the frame can run a retention
    sweep (it passes the discovery filter and the Ethernet checks).
    """
    df = frames.withColumn("_disc", filters.discovery_predicate(F.col("frame"), F.col("caplen")))
    d = dec.decode(df)
    return d.select("ifname", "seq", "ts", "iptype", "ipaddr", "hwaddr", "reason", "eth_src", "missing_bytes",
                    (F.col("_disc") & F.col("eth_reason").isNull()).alias("sweeps"), "_task")


def decoded_frames(frames: DataFrame) -> DataFrame:
    """Frames decoded once and written to the shared checkpoint folder."""
    return decode_once(frames).checkpoint()


def sightings_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("iptype").isNotNull()).select("ifname", "seq", "ts", "iptype", "ipaddr", "hwaddr")


def triggers_of(decoded: DataFrame) -> DataFrame:
    return decoded.where("sweeps").select("ifname", "seq", "ts")


def sweep_triggers(frames: DataFrame) -> DataFrame:
    """Frames that can run a retention sweep: past the discovery filter and the Ethernet checks."""
    df = dec.decode(filters.discovery_filter(frames))
    return dec.keep(df, F.col("eth_reason").isNull()).select("ifname", "seq", "ts")


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trk.detect_changes(sightings(spark, data_dir))


def heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trk.heartbeats(sightings(spark, data_dir))


def sweep_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return trk.sweep_schedule(sweep_triggers(landed_frames(spark, data_dir)))


def build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decoded_frames(landed_frames(spark, data_dir))
    return trk.build_history(sightings_of(decoded), triggers_of(decoded), read_table(spark, data_dir, "monitors"))


def build_history_eager(spark: SparkSession, data_dir: str) -> DataFrame:
    return trk.build_history_eager(sightings(spark, data_dir), read_table(spark, data_dir, "monitors"))
