"""Frame-level jobs: reading, filtering, decoding and capture-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpledger.config import DEFAULT_SNAPLEN
from arpledger.operators import decode as dec
from arpledger.operators import filters
from arpledger.sources.tables import read_table


def landed_frames(spark: SparkSession, data_dir: str, snaplen: int = DEFAULT_SNAPLEN) -> DataFrame:
    """Frames cut to the snapshot length, with repeated deliveries still present."""
    return dec.cut_frames(read_table(spark, data_dir, "frames"), snaplen)


def read_frames(spark: SparkSession, data_dir: str, snaplen: int = DEFAULT_SNAPLEN) -> DataFrame:
    return dec.read_frames(read_table(spark, data_dir, "frames"), snaplen)


def discovery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.without_repeats(filters.discovery_filter(landed_frames(spark, data_dir)))


def scoped_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames that pass the discovery filter and the interface scope rules (copies kept)."""
    return filters.scope_filter(filters.discovery_filter(landed_frames(spark, data_dir)),
                                read_table(spark, data_dir, "scope_rules"))


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.without_repeats(scoped_frames(spark, data_dir))


def decode_ethernet(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.decode_ethernet(landed_frames(spark, data_dir))


def decode_arp(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.decode_arp(landed_frames(spark, data_dir))


def decode_nd(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.decode_nd(landed_frames(spark, data_dir))


def check_nd_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.check_nd_options(landed_frames(spark, data_dir))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.observations(landed_frames(spark, data_dir))


def rejected_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.rejected_frames(landed_frames(spark, data_dir))


def frame_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.frame_addresses(landed_frames(spark, data_dir))
