"""Monitoring jobs over the landed frames and the history built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.operators import analytics as ana
from arpledger.operators import decode as dec
from arpledger.operators import registry as reg
from arpledger.plans import tracking as ptrk
from arpledger.plans.frames import landed_frames
from arpledger.plans.registry import build_registry
from arpledger.sources.tables import read_table

# Default moment of bindings_at, UTC.
BINDINGS_AT = dt.datetime(2026, 3, 20, 12, 0, 0, tzinfo=dt.timezone.utc)


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.observations(landed_frames(spark, data_dir))


def _obs_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For answers that repeated deliveries cannot change: spares the shuffle that removes them."""
    return dec.observations_with_duplicates(landed_frames(spark, data_dir))


def flip_flops(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.flip_flops(ptrk.detect_changes(spark, data_dir))


def new_addresses_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.new_addresses_daily(ptrk.detect_changes(spark, data_dir))


def multi_address_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.multi_address_macs(ptrk.build_history(spark, data_dir))


def current_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = ana.current_rows(ptrk.build_history(spark, data_dir).where("survives"))
    named = reg.with_vendor(cur, build_registry(spark, data_dir), "hwaddr", "org")
    return named.select("ifname", "iptype", "ipaddr", "hwaddr", "org", "first_seen", "seq", "utime")


def bindings_at(spark: SparkSession, data_dir: str, at: dt.datetime = BINDINGS_AT) -> DataFrame:
    return ana.bindings_at(ptrk.build_history(spark, data_dir), at)


def private_mac_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.private_mac_share(_obs_with_copies(spark, data_dir))


def mac_roaming(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.mac_roaming(_obs_with_copies(spark, data_dir))


def approx_daily_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.approx_daily_macs(_obs_with_copies(spark, data_dir))


def frequent_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.frequent_talkers(_obs(spark, data_dir))


def late_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.late_frames(read_table(spark, data_dir, "frames"))


def duplicate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.duplicate_frames(read_table(spark, data_dir, "frames"))


def interface_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = dec.decode(landed_frames(spark, data_dir)).select(
        "ifname", "seq", "ts", "iptype", "ipaddr", "hwaddr", "reason").dropDuplicates(["ifname", "seq"])
    return ana.interface_activity(decoded)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from arpledger.functions.timeutil import utc_date
    rej = dec.rejected_frames(landed_frames(spark, data_dir))
    return rej.groupBy("ifname", utc_date(F.col("ts")).alias("day"),
                       F.coalesce(F.col("reason"), F.lit("warning")).alias("reason")).agg(
        F.count(F.lit(1)).alias("frames"), F.coalesce(F.sum("missing_bytes"), F.lit(0)).cast("long").alias("missing_bytes"))


def spoofing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ana.spoofing_suspects(dec.rejected_with_claims(landed_frames(spark, data_dir)))


# Reference SQL (DuckDB, tables as views) stating what these jobs return.
DUPLICATE_FRAMES_SQL = """
WITH s AS (
  SELECT ifname, seq, count(*) AS n,
         count(DISTINCT CAST(ts AS VARCHAR) || '|' || CAST(wire_len AS VARCHAR) || '|' || hex(frame)) AS k
  FROM frames GROUP BY ifname, seq)
SELECT ifname, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_seqs,
       count(*) FILTER (WHERE n > 1) AS repeated_seqs, CAST(sum(n) - count(*) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE k > 1) AS conflicting
FROM s GROUP BY ifname
"""

LATE_FRAMES_SQL = """
WITH f AS (SELECT DISTINCT ifname, seq, ts FROM frames),
w AS (
  SELECT ifname, seq, ts,
         max(ts) OVER (PARTITION BY ifname ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM f)
SELECT ifname, count(*) AS frames, count(*) FILTER (WHERE prev_max > ts) AS late,
       CAST(coalesce(max(CASE WHEN prev_max > ts THEN epoch_us(prev_max) - epoch_us(ts) END), 0) AS BIGINT) AS max_lateness_us
FROM w GROUP BY ifname
"""
