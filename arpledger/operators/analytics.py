"""Monitoring reports over sightings, changes, history and landed frames.

All of them are aggregations with map-side partial results: a hot interface,
address or MAC is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpledger.functions.addresses import mac_is_private
from arpledger.functions.timeutil import utc_date, utc_hour
from arpledger.operators.tracking import KEY, NONE

# Width of the seq ranges that split one interface's frames for lateness.
LATENESS_SEQ_BUCKET = 100_000
# Sketch size (log2 of the register count) of the approximate distinct counts:
# about 0.8% relative standard error, and exact in the sketch's list mode.
HLL_LG_K = 14
# Share of an interface's sightings from which a MAC counts as a frequent talker.
TALKER_SHARE = 0.01


def flip_flops(changes: DataFrame) -> DataFrame:
    """Addresses whose MAC changed at least once, with how often it returned to an earlier MAC.

    Every distinct MAC of a key is new exactly once (the first sighting's MAC
    by the uncounted first sighting), so returns = changes - (macs - 1).
    """
    counted = F.col("old_hwaddr") != NONE
    g = changes.groupBy(*KEY).agg(
        F.sum(counted.cast("long")).alias("changes"),
        F.countDistinct("new_hwaddr").alias("macs"),
        F.min(F.when(counted, F.col("ts"))).alias("first_change"),
        F.max(F.when(counted, F.col("ts"))).alias("last_change"),
    ).where(F.col("changes") > 0)
    return g.select(*KEY, "changes", (F.col("changes") - (F.col("macs") - 1)).alias("returns"), "macs",
                    "first_change", "last_change")


def current_rows(history: DataFrame) -> DataFrame:
    """Current row per key: the greatest (first_seen, seq)."""
    best = history.groupBy(*KEY).agg(F.max(F.struct("first_seen", "seq", "hwaddr", "utime")).alias("_b"))
    return best.select(*KEY, *[F.col(f"_b.{c}").alias(c) for c in ("hwaddr", "first_seen", "seq", "utime")])


def multi_address_macs(history: DataFrame) -> DataFrame:
    """MACs that currently hold two or more addresses on an interface."""
    cur = current_rows(history.where("survives"))
    g = cur.groupBy("ifname", "hwaddr").agg(F.count(F.lit(1)).alias("addresses"),
                                            F.array_sort(F.collect_set("ipaddr")).alias("ipaddrs"))
    return g.where(F.col("addresses") >= 2)


def bindings_at(history: DataFrame, at) -> DataFrame:
    """The MAC each address held at ``at``: its latest run that began at or before it."""
    return current_rows(history.where(F.col("first_seen") <= F.lit(at)))


def new_addresses_daily(changes: DataFrame) -> DataFrame:
    firsts = changes.where(F.col("old_hwaddr") == NONE)
    return firsts.groupBy("ifname", utc_date(F.col("ts")).alias("day"), "iptype").agg(F.count(F.lit(1)).alias("addresses"))


def private_mac_share(obs: DataFrame) -> DataFrame:
    per_mac = obs.select("ifname", utc_date(F.col("ts")).alias("day"), "hwaddr").distinct()
    g = per_mac.groupBy("ifname", "day").agg(
        F.count(F.lit(1)).alias("macs"), F.sum(mac_is_private(F.col("hwaddr")).cast("long")).alias("private_macs"))
    return g.withColumn("share", F.col("private_macs") / F.col("macs"))


def mac_roaming(obs: DataFrame) -> DataFrame:
    per_if = obs.groupBy("hwaddr", "ifname").agg(F.min("ts").alias("_f"), F.max("ts").alias("_l"))
    g = per_if.groupBy("hwaddr").agg(
        F.count(F.lit(1)).alias("interfaces"), F.array_sort(F.collect_list("ifname")).alias("ifnames"),
        F.min("_f").alias("first_seen"), F.max("_l").alias("last_seen"))
    return g.where(F.col("interfaces") >= 2)


def late_frames(frames: DataFrame, seq_bucket: int = LATENESS_SEQ_BUCKET) -> DataFrame:
    """Per interface: distinct frames, late frames and the greatest lateness in microseconds.

    A frame is late when an earlier-numbered frame of its interface has a later
    ``ts``.  The running maximum of ``ts`` over ``seq`` is computed per
    (interface, seq range) and the maxima of earlier ranges are carried in
    from a small per-range summary, so one busy interface is spread over many
    tasks.  Repeated deliveries are adjacent in that order and dropped there.
    """
    df = frames.select("ifname", "seq", F.unix_micros("ts").alias("_t"), F.floor(F.col("seq") / seq_bucket).alias("_b"))
    w = Window.partitionBy("ifname", "_b").orderBy("seq")
    df = df.withColumn("_prev_seq", F.lag("seq").over(w)).withColumn(
        "_run_max", F.max("_t").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    df = df.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
    summary = df.groupBy("ifname", "_b").agg(F.max("_t").alias("_bmax"))
    wb = Window.partitionBy("ifname").orderBy("_b")
    summary = summary.withColumn("_carry", F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    j = df.join(summary, ["ifname", "_b"])
    lateness = F.greatest(F.col("_run_max"), F.col("_carry")) - F.col("_t")
    j = j.withColumn("_late", F.when(lateness > 0, lateness))
    return j.groupBy("ifname").agg(
        F.count(F.lit(1)).alias("frames"), F.count("_late").alias("late"),
        F.coalesce(F.max("_late"), F.lit(0)).cast("long").alias("max_lateness_us"))


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Landing quality per interface: rows, distinct seqs, repeats and conflicting copies."""
    row = F.struct("ts", "wire_len", F.sha2("frame", 256))  # instead of two copies of the frame
    per_seq = frames.groupBy("ifname", "seq").agg(
        F.count(F.lit(1)).alias("_n"), (F.min(row) != F.max(row)).alias("_conflict"))
    return per_seq.groupBy("ifname").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_seqs"),
        F.sum((F.col("_n") > 1).cast("long")).alias("repeated_seqs"),
        (F.sum("_n") - F.count(F.lit(1))).alias("extra_rows"),
        F.sum(F.col("_conflict").cast("long")).alias("conflicting"))


def interface_activity(decoded: DataFrame) -> DataFrame:
    """Per interface and UTC hour: frames, accepted sightings, refusals, distinct addresses and MACs.

    ``decoded`` is one decoded row per distinct frame (see ``decode.decode``).
    """
    df = decoded.select("ifname", utc_hour(F.col("ts")).alias("hour"), "iptype", "ipaddr", "hwaddr", "reason")
    acc = F.col("iptype").isNotNull()
    return df.groupBy("ifname", "hour").agg(
        F.count(F.lit(1)).alias("frames"), F.sum(acc.cast("long")).alias("accepted"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("rejected"),
        F.countDistinct(F.when(acc, F.struct("iptype", "ipaddr"))).alias("addresses"),
        F.countDistinct(F.when(acc, F.col("hwaddr"))).alias("macs"))


def spoofing_suspects(rejected: DataFrame) -> DataFrame:
    """Ethernet sources whose ARP or ND frames claimed another MAC."""
    df = rejected.where(F.col("reason").isin("arp_mac_mismatch", "nd_opt_mac_mismatch"))
    return df.groupBy("ifname", "eth_src").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum((F.col("reason") == "arp_mac_mismatch").cast("long")).alias("arp"),
        F.sum((F.col("reason") == "nd_opt_mac_mismatch").cast("long")).alias("nd"),
        F.countDistinct("claimed").alias("claimed"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def approx_daily_macs(obs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct MACs and addresses per interface and UTC day from mergeable HLL sketches."""
    df = obs.select("ifname", utc_date(F.col("ts")).alias("day"), "hwaddr",
                    F.concat_ws("/", F.col("iptype").cast("string"), "ipaddr").alias("_addr"))
    g = df.groupBy("ifname", "day").agg(F.hll_sketch_agg("hwaddr", lg_k).alias("_m"),
                                        F.hll_sketch_agg("_addr", lg_k).alias("_a"))
    return g.select("ifname", "day", F.hll_sketch_estimate("_m").cast("double").alias("macs"),
                    F.hll_sketch_estimate("_a").cast("double").alias("addresses"))


def frequent_talkers(obs: DataFrame, min_share: float = TALKER_SHARE) -> DataFrame:
    """MACs that send at least ``min_share`` of an interface's accepted sightings."""
    per_mac = obs.groupBy("ifname", "hwaddr").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_mac.groupBy("ifname").agg(F.sum("_n").alias("_t"))
    share = per_mac.join(totals, "ifname").select("ifname", "hwaddr", (F.col("_n") / F.col("_t")).alias("share"))
    return share.where(F.col("share") >= min_share)
