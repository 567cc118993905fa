"""Validating decoder for ARP and IPv6 Neighbor Discovery frames.

Every check is a built-in column expression over the frame's bytes, so a
frame is decoded in one code-generated projection with no Python and no
shuffle.  The first failing check of each layer gives the refusal reason:

Ethernet: eth_short, eth_bad_source, eth_type.
ARP:      arp_short, arp_hw_type, arp_proto_type, arp_hw_len, arp_proto_len,
          arp_opcode, arp_mac_mismatch, arp_zero_sender.
ND:       ip6_short, ip6_next_header, icmp6_short, icmp6_type, nd_short,
          nd_opt_short, nd_opt_lladdr_len, nd_opt_mac_mismatch,
          nd_unspecified_source.

An ND frame whose IPv6 payload length claims more bytes than were captured
is kept with a ``missing_bytes`` warning.  ARP binds the sender address to
the sender MAC; ND binds the IPv6 *source* address (not the target) to the
Ethernet source.  Frames may carry repeated deliveries; the narrow decoded
rows are deduplicated on ``(ifname, seq)`` rather than the wide frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpledger.config import DEFAULT_SNAPLEN
from arpledger.functions.addresses import with_ipv6_text
from arpledger.functions.binary import cut, has_bytes, hex_bytes, ipv4_text, is_zero, mac_text, uint

ETHERTYPE_ARP = 0x0806
ETHERTYPE_IPV6 = 0x86DD
# The next-header byte and message types, in hex.
ICMPV6 = "3a"
ND_SOLICIT = "87"
ND_ADVERT = "88"
# Neighbor Discovery options start at this byte of the frame.
ND_OPTIONS_START = 79


def cut_frames(frames: DataFrame, snaplen: int = DEFAULT_SNAPLEN) -> DataFrame:
    """Cut each frame to ``snaplen`` bytes and add its captured length; keeps repeated rows."""
    return frames.select(
        "ifname", "seq", "ts", "wire_len",
        F.substring("frame", 1, snaplen).alias("frame"),
    ).withColumn("caplen", F.length("frame"))


def read_frames(frames: DataFrame, snaplen: int = DEFAULT_SNAPLEN) -> DataFrame:
    """Landed frames, one row per ``(ifname, seq)``, each cut to ``snaplen`` bytes."""
    return without_repeats(cut_frames(frames, snaplen))


def without_repeats(frames: DataFrame) -> DataFrame:
    """One row per ``(ifname, seq)`` of cut frames; filter before this, since it shuffles them."""
    return frames.dropDuplicates(["ifname", "seq"]).select("ifname", "seq", "ts", "wire_len", "caplen", "frame")


def _ethernet(df: DataFrame) -> DataFrame:
    frame, n = F.col("frame"), F.col("caplen")
    ethertype = F.when(n >= 14, uint(frame, 13, 2).cast("int"))
    reason = (
        F.when(n < 14, F.lit("eth_short"))
        .when(has_bytes(frame, 7, "000000000000", "ffffffffffff"), F.lit("eth_bad_source"))
        .when(~ethertype.isin(ETHERTYPE_ARP, ETHERTYPE_IPV6), F.lit("eth_type"))
    )
    return df.select(
        "*",
        F.when(n >= 12, mac_text(frame, 7)).alias("eth_src"),
        ethertype.alias("ethertype"),
    ).withColumn("eth_reason", reason).withColumn(
        "route",
        F.when(F.col("eth_reason").isNull() & (F.col("ethertype") == ETHERTYPE_ARP), F.lit("arp"))
        .when(F.col("eth_reason").isNull() & (F.col("ethertype") == ETHERTYPE_IPV6), F.lit("nd")),
    )


def _arp(df: DataFrame) -> DataFrame:
    frame, n = F.col("frame"), F.col("caplen")
    reason = (
        F.when(n < 42, F.lit("arp_short"))
        .when(~has_bytes(frame, 15, "0001", "0006"), F.lit("arp_hw_type"))
        .when(~has_bytes(frame, 17, "0800"), F.lit("arp_proto_type"))
        .when(~has_bytes(frame, 19, "06"), F.lit("arp_hw_len"))
        .when(~has_bytes(frame, 20, "04"), F.lit("arp_proto_len"))
        .when(~has_bytes(frame, 21, "0001", "0002"), F.lit("arp_opcode"))
        .when(cut(frame, 23, 6) != cut(frame, 7, 6), F.lit("arp_mac_mismatch"))
        .when(is_zero(frame, 29, 4), F.lit("arp_zero_sender"))
    )
    is_arp = F.col("route") == "arp"
    return df.withColumn("arp_reason", F.when(is_arp, reason)).withColumn(
        "opcode", F.when(is_arp & (n >= 22), uint(frame, 21, 2).cast("int"))
    )


def _option_walk(frame: Column, n: Column) -> Column:
    """Walk the ND options; returns struct(options, reason, claimed).

    From byte 79, while two or more captured bytes remain: the option length is
    8 times its second byte; a zero length or one past the captured end is
    ``nd_opt_short``; a source or target link-layer option (type 1 or 2) must be
    8 bytes long (``nd_opt_lladdr_len``) and carry the Ethernet source MAC
    (``nd_opt_mac_mismatch``).  Each step advances at least 8 bytes, so the
    number of steps is bounded by the captured length.
    """
    src = hex_bytes(frame, 7, 6)
    null_s = F.lit(None).cast("string")
    init = F.struct(
        F.lit(ND_OPTIONS_START).alias("p"), F.lit(False).alias("done"), F.lit(0).alias("options"),
        null_s.alias("reason"), null_s.alias("claimed"),
    )

    def step(acc, _):
        p = acc["p"]
        left = n - p + 1
        length = uint(frame, p + 1).cast("int") * 8
        kind = uint(frame, p).cast("int")
        lladdr = kind.isin(1, 2)
        claimed = hex_bytes(frame, p + 2, 6)

        def stop(reason, claim=null_s):
            return F.struct(p.alias("p"), F.lit(True).alias("done"), acc["options"].alias("options"),
                            reason.alias("reason"), claim.alias("claimed"))

        return (
            F.when(acc["done"], acc)
            .when(left < 2, stop(null_s))
            .when((length == 0) | (length > left), stop(F.lit("nd_opt_short")))
            .when(lladdr & (length != 8), stop(F.lit("nd_opt_lladdr_len")))
            .when(lladdr & (claimed != src), stop(F.lit("nd_opt_mac_mismatch"), claimed))
            .otherwise(F.struct((p + length).alias("p"), F.lit(False).alias("done"),
                                (acc["options"] + 1).alias("options"), null_s.alias("reason"),
                                null_s.alias("claimed")))
        )

    # Most frames have one option, the sender's own address, and need no walk.
    plain = (n == ND_OPTIONS_START + 7) & has_bytes(frame, ND_OPTIONS_START, "0101", "0201") & (cut(frame, ND_OPTIONS_START + 2, 6) == cut(frame, 7, 6))
    one = F.struct(F.lit(ND_OPTIONS_START + 8).alias("p"), F.lit(True).alias("done"), F.lit(1).alias("options"),
                   null_s.alias("reason"), null_s.alias("claimed"))
    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.floor((n - 78) / 8).cast("int") + 2))
    return F.when(plain, one).otherwise(F.aggregate(steps, init, step))


def _nd(df: DataFrame) -> DataFrame:
    frame, n = F.col("frame"), F.col("caplen")
    is_nd = F.col("route") == "nd"
    reaches_options = is_nd & (n >= 78) & (has_bytes(frame, 21, ICMPV6)) & has_bytes(frame, 55, ND_SOLICIT, ND_ADVERT)
    df = df.withColumn("_walk", F.when(reaches_options, _option_walk(frame, n)))
    reason = (
        F.when(n < 54, F.lit("ip6_short"))
        .when(~has_bytes(frame, 21, ICMPV6), F.lit("ip6_next_header"))
        .when(n < 62, F.lit("icmp6_short"))
        .when(~has_bytes(frame, 55, ND_SOLICIT, ND_ADVERT), F.lit("icmp6_type"))
        .when(n < 78, F.lit("nd_short"))
        .when(F.col("_walk.reason").isNotNull(), F.col("_walk.reason"))
        .when(is_zero(frame, 23, 16), F.lit("nd_unspecified_source"))
    )
    missing = uint(frame, 19, 2) - (n - 54)
    reaches_type_test = is_nd & (n >= 62) & (has_bytes(frame, 21, ICMPV6))
    return (
        df.withColumn("nd_reason", F.when(is_nd, reason))
        .withColumn("missing_bytes", F.when(reaches_type_test & (missing > 0), missing.cast("int")))
        .withColumn("icmp6_type", F.when(is_nd & (n >= 55), uint(frame, 55).cast("int")))
        .withColumn("nd_options", F.col("_walk.options"))
        .withColumn("nd_claimed", F.col("_walk.claimed"))
    )


def decode(frames: DataFrame) -> DataFrame:
    """All decoder columns for frames that carry ``caplen`` (see ``cut_frames``).

    Adds eth_src, ethertype, eth_reason, route, arp_reason, opcode, nd_reason,
    missing_bytes, icmp6_type, nd_options, nd_claimed, reason (the first failing
    reason of any layer), iptype, ipaddr and hwaddr (for accepted frames) and
    keeps the frame for further field access.
    """
    df = _nd(_arp(_ethernet(frames)))
    frame = F.col("frame")
    reason = F.coalesce("eth_reason", "arp_reason", "nd_reason")
    accepted = F.col("reason").isNull() & F.col("route").isNotNull()
    df = df.withColumn("reason", reason)
    df = with_ipv6_text(df, F.when(accepted & (F.col("route") == "nd"), hex_bytes(frame, 23, 16)), "_v6src")
    return _barrier(df.select(
        *[c for c in df.columns if c != "_v6src"],
        F.when(accepted, F.when(F.col("route") == "arp", F.lit(4)).otherwise(F.lit(6))).alias("iptype"),
        F.when(accepted & (F.col("route") == "arp"), ipv4_text(frame, 29)).otherwise(F.col("_v6src")).alias("ipaddr"),
        F.when(accepted, F.col("eth_src")).alias("hwaddr"),
    ))


def _barrier(df: DataFrame) -> DataFrame:
    """End a decoding stage with a non-deterministic column, ``_task``.

    Spark moves a filter below deterministic projections by copying the
    projected expressions into it; for the decoder that would evaluate every
    check twice per frame (once in the filter, once in the projection) and do
    so before the scan is spread.  Filters written with :func:`keep` reference
    ``_task``, so the column stays and the filter stays above the decoding.
    """
    return df.withColumn("_task", F.spark_partition_id())


def keep(decoded: DataFrame, condition) -> DataFrame:
    """Rows of decoded frames where ``condition`` holds, tested on the decoder's outputs."""
    return decoded.where(condition & (F.col("_task") >= 0))


def accepted_only(decoded: DataFrame) -> DataFrame:
    """Decoded rows of accepted frames; filters on the decoder's outputs, not its inputs."""
    return keep(decoded, F.col("iptype").isNotNull())


def refused_or_warned(decoded: DataFrame) -> DataFrame:
    return keep(decoded, F.col("reason").isNotNull() | F.col("missing_bytes").isNotNull())


def decode_ethernet(frames: DataFrame) -> DataFrame:
    df = _ethernet(frames)
    return df.select("ifname", "seq", "ts", "eth_src", "ethertype", "route",
                     F.col("eth_reason").alias("reason")).dropDuplicates(["ifname", "seq"])


def decode_arp(frames: DataFrame) -> DataFrame:
    df = keep(_barrier(_arp(_ethernet(frames))), F.col("route") == "arp")
    frame = F.col("frame")
    ok = F.col("arp_reason").isNull()
    return df.select(
        "ifname", "seq", "ts", "opcode",
        F.when(ok, ipv4_text(frame, 29)).alias("ipaddr"),
        F.when(ok, F.col("eth_src")).alias("hwaddr"),
        F.col("arp_reason").alias("reason"),
    ).dropDuplicates(["ifname", "seq"])


def decode_nd(frames: DataFrame) -> DataFrame:
    df = keep(_barrier(_nd(_ethernet(frames))), F.col("route") == "nd")
    frame = F.col("frame")
    ok = F.col("nd_reason").isNull()
    df = with_ipv6_text(df, F.when(ok, hex_bytes(frame, 23, 16)), "_v6src")
    return df.select(
        "ifname", "seq", "ts", "icmp6_type",
        F.col("_v6src").alias("ipaddr"),
        F.when(ok, F.col("eth_src")).alias("hwaddr"),
        F.col("nd_reason").alias("reason"), "missing_bytes",
    ).dropDuplicates(["ifname", "seq"])


def check_nd_options(frames: DataFrame) -> DataFrame:
    """First bad ND option of each solicitation or advertisement that reaches the option walk."""
    df = keep(_barrier(_nd(_ethernet(frames))), F.col("_walk").isNotNull())
    return df.select("ifname", "seq", F.col("_walk.options").alias("options"),
                     F.col("_walk.reason").alias("reason")).dropDuplicates(["ifname", "seq"])


def observations(frames: DataFrame) -> DataFrame:
    """Accepted ARP and ND frames as address sightings, one per ``(ifname, seq)``."""
    return (
        accepted_only(decode(frames))
        .select("ifname", "seq", "ts", "iptype", "ipaddr", "hwaddr")
        .dropDuplicates(["ifname", "seq"])
    )


def observations_with_duplicates(frames: DataFrame) -> DataFrame:
    """Accepted sightings without the ``(ifname, seq)`` deduplication.

    Repeated deliveries are identical rows; the tracking jobs drop them while
    they sort each address's sightings, which saves a shuffle.
    """
    return accepted_only(decode(frames)).select("ifname", "seq", "ts", "iptype", "ipaddr", "hwaddr")


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Every refused frame with its first failing reason, plus truncation warnings."""
    return refused_or_warned(decode(frames)).select(
        "ifname", "seq", "ts", "eth_src", "reason", "missing_bytes"
    ).dropDuplicates(["ifname", "seq"])


def rejected_frames_stream(frames: DataFrame) -> DataFrame:
    """Refused and warned frames of a stream, without the cross-batch deduplication."""
    return refused_or_warned(decode(frames)).select(
        "ifname", "seq", "ts", "eth_src", "reason", "missing_bytes")


def rejected_with_claims(frames: DataFrame) -> DataFrame:
    """Refused frames with the MAC each spoofing refusal claimed (ARP sender or ND option)."""
    df = decode(frames)
    claimed = (
        F.when(F.col("reason") == "arp_mac_mismatch", hex_bytes(F.col("frame"), 23, 6))
        .when(F.col("reason") == "nd_opt_mac_mismatch", F.col("nd_claimed"))
    )
    return keep(df, F.col("reason").isNotNull()).select(
        "ifname", "seq", "ts", "eth_src", "reason", "missing_bytes", claimed.alias("claimed")
    ).dropDuplicates(["ifname", "seq"])


def addressed_frames(frames: DataFrame) -> DataFrame:
    """Address fields of each accepted discovery frame as canonical text, with its time.

    ``asks`` marks ARP requests and neighbor solicitations, which ask for ``target_ip``.
    """
    df = accepted_only(decode(frames))
    frame = F.col("frame")
    v6 = F.col("iptype") == 6
    df = with_ipv6_text(df, F.when(v6, hex_bytes(frame, 23, 16)), "_s6", dotted=True)
    df = with_ipv6_text(df, F.when(v6, hex_bytes(frame, 39, 16)), "_d6", dotted=True)
    df = with_ipv6_text(df, F.when(v6, hex_bytes(frame, 63, 16)), "_t6", dotted=True)
    asks = F.when(v6, has_bytes(frame, 55, ND_SOLICIT)).otherwise(has_bytes(frame, 21, "0001"))
    return df.select(
        "ifname", "seq", "ts", "iptype", asks.alias("asks"),
        F.col("eth_src").alias("src_mac"),
        mac_text(frame, 1).alias("dst_mac"),
        F.when(v6, F.col("_s6")).otherwise(ipv4_text(frame, 29)).alias("src_ip"),
        F.col("_d6").alias("dst_ip"),
        F.when(v6, F.col("_t6")).otherwise(ipv4_text(frame, 39)).alias("target_ip"),
    ).dropDuplicates(["ifname", "seq"])


def frame_addresses(frames: DataFrame) -> DataFrame:
    """Canonical text of every address field of each accepted discovery frame."""
    return addressed_frames(frames).drop("ts", "asks")
