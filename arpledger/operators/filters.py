"""Capture filters: the fixed discovery filter and per-interface scope rules.

The discovery filter keeps ARP frames with a nonzero sender address and
neighbor solicitations / advertisements with a specified IPv6 source; it is
a byte test on the frame, like the capture-layer filter it stands for.

Scope rules add a user filter per interface: include and exclude rules whose
target is a CIDR network, a single IP or a MAC, tested on the source end, the
destination end or either.  The rules of an interface are cut into sorted,
disjoint address ranges with one verdict each, and every frame finds its
ranges by binary search, so a long block list costs little more per frame
than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arpledger.functions.addresses import is_mac_text, with_network_bounds
from arpledger.functions.binary import has_bytes, hex_bytes, is_zero


def discovery_predicate(frame, caplen):
    """True for ARP with a nonzero sender and NS/NA with a specified IPv6 source."""
    n = caplen
    arp = has_bytes(frame, 13, "0806") & (n >= 32) & ~is_zero(frame, 29, 4)
    nd = (
        has_bytes(frame, 13, "86dd") & (n >= 55) & has_bytes(frame, 21, "3a") & has_bytes(frame, 55, "87", "88")
        & (n >= 38) & ~is_zero(frame, 23, 16)
    )
    return F.coalesce(arp | nd, F.lit(False))


def discovery_filter(frames: DataFrame) -> DataFrame:
    """Keep ARP with a nonzero sender, and NS/NA with a specified IPv6 source.

    A test on a byte the frame does not have fails.  Works on frames with a
    ``caplen`` column and returns them unchanged.
    """
    return frames.where(discovery_predicate(F.col("frame"), F.col("caplen")))


def parse_scope_rules(rules: DataFrame) -> DataFrame:
    """Normalise rules: lower-case action/direction, and a MAC or an IP range as hex bounds."""
    target = F.trim(F.col("target"))
    mac = F.when(is_mac_text(target), F.lower(F.regexp_replace(target, ":", "")))
    df = rules.select(
        "ifname", "rule_id", "target",
        F.lower(F.trim("action")).alias("action"),
        F.lower(F.trim("direction")).alias("direction"),
        mac.alias("mac"),
    )
    parsed = with_network_bounds(df, F.when(F.col("mac").isNull(), F.col("target")), "lo", "hi").drop("target")
    # The rule table is tiny; writing it once keeps the joins and filters
    # that use it from being pushed into the parsing steps.
    return parsed.checkpoint()


# Bits of a range's verdict.
INCLUDED, EXCLUDED = 1, 2
# Position of the last range that begins at or before ``key``, from 1; 0 if there is none.  The
# steps are powers of two, greatest first.
FIND = "aggregate(_steps, 0, (at, step) -> if(get(_ranges.start, at + step - 1) <= {key}, at + step, at))"


def scope_ranges(parsed: DataFrame) -> DataFrame:
    """Verdict ranges of each interface: ``(ifname, _ranges, _steps, _includes)``.

    A range is named by its first address: the end it is tested on (``s`` or ``d``), the kind of
    address (``m``, ``4`` or ``6``) and its hex digits.  It reaches up to the next one.
    """
    ends = F.when(F.col("direction") == "src", F.array(F.lit("s"))).when(F.col("direction") == "dst", F.array(F.lit("d"))).otherwise(
        F.array(F.lit("s"), F.lit("d")))
    kind = F.when(F.col("mac").isNotNull(), "m").when(F.length("lo") == 8, "4").otherwise("6")
    first, last = (F.concat("end", "kind", F.coalesce("mac", c)) for c in ("lo", "hi"))
    # "~" sorts after every digit, so this edge lies behind the last address and all before it.
    edges = F.array(F.struct(first.alias("start"), F.lit(1).alias("step")), F.struct(F.concat(last, F.lit("~")).alias("start"), F.lit(-1).alias("step")))
    steps = (parsed.where(F.coalesce("mac", "lo").isNotNull() & F.col("action").isin("include", "exclude"))
             .withColumn("kind", kind).withColumn("end", F.explode(ends)).select("ifname", "action", F.explode(edges).alias("edge"))
             .groupBy("ifname", "edge.start").agg(*(F.sum(F.when(F.col("action") == a, F.col("edge.step")).otherwise(0)).alias(a) for a in ("include", "exclude"))))
    so_far = Window.partitionBy("ifname").orderBy("start")
    verdict = (F.when(F.sum("include").over(so_far) > 0, INCLUDED).otherwise(0)
               + F.when(F.sum("exclude").over(so_far) > 0, EXCLUDED).otherwise(0))
    ranges = (steps.select("ifname", "start", verdict.alias("verdict"))
              .groupBy("ifname").agg(F.sort_array(F.collect_list(F.struct("start", "verdict"))).alias("_ranges"))
              .withColumn("_steps", F.expr("transform(sequence(cast(log2(size(_ranges)) AS int), 0), i -> shiftleft(1, i))")))
    return parsed.groupBy("ifname").agg(F.max(F.col("action") == "include").alias("_includes")).join(ranges, "ifname", "left")


def scope_filter(frames: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply each interface's include/exclude rules to discovery frames.

    A frame is kept when its interface has no include rule or it matches one,
    and it matches no exclude rule.  An IP target never matches a frame of the
    other family; a rule that targets nothing parseable matches nothing.
    """
    frame = F.col("frame")
    is_arp = has_bytes(frame, 13, "0806")

    def ip_key(end: str, arp_at: int, nd_at: int) -> Column:
        ip = F.when(is_arp, hex_bytes(frame, arp_at, 4)).otherwise(hex_bytes(frame, nd_at, 16))
        return F.when(F.length(ip) == 8, F.concat(F.lit(f"{end}4"), ip)).when(F.length(ip) == 32, F.concat(F.lit(f"{end}6"), ip))

    keys = {"_sip": ip_key("s", 29, 23), "_dip": ip_key("d", 39, 39),
            "_smac": F.concat(F.lit("sm"), hex_bytes(frame, 7, 6)), "_dmac": F.concat(F.lit("dm"), hex_bytes(frame, 1, 6))}
    df = frames.select("*", *(c.alias(name) for name, c in keys.items())).join(scope_ranges(parse_scope_rules(rules)), "ifname", "left")
    verdict = F.lit(0)
    for name in keys:
        verdict = verdict.bitwiseOR(F.coalesce(F.expr(f"get(_ranges.verdict, {FIND.format(key=name)} - 1)"), F.lit(0)))
    keep = (~F.coalesce("_includes", F.lit(False)) | (verdict.bitwiseAND(INCLUDED) != 0)) & (verdict.bitwiseAND(EXCLUDED) == 0)
    return df.where(keep).select(frames.columns)
