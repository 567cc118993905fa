"""Stored binding history: current rows, retention, validation, selection and merge.

Stored history (``ipmap``) has one row per run of one MAC on one address:
``sec``/``usec`` of the sighting that opened the run and ``utime``, the epoch
second of its last heartbeat.  It has no key; identical rows can repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpledger.config import MICROS_PER_SECOND, SECONDS_PER_DAY
from arpledger.functions.addresses import (CANONICAL_MAC_PATTERN, IPV4_PATTERN, MAC_PATTERN, MAX_ADDRESS_CHARS,
                                           ip_is_link_local, with_parsed_ip)
from arpledger.functions.timeutil import epoch_seconds, timestamp_from_parts
from arpledger.operators import tracking as trk
from arpledger.operators.components import connected_components
from arpledger.operators.skew import ROWS_PER_SHARE, join_dealt
from arpledger.sources.buckets import BucketTable

KEY = ["ifname", "iptype", "ipaddr"]


def strip_blanks(c: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line ends)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_history(ipmap: DataFrame, ifname: str | None = None) -> DataFrame:
    """History rows with the run start as one lossless timestamp; optionally one interface."""
    if ifname is not None:
        ipmap = ipmap.where(F.col("ifname") == ifname)
    return ipmap.select(*KEY, "hwaddr", timestamp_from_parts(F.col("sec"), F.col("usec")).alias("first_seen"), "utime")


def current_bindings(ipmap: DataFrame) -> DataFrame:
    """Newest row per address by run start (sec, usec); ties go to the greater MAC, then utime.

    A plain aggregation with map-side partial results, so a hot address never
    concentrates its rows in one task.
    """
    best = ipmap.groupBy(*KEY).agg(F.max(F.struct("sec", "usec", "hwaddr", "utime")).alias("_b"))
    return best.select(*KEY, F.col("_b.hwaddr").alias("hwaddr"),
                       timestamp_from_parts(F.col("_b.sec"), F.col("_b.usec")).alias("first_seen"),
                       F.col("_b.utime").alias("utime"), F.col("_b.sec").alias("sec"), F.col("_b.usec").alias("usec"))


def expire_history(ipmap: DataFrame, monitors: DataFrame | None, as_of: int) -> DataFrame:
    """Keep rows refreshed within their interface's retention: ``utime > as_of - days*86400``."""
    df = trk.with_days(ipmap, monitors)
    return df.where(F.col("utime") > F.lit(as_of) - F.col("days") * SECONDS_PER_DAY).drop("days")


def validate_history(ipmap: DataFrame) -> DataFrame:
    """Distinct stored rows that break an invariant, with their copy count and the first reason."""
    rows = ipmap.groupBy(*ipmap.columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = with_parsed_ip(rows, F.when(F.col("iptype") == 6, F.col("ipaddr")), "_v6h", "_v6").drop("_v6h").checkpoint()
    good_ip = (
        F.when(F.col("iptype") == 4, F.coalesce(F.col("ipaddr").rlike(IPV4_PATTERN), F.lit(False)))
        .otherwise(F.coalesce((F.length(F.col("_v6")) > 0) & F.col("ipaddr").contains(":")
                              & (F.col("_v6") == F.col("ipaddr")), F.lit(False)))
    )
    reason = (
        F.when(~F.col("iptype").isin(4, 6), F.lit("bad_iptype"))
        .when(~good_ip, F.lit("bad_ipaddr"))
        .when(~((F.length("hwaddr") == 17) & F.col("hwaddr").rlike(CANONICAL_MAC_PATTERN)), F.lit("bad_hwaddr"))
        .when((F.col("usec") < 0) | (F.col("usec") > 999999), F.lit("bad_usec"))
        .when(F.col("utime") < F.col("sec"), F.lit("utime_before_start"))
        .when(F.col("copies") > 1, F.lit("repeated"))
    )
    return rows.withColumn("reason", reason).drop("_v6")


def classify_addresses(lookups: DataFrame) -> DataFrame:
    """Label each typed address as mac, ipv4, ipv6 or invalid, with canonical text and bytes."""
    a = strip_blanks(F.col("addr"))
    df = lookups.select("lookup_id", a.alias("_a"))
    is_mac = (F.length("_a") == 17) & F.col("_a").rlike(MAC_PATTERN)
    df = with_parsed_ip(df, F.when(~is_mac & (F.length("_a") > 0), F.col("_a")), "_iph", "_ipc")
    kind = (
        F.when(F.col("_a").isNull(), F.lit(None).cast("string"))
        .when(is_mac, F.lit("mac"))
        .when(F.length("_iph") == 8, F.lit("ipv4"))
        .when(F.length("_iph") == 32, F.lit("ipv6"))
        .otherwise(F.lit("invalid"))
    )
    canon = (
        F.when(is_mac, F.lower("_a"))
        .when(F.col("_iph").isNotNull(), F.col("_ipc"))
    )
    raw = F.when(is_mac, F.unhex(F.regexp_replace("_a", ":", ""))).when(F.col("_iph").isNotNull(), F.unhex("_iph"))
    df = df.select("lookup_id", kind.alias("kind"), canon.alias("canonical"), raw.alias("bytes"))
    df = df.withColumn("link_local", F.when(F.col("kind").isin("ipv4", "ipv6"), ip_is_link_local(F.col("canonical"))))
    # Written once, so later filters and joins are not pushed into the parsing steps.
    return df.checkpoint()


def lookup_current(lookups: DataFrame, ipmap: DataFrame) -> DataFrame:
    """For each IP lookup: whether its interface knows the address, its MAC and seconds since update."""
    cls = classify_addresses(lookups).where(F.col("kind").isin("ipv4", "ipv6"))
    lk = lookups.select("lookup_id", "ifname", "asked_at").join(cls.select("lookup_id", "canonical"), "lookup_id")
    cur = current_bindings(ipmap).select("ifname", F.col("ipaddr").alias("canonical"), "hwaddr", "utime")
    j = lk.join(cur, ["ifname", "canonical"], "left")
    return j.select(
        "lookup_id", "ifname", F.col("canonical").alias("ipaddr"), F.col("hwaddr").isNotNull().alias("found"), "hwaddr",
        (epoch_seconds(F.col("asked_at")) - F.col("utime")).alias("age_sec"))


def lookup_requests(lookups: DataFrame) -> DataFrame:
    """Classify each lookup for selection: by MAC, by IP, by family, or nothing / error."""
    a = strip_blanks(F.col("addr"))
    is_mac = (F.length(a) == 17) & a.rlike(MAC_PATTERN)
    df = with_parsed_ip(lookups.withColumn("_a", a),
                        F.when(F.col("_a").isNotNull() & ~is_mac & (F.length("_a") <= MAX_ADDRESS_CHARS), F.col("_a")),
                        "_iph", "_ipc")
    mode = (
        F.when(F.col("_a").isNull(), F.lit("family"))
        .when(F.length("_a") > MAX_ADDRESS_CHARS, F.lit("error"))
        .when(is_mac, F.lit("mac"))
        .when(F.col("_iph").isNotNull(), F.lit("ip"))
        .otherwise(F.lit("none"))
    )
    df = df.withColumn("mode", mode).withColumn(
        "want", F.when(F.col("mode") == "mac", F.lower("_a")).when(F.col("mode") == "ip", F.col("_ipc")))
    # Written once, so the per-kind filters and joins are not pushed into the parsing steps.
    return df.checkpoint()


def select_history(lookups: DataFrame, ipmap: DataFrame, rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """History rows each lookup selects: by MAC (and family), by IP (family ignored), or by family.

    Each kind is its own equi-join, so a MAC or IP lookup touches only the matching rows instead
    of every row of its interface.  A busy interface, MAC or address is read by several tasks.
    """
    req = lookup_requests(lookups).select("lookup_id", "ifname", "family", "mode", "want", "asked_at", "show_all")
    in_family = F.col("family").isNull() | (F.col("family") == F.col("iptype"))

    def matching(mode: str, *keys: str) -> DataFrame:
        asked = req.where(F.col("mode") == mode).drop("mode")
        asked = asked.withColumnRenamed("want", keys[0]) if keys else asked.drop("want")
        found = join_dealt(asked, ipmap, ["ifname", *keys], rows_per_share)
        return found if mode == "ip" else found.where(in_family)

    parts = [part.select("lookup_id", "asked_at", "show_all", "ifname", "iptype", "ipaddr", "hwaddr", "sec", "usec", "utime")
             for part in (matching("mac", "hwaddr"), matching("ip", "ipaddr"), matching("family"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def merge_history(ipmap: DataFrame, obs: DataFrame) -> DataFrame:
    """Apply new sightings to stored history without retention.

    The current row of each address seeds its state; continuing sightings of
    the same MAC refresh the current row's utime under the throttle, other MACs
    open new runs.  Stored rows come out with ``stored`` true and ``seq`` null.
    """
    stored = ipmap.distinct()
    cur = current_bindings(stored)
    seeds = cur.select(*KEY, "hwaddr", F.col("utime").alias("u"))
    runs = trk.history_runs(obs, seeds=seeds, expiry=None)
    continued = runs.where(F.col("_ord") == 0).select(*KEY, F.col("utime").alias("_new_u"))
    cur_key = cur.select(*KEY, "sec", "usec", "hwaddr", F.col("utime").alias("_cur_u"), F.lit(True).alias("_is_cur"))
    s = (
        stored.join(cur_key, [*KEY, "sec", "usec", "hwaddr"], "left")
        .join(continued, KEY, "left")
    )
    is_cur = F.coalesce(F.col("_is_cur"), F.lit(False)) & (F.col("utime") == F.col("_cur_u"))
    stored_out = s.select(
        *KEY, "hwaddr", timestamp_from_parts(F.col("sec"), F.col("usec")).alias("first_seen"),
        F.lit(None).cast("long").alias("seq"),
        F.when(is_cur & F.col("_new_u").isNotNull(), F.col("_new_u")).otherwise(F.col("utime")).alias("utime"),
        F.lit(True).alias("stored"))
    new_out = runs.where(F.col("_ord") == 1).select(*KEY, "hwaddr", "first_seen", "seq", "utime", F.lit(False).alias("stored"))
    return stored_out.unionByName(new_out)


def merge_into(table: BucketTable, obs: DataFrame) -> DataFrame:
    """Merge new sightings into the history in ``table`` and publish it; returns all its rows.

    Only the buckets of the sighted addresses are read, merged and written.  Rows that this
    merge added have ``stored`` false and their ``seq``.
    """
    touched = table.touched(obs)
    micros = F.unix_micros("first_seen")
    before = table.read(touched).select(
        *KEY, "hwaddr", F.floor(micros / MICROS_PER_SECOND).alias("sec"), F.pmod(micros, F.lit(MICROS_PER_SECOND)).cast("int").alias("usec"), "utime")
    table.publish(merge_history(before, obs), touched)
    untouched = table.read(table.folders().keys() - touched).withColumns({"stored": F.lit(True), "seq": F.lit(None).cast("long")})
    return table.read(touched).unionByName(untouched)


def device_groups(ipmap: DataFrame) -> DataFrame:
    """Per interface, group MACs linked through shared addresses; one row per (ifname, hwaddr).

    Every MAC of an address is linked to the smallest one there, and the groups are
    the connected components of these links.
    """
    held = ipmap.select("ifname", "ipaddr", "hwaddr").distinct()
    # Within one interface these names sort as their MACs do, so a group is named by its smallest MAC.
    name = F.concat_ws("|", "ifname", "hwaddr")
    smallest = held.groupBy("ifname", "ipaddr").agg(F.min(name).alias("b"))
    groups = connected_components(held.select("ifname", "ipaddr", name.alias("a")).join(smallest, ["ifname", "ipaddr"]))
    labelled = held.withColumn("node", name).join(groups, "node", "left").select(
        "ifname", "hwaddr", "ipaddr", F.substring_index(F.coalesce("component", "node"), "|", -1).alias("group_mac")).checkpoint()
    sizes = labelled.groupBy("ifname", "group_mac").agg(
        F.countDistinct("hwaddr").alias("macs"), F.countDistinct("ipaddr").alias("addresses"))
    return labelled.select("ifname", "hwaddr", "group_mac").distinct().join(sizes, ["ifname", "group_mac"]).select(
        "ifname", "hwaddr", "group_mac", "macs", "addresses")
