"""Reports on devices and addresses: inventory, name audit, conflicts and unanswered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpledger.config import MICROS_PER_SECOND, SECONDS_PER_DAY
from arpledger.functions.addresses import ip_is_link_local
from arpledger.functions.timeutil import epoch_seconds
from arpledger.operators.enrich import LINK_LOCAL, NONE, UNKNOWN, hostname_dimension, with_hostname
from arpledger.operators.registry import with_vendor
from arpledger.operators.tracking import KEY

# Two MACs on one address within this many seconds are in conflict.
CONFLICT_SECONDS = 60


def vendor_changes(changes: DataFrame, registry: DataFrame) -> DataFrame:
    """Changes of MAC between devices of different vendors, compared as exact text."""
    df = changes.where(F.col("old_hwaddr") != NONE)
    df = with_vendor(df, registry, "new_hwaddr", "new_hwaddr_org")
    df = with_vendor(df, registry, "old_hwaddr", "old_hwaddr_org")
    return df.where(F.col("new_hwaddr_org") != F.col("old_hwaddr_org")).select(
        "ifname", "seq", "ts", "iptype", "ipaddr", "new_hwaddr", "new_hwaddr_org", "old_hwaddr", "old_hwaddr_org")


def device_inventory(obs: DataFrame, current: DataFrame, registry: DataFrame, hostnames: DataFrame) -> DataFrame:
    """One row per MAC ever observed, with vendor, interfaces, current addresses and their names.

    ``current`` has the ``ipaddr`` and ``hwaddr`` of the current bindings; ``obs`` may hold
    repeated deliveries.  Lists are sorted and empty when there is nothing to list.
    """
    per_interface = obs.groupBy("hwaddr", "ifname").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    seen = per_interface.groupBy("hwaddr").agg(F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
                                               F.array_sort(F.collect_set("ifname")).alias("ifnames"))
    named = with_hostname(current.select("hwaddr", "ipaddr").distinct(), hostnames, canonical=True)
    name = F.when(~F.col("hostname").isin(NONE, LINK_LOCAL, UNKNOWN), F.col("hostname"))
    held = named.groupBy("hwaddr").agg(F.array_sort(F.collect_set("ipaddr")).alias("ipaddrs"),
                                       F.array_sort(F.collect_set(name)).alias("hostnames"))
    nothing = F.array().cast("array<string>")
    return with_vendor(seen.join(held, "hwaddr", "left"), registry).select(
        "hwaddr", "org", "first_seen", "last_seen", "ifnames",
        F.coalesce("ipaddrs", nothing).alias("ipaddrs"), F.coalesce("hostnames", nothing).alias("hostnames"))


def dns_audit(obs: DataFrame, current: DataFrame, hostnames: DataFrame) -> DataFrame:
    """Names of addresses that nobody holds (``stale``) and held addresses without a name (``unnamed``).

    An address counts as held if any interface has it in ``current``.  Link-local
    addresses never have names and are left out.
    """
    named = hostname_dimension(hostnames).where(F.col("_hostname").isNotNull()).select(
        F.col("_hn_addr").alias("ipaddr"), F.col("_hostname").alias("hostname"))
    held = current.select("ipaddr", F.lit(True).alias("held")).distinct()
    found = named.join(held, "ipaddr", "full").where(F.col("held").isNull() | F.col("hostname").isNull())
    last = obs.groupBy("ipaddr").agg(F.max("ts").alias("last_seen"))
    return found.where(~ip_is_link_local(F.col("ipaddr"))).join(last, "ipaddr", "left").select(
        "ipaddr", F.when(F.col("held"), "unnamed").otherwise("stale").alias("finding"), "hostname", "last_seen")


def dual_stack_hosts(history: DataFrame) -> DataFrame:
    """Pairs of an IPv4 and an IPv6 binding that one MAC held at the same time on one interface.

    Bindings meet in the UTC days that they span, so a MAC with a long history is
    spread over many tasks; a pair is reported on the day its overlap begins.
    """
    runs = history.select("ifname", "hwaddr", "iptype", "ipaddr", "seq", epoch_seconds(F.col("first_seen")).alias("start"), F.col("utime").alias("end"))
    first, last = (F.floor(F.col(c) / SECONDS_PER_DAY) for c in ("start", "end"))
    runs = runs.withColumn("day", F.explode(F.sequence(first, last)))

    def family(iptype: int) -> DataFrame:
        return runs.where(F.col("iptype") == iptype).select(
            "ifname", "hwaddr", "day", *(F.col(c).alias(f"{c}{iptype}") for c in ("ipaddr", "seq", "start", "end")))

    pairs = family(4).join(family(6), ["ifname", "hwaddr", "day"]).withColumn("from_sec", F.greatest("start4", "start6")).withColumn(
        "to_sec", F.least("end4", "end6"))
    return pairs.where((F.col("from_sec") <= F.col("to_sec")) & (F.floor(F.col("from_sec") / SECONDS_PER_DAY) == F.col("day"))).select(
        "ifname", "seq4", "seq6", "hwaddr", F.col("ipaddr4").alias("ipv4"), F.col("ipaddr6").alias("ipv6"), "from_sec", "to_sec")


def unanswered_targets(addressed: DataFrame) -> DataFrame:
    """Addresses that were asked for on an interface where no frame ever came from them.

    ``addressed`` has one row per frame (see ``decode.addressed_frames``).  Senders and
    targets are counted together in one pass, first per asking MAC, so that
    a target that many frames ask for is added up before it is shuffled.
    """
    sender = F.struct(F.col("src_ip").alias("ip"), F.lit(None).cast("string").alias("asker"))
    target = F.struct(F.col("target_ip").alias("ip"), F.col("src_mac").alias("asker"))
    roles = addressed.select("ifname", "iptype", "ts", F.explode(F.when(F.col("asks"), F.array(sender, target)).otherwise(F.array(sender))).alias("role"))
    per_asker = roles.groupBy("ifname", "iptype", "role.ip", "role.asker").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    return per_asker.groupBy("ifname", "iptype", F.col("ip").alias("target_ip")).agg(
        F.sum("n").alias("requests"), F.count("asker").alias("requesters"), F.min("first").alias("first_asked"),
        F.max("last").alias("last_asked"), F.max(F.col("asker").isNull()).alias("held")).where("not held").drop("held")


def binding_conflicts(obs: DataFrame, seconds: int = CONFLICT_SECONDS) -> DataFrame:
    """Pairs of MACs that both claimed an address within ``seconds`` of each other.

    ``obs`` are sightings with a column ``capture``, within which ``seq`` is unique per
    interface; repeated deliveries count once.  Time is cut into buckets of that length.  A
    sighting clashes with any of another MAC in its own bucket, with the
    latest of the bucket before and with the earliest of the one after, or with none: so
    sightings meet one summary row per MAC, never each other.
    """
    width = seconds * MICROS_PER_SECOND
    seen = obs.select("capture", *KEY, "hwaddr", "seq", "ts", F.unix_micros("ts").alias("t")).withColumn("bucket", F.floor(F.col("t") / width))
    spans = seen.groupBy(*KEY, F.col("hwaddr").alias("other"), "bucket").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    near = spans.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).groupBy(
        *KEY, "other", (F.col("bucket") + F.col("step")).alias("bucket")).agg(
        F.max(F.when(F.col("step") == 1, F.col("last"))).alias("before"), F.max(F.col("step") == 0).alias("within"),
        F.min(F.when(F.col("step") == -1, F.col("first"))).alias("after"))
    clash = F.col("within") | (F.col("before") >= F.col("t") - width) | (F.col("after") <= F.col("t") + width)
    met = seen.join(near, [*KEY, "bucket"]).where((F.col("hwaddr") != F.col("other")) & clash).dropDuplicates(["capture", "ifname", "seq", "other"])
    return met.groupBy(*KEY, F.least("hwaddr", "other").alias("hwaddr_a"), F.greatest("hwaddr", "other").alias("hwaddr_b")).agg(
        F.count(F.lit(1)).alias("sightings"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))


def subnet_occupancy(history: DataFrame) -> DataFrame:
    """How many addresses of each IPv4 /24 network are held on each UTC day, and at most in one second.

    An address is held in every second from the start of a run to its last update.  Its runs
    are made disjoint first; then each network and day is counted by itself.
    """
    subnet = F.concat(F.substring_index("ipaddr", ".", 3), F.lit(".0/24"))
    runs = history.where("iptype = 4").select("ifname", subnet.alias("subnet"), "ipaddr", epoch_seconds(F.col("first_seen")).alias("start"), F.col("utime").alias("end"))
    number = F.explode(F.sequence(F.floor(F.col("start") / SECONDS_PER_DAY), F.floor(F.col("end") / SECONDS_PER_DAY)))
    daily = runs.withColumn("number", number).select(
        "ifname", "subnet", "number", "ipaddr", F.greatest("start", F.col("number") * SECONDS_PER_DAY).alias("start"),
        F.least(F.col("end") + 1, (F.col("number") + 1) * SECONDS_PER_DAY).alias("end"))
    earlier = Window.partitionBy("ifname", "ipaddr", "number").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = daily.withColumn("covered", F.max("end").over(earlier)).withColumn("start", F.greatest("start", "covered")).where("start < end")
    # The first interval of an address on a day also counts the address itself.
    first = F.when(F.col("covered").isNull(), 1).otherwise(0)
    steps = F.array(F.struct(F.col("start").alias("sec"), F.lit(1).alias("step"), first.alias("new")),
                    F.struct(F.col("end").alias("sec"), F.lit(-1).alias("step"), F.lit(0).alias("new")))
    group = ["ifname", "subnet", "number"]
    seconds = apart.select(*group, F.explode(steps).alias("e")).groupBy(*group, "e.sec").agg(F.sum("e.step").alias("step"), F.sum("e.new").alias("new"))
    counted = seconds.withColumn("held", F.sum("step").over(Window.partitionBy(*group).orderBy("sec")))
    found = counted.groupBy(*group).agg(F.sum("new").alias("held"), F.max(F.struct("held", (-F.col("sec")).alias("back"))).alias("best"))
    return found.select("ifname", "subnet", F.date_from_unix_date(F.col("number").cast("int")).alias("day"), "held",
                        F.col("best.held").alias("peak"), (-F.col("best.back")).alias("peak_sec"))
