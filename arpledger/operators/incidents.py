"""Group alerts into incidents, so that a failover or a flapping address is told once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpledger.config import MICROS_PER_SECOND
from arpledger.operators.components import connected_components
from arpledger.operators.enrich import NONE, alert_summary

# Alerts this many seconds apart can belong together.
INCIDENT_GAP = 3600


def alert_incidents(alerts: DataFrame, gap: int = INCIDENT_GAP) -> DataFrame:
    """One row per group of alerts that are linked directly or through others.

    ``alerts`` has ifname, seq, ts, ipaddr, new_hwaddr and old_hwaddr.  Two of one interface are linked if
    they name the same address or MAC at most ``gap`` seconds (1 or more) apart.  Time is cut into
    slots of that length: all alerts of a slot that share a name are linked, and so are neighbouring
    slots whose nearest alerts are close enough, so alerts meet slot summaries and never each other.
    """
    width = gap * MICROS_PER_SECOND
    alerts = alerts.withColumn("node", F.concat_ws("|", "ifname", "seq")).withColumn("t", F.unix_micros("ts")).checkpoint()
    names = F.array_distinct(F.array("ipaddr", "new_hwaddr", "old_hwaddr"))
    named = alerts.select("ifname", "node", "t", F.floor(F.col("t") / width).alias("slot"), F.explode(names).alias("name")).where(F.col("name") != NONE)
    slots = named.groupBy("ifname", "name", "slot").agg(F.min("node").alias("first"), F.min("t").alias("opened"), F.max("t").alias("closed"))
    before = slots.select("ifname", "name", (F.col("slot") + 1).alias("slot"), F.col("first").alias("earlier"), F.col("closed").alias("left"))
    within = named.join(slots, ["ifname", "name", "slot"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    across = slots.join(before, ["ifname", "name", "slot"]).where(F.col("opened") - F.col("left") <= width).select(F.col("first").alias("a"), F.col("earlier").alias("b"))
    groups = connected_components(within.unionByName(across))
    told = alerts.join(groups, "node", "left").withColumn("incident", F.coalesce("component", "node"))
    macs = F.array_compact(F.array("new_hwaddr", F.when(F.col("old_hwaddr") != NONE, F.col("old_hwaddr"))))
    line = F.struct("ts", "seq", alert_summary().alias("text"))
    found = told.groupBy("ifname", "incident").agg(
        F.min(F.struct("ts", "seq")).alias("first"), F.count(F.lit(1)).alias("alerts"), F.max("ts").alias("last_ts"),
        F.array_sort(F.collect_set("ipaddr")).alias("ipaddrs"), F.array_sort(F.array_distinct(F.flatten(F.collect_set(macs)))).alias("hwaddrs"),
        F.sort_array(F.collect_list(line)).alias("lines"))
    return found.select("ifname", "first.seq", "alerts", F.col("first.ts").alias("first_ts"), "last_ts", "ipaddrs", "hwaddrs",
                        F.array_join("lines.text", "\n").alias("message"))
