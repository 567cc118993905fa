"""What a live watch got wrong because frames came late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alert_corrections(live: DataFrame, true: DataFrame) -> DataFrame:
    """Differences between the alerts raised as frames arrived and those that their packet times justify.

    Both have (ifname, seq, ts, iptype, ipaddr, new_hwaddr, old_hwaddr), at most one row per ``(ifname, seq)``.
    ``correction`` is ``withdrawn`` for an alert that should not have been raised, ``missed`` for one
    that should have been, and ``changed`` for one that named the wrong old MAC.
    """
    alert = F.struct("ts", "iptype", "ipaddr", "new_hwaddr", "old_hwaddr")
    both = live.select("ifname", "seq", alert.alias("live")).join(true.select("ifname", "seq", alert.alias("true")), ["ifname", "seq"], "full")
    kind = F.when(F.col("true").isNull(), "withdrawn").when(F.col("live").isNull(), "missed").when(
        F.col("live.old_hwaddr") != F.col("true.old_hwaddr"), "changed")
    seen = F.coalesce("true", "live")
    return both.withColumn("correction", kind).where("correction is not null").select(
        "ifname", "seq", seen["ts"].alias("ts"), "correction", seen["iptype"].alias("iptype"), seen["ipaddr"].alias("ipaddr"),
        seen["new_hwaddr"].alias("new_hwaddr"), F.col("live.old_hwaddr").alias("live_old_hwaddr"), F.col("true.old_hwaddr").alias("true_old_hwaddr"))


def correction_messages(corrections: DataFrame) -> DataFrame:
    """One line of text for each correction: ``(ifname, seq, message)``."""
    text = (F.when(F.col("correction") == "withdrawn", F.format_string(
        "IP address %s did not change from %s to %s", "ipaddr", "live_old_hwaddr", "new_hwaddr"))
        .when(F.col("correction") == "missed", F.format_string("IP address %s changed from %s to %s", "ipaddr", "true_old_hwaddr", "new_hwaddr"))
        .otherwise(F.format_string("IP address %s changed to %s from %s, not from %s", "ipaddr", "new_hwaddr", "true_old_hwaddr", "live_old_hwaddr")))
    return corrections.select("ifname", "seq", text.alias("message"))
