"""Enrichment: host names, the eight-field change alert and its notification text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpledger.functions.addresses import ip_is_link_local, with_parsed_ip
from arpledger.functions.timeutil import utc_text
from arpledger.operators.registry import with_vendor

NONE = "(none)"
UNKNOWN = "(unknown)"
LINK_LOCAL = "(link-local)"
# Labels of the notification body, in order, each right-aligned to this width.
BODY_LABEL_WIDTH = 22
BODY_FIELDS = [
    ("timestamp", "date_time"),
    ("interface", "ifname"),
    ("hostname", "hostname"),
    ("ip address", "ipaddr"),
    ("new ethernet address", "new_hwaddr"),
    ("new ethernet org", "new_hwaddr_org"),
    ("old ethernet address", "old_hwaddr"),
    ("old ethernet org", "old_hwaddr_org"),
]


def hostname_dimension(hostnames: DataFrame) -> DataFrame:
    """One row per canonical address of the DNS export; unparseable rows are dropped.

    Two export rows can spell the same address differently; the named one
    wins, then the one already in canonical form, then the smaller name.
    """
    parsed = with_parsed_ip(hostnames.select("ipaddr", "hostname"),
                            F.regexp_replace("ipaddr", r"^\s+|\s+$", ""), "_hex", "_canon")
    # Parsed dimension rows are written once: later filters and joins cannot
    # then be pushed into (and duplicate) the parsing steps.
    parsed = parsed.checkpoint().where(F.col("_canon").isNotNull())
    rank = F.struct(
        F.col("hostname").isNotNull().alias("named"),
        (F.col("ipaddr") == F.col("_canon")).alias("exact"),
        F.coalesce(F.col("hostname"), F.lit("")).alias("name"),
    )
    return parsed.groupBy("_canon").agg(F.max_by("hostname", rank).alias("_hostname")).withColumnRenamed(
        "_canon", "_hn_addr")


def with_hostname(df: DataFrame, hostnames: DataFrame, addr_col: str = "ipaddr", out: str = "hostname",
                  canonical: bool = False) -> DataFrame:
    """Attach a host name to ``addr_col``.

    In order: ``(none)`` if the address does not parse; ``(link-local)`` for
    169.254.0.0/16 and fe80::/10; the exported name if there is one;
    ``(unknown)``.  With ``canonical=True`` the column is trusted to hold
    canonical text already (as the decoder writes it) and is not re-parsed.
    """
    dim = hostname_dimension(hostnames)
    if canonical:
        df = df.withColumn("_hn_key", F.col(addr_col))
    else:
        # Parse each distinct address once, not once per row.
        parsed = with_parsed_ip(df.select(F.col(addr_col).alias("_hn_text")).distinct(),
                                F.col("_hn_text"), "_hn_hex", "_hn_key").drop("_hn_hex").checkpoint()
        df = df.join(parsed, F.col(addr_col).eqNullSafe(F.col("_hn_text")), "left").drop("_hn_text")
    joined = df.join(dim, F.col("_hn_key") == F.col("_hn_addr"), "left")
    name = (
        F.when(F.col("_hn_key").isNull(), F.lit(NONE))
        .when(ip_is_link_local(F.col("_hn_key")), F.lit(LINK_LOCAL))
        .when(F.col("_hostname").isNotNull(), F.col("_hostname"))
        .otherwise(F.lit(UNKNOWN))
    )
    return joined.withColumn(out, name).drop("_hn_key", "_hn_addr", "_hostname")


def enrich_changes(changes: DataFrame, registry: DataFrame, hostnames: DataFrame) -> DataFrame:
    """Eight-field alerts from change events (ifname, seq, ts, ipaddr, new_hwaddr, old_hwaddr)."""
    df = with_hostname(changes, hostnames, "ipaddr", canonical=True)
    df = with_vendor(df, registry, "new_hwaddr", "new_hwaddr_org")
    df = with_vendor(df, registry, "old_hwaddr", "_old_org")
    return df.select(
        utc_text(F.col("ts")).alias("date_time"),
        "ifname", "hostname", "ipaddr", "new_hwaddr", "new_hwaddr_org", "old_hwaddr",
        F.when(F.col("old_hwaddr") == NONE, F.lit(NONE)).otherwise(F.col("_old_org")).alias("old_hwaddr_org"),
        "seq",
    )


def alert_summary() -> Column:
    """One line of text for an alert."""
    return F.concat(F.lit("IP address "), F.col("ipaddr"), F.lit(" changed from "), F.col("old_hwaddr"), F.lit(" to "), F.col("new_hwaddr"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Notification text of each alert: a one-line summary and an eight-line body."""
    lines = [F.concat(F.lit(label.rjust(BODY_LABEL_WIDTH) + ": "), F.col(c), F.lit("\n")) for label, c in BODY_FIELDS]
    body = F.concat(*lines, F.lit("\n"))
    return alerts.select("ifname", "seq", alert_summary().alias("summary"), body.alias("body"))
