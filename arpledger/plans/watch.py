"""The batch watch: frames in, bindings tracked with retention, alerts out.

Filters (discovery and scope), decoding, history with sweep retention, and
one enriched alert for each new or changed binding.  The job writes its
history, rejects and notification outbox below one run folder, and reads
the vendor registry from the newest published version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import job_dir
from arpledger.operators import decode as dec
from arpledger.operators import enrich
from arpledger.operators import corrections, filters, incidents
from arpledger.operators import tracking as trk
from arpledger.operators.incidents import INCIDENT_GAP
from arpledger.plans import streams
from arpledger.plans.frames import landed_frames
from arpledger.plans.registry import publish_registry, read_registry
from arpledger.plans.tracking import decoded_frames, sightings, sightings_of, triggers_of
from arpledger.sources import snapshots
from arpledger.sources.tables import read_table

ALERT_COLUMNS = ["date_time", "ifname", "hostname", "ipaddr", "new_hwaddr", "new_hwaddr_org",
                 "old_hwaddr", "old_hwaddr_org", "seq"]


def watched_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames after the discovery filter and each interface's scope rules (copies kept)."""
    return filters.scope_filter(filters.discovery_filter(landed_frames(spark, data_dir)),
                                read_table(spark, data_dir, "scope_rules"))


def watch_runs(spark: SparkSession, data_dir: str, decoded: DataFrame | None = None) -> DataFrame:
    decoded = decoded if decoded is not None else decoded_frames(watched_frames(spark, data_dir))
    return trk.history_runs(sightings_of(decoded), read_table(spark, data_dir, "monitors"),
                            trk.sweep_schedule(triggers_of(decoded)), "sweep")


def alerts_from_runs(runs: DataFrame, registry: DataFrame, hostnames: DataFrame) -> DataFrame:
    changes = runs.select("ifname", "seq", F.col("first_seen").alias("ts"), "ipaddr",
                          F.col("hwaddr").alias("new_hwaddr"), "old_hwaddr")
    return enrich.enrich_changes(changes, registry, hostnames)


def deliver_outbox(messages: DataFrame, outbox: str, *more_key: str) -> DataFrame:
    """Append messages whose (ifname, seq) the outbox does not hold yet; returns the new rows.

    ``more_key`` names string columns that tell apart several messages about one frame.

    The outbox is a folder of Parquet files; a rerun over the same alerts finds
    every key present and appends nothing.
    """
    spark, key = messages.sparkSession, ["ifname", "seq", *more_key]
    if snapshots.path_exists(spark, outbox):
        held = spark.read.schema(messages.select(*key).schema).parquet(outbox)
        messages = messages.join(held, key, "left_anti")
    fresh = messages.dropDuplicates(key).checkpoint()
    fresh.write.mode("append").parquet(outbox)
    return fresh


def watch_batch(spark: SparkSession, data_dir: str, out_root: str | None = None,
                registry_root: str | None = None) -> DataFrame:
    """Run the watch over the landed frames of all interfaces and return its alerts."""
    root = out_root or job_dir(spark, "watch")
    if registry_root is None:
        registry_root = f"{root}/registry"
        publish_registry(spark, read_table(spark, data_dir, "oui_lines"), registry_root)
    registry = read_registry(spark, registry_root)
    decoded = decoded_frames(watched_frames(spark, data_dir))
    runs = watch_runs(spark, data_dir, decoded).checkpoint()
    snapshots.publish(runs.where("survives").select(*trk.KEY, "hwaddr", "first_seen", "seq", "utime"),
                      f"{root}/history", ["ifname"])
    rejects = dec.refused_or_warned(decoded).select("ifname", "seq", "ts", "eth_src", "reason", "missing_bytes")
    snapshots.publish(rejects.dropDuplicates(["ifname", "seq"]), f"{root}/rejects", ["ifname"])
    alerts = alerts_from_runs(runs, registry, read_table(spark, data_dir, "hostnames")).checkpoint()
    notify_on = read_table(spark, data_dir, "monitors").where("notify").select("ifname")
    deliver_outbox(enrich.alert_messages(alerts.join(notify_on, "ifname", "left_semi")), f"{root}/outbox")
    return alerts


def notify_outbox(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The outbox after the watch: one message per alert of an interface with notification on."""
    root = out_root or job_dir(spark, "watch")
    watch_batch(spark, data_dir, root)
    # A second delivery of the same alerts must add nothing.
    alerts = spark.read.parquet(f"{root}/outbox")
    return alerts.select("ifname", "seq", "summary", "body")


def alert_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = watch_batch(spark, data_dir)
    kind = F.when(F.col("old_hwaddr") == enrich.NONE, F.lit("new")).otherwise(F.lit("changed"))
    return alerts.groupBy("ifname", F.to_date(F.substring("date_time", 1, 10)).alias("day"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("alerts"))


def enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from arpledger.plans.registry import build_registry
    from arpledger.plans.tracking import detect_changes
    return enrich.enrich_changes(detect_changes(spark, data_dir), build_registry(spark, data_dir),
                                 read_table(spark, data_dir, "hostnames"))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.alert_messages(enrich_changes(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str, out_root: str | None = None, gap: int = INCIDENT_GAP) -> DataFrame:
    """The watch's alerts grouped into incidents, with one outbox message each where notification is on."""
    runs = watch_runs(spark, data_dir)
    found = incidents.alert_incidents(runs.select(
        "ifname", "seq", F.col("first_seen").alias("ts"), "ipaddr", F.col("hwaddr").alias("new_hwaddr"), "old_hwaddr"), gap).checkpoint()
    told = read_table(spark, data_dir, "monitors").where("notify").select("ifname").distinct()
    deliver_outbox(found.select("ifname", "seq", "message").join(told, "ifname", "left_semi"), f"{out_root or job_dir(spark, 'incidents')}/outbox")
    return found


def alert_corrections(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Alerts of the live watch that late frames proved wrong or left out.

    The live alerts are raised in arrival order, the true ones in the order of packet times.  Each correction
    goes to the outbox once, for interfaces with notification on; a later run with the same ``out_root`` takes in newly
    landed frames and adds what they change.
    """
    root = out_root or job_dir(spark, "corrections")
    monitors = read_table(spark, data_dir, "monitors")
    seen = sightings(spark, data_dir, watched_frames(spark, data_dir))
    runs = trk.history_runs(seen, monitors, None, "eager", last_times=trk.last_sighting_seconds(seen))
    true = runs.withColumnsRenamed({"first_seen": "ts", "hwaddr": "new_hwaddr"})
    found = corrections.alert_corrections(streams.live_changes(spark, data_dir, f"{root}/live"), true).checkpoint()
    told = monitors.where("notify").select("ifname").distinct()
    deliver_outbox(corrections.correction_messages(found).join(told, "ifname", "left_semi"), f"{root}/outbox", "message")
    return found
