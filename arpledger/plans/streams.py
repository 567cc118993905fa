"""Streaming jobs: trackers, live counts and the streaming watch.

Each job runs its stream with an ``availableNow`` trigger over whatever has
landed, checkpointing state and progress below the run folder, and returns
the resulting table.  Running the same job again with the same run folder
resumes from its checkpoint without losing or repeating events.  The results
do not depend on the order in which files land or on how they are batched.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import job_dir, shared_dir
from arpledger.operators import decode as dec
from arpledger.operators import enrich
from arpledger.operators import filters
from arpledger.operators.history import read_history
from arpledger.operators.tracking import retention_days
from arpledger.plans.registry import publish_registry, read_registry
from arpledger.sources import snapshots
from arpledger.sources.streams import read_frame_stream, run_to_end
from arpledger.sources.tables import read_table, table_path
from arpledger.streaming import repeats, sessions, tracker


def _frames(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    return dec.cut_frames(read_frame_stream(spark, source or table_path(data_dir, "frames"), max_files))


def _run(stream: DataFrame, root: str, each: Callable[[DataFrame, int], None]) -> None:
    """Hand every micro-batch to ``each`` until all that has landed is processed."""
    run_to_end(stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True))


def _track(frames: DataFrame, root: str, days: DataFrame | None = None, seeds: DataFrame | None = None,
           on_batch: Callable[[DataFrame, int], None] | None = None, late_days: int = tracker.LATE_DAYS) -> None:
    shared_dir(frames.sparkSession)
    if seeds is not None:
        tracker.seed_history(seeds, root)
    _run(tracker.track(dec.observations_with_duplicates(frames), root, days, late_days), root, tracker.store_changes(root, on_batch))


def _stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(read_table(spark, data_dir, "ipmap"))


def _kept_frames(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None) -> DataFrame:
    """Frames of the stream that pass the discovery filter and the scope rules."""
    return filters.scope_filter(filters.discovery_filter(_frames(spark, data_dir, source, max_files)),
                                read_table(spark, data_dir, "scope_rules"))


def track_bindings(spark: SparkSession, data_dir: str, run_root: str | None = None, source: str | None = None,
                   max_files_per_trigger: int | None = None, seed_from_history: bool = False) -> DataFrame:
    """Binding events of the frame stream in arrival order, no retention."""
    root = run_root or job_dir(spark, "track")
    _track(_frames(spark, data_dir, source, max_files_per_trigger), root,
           seeds=_stored_history(spark, data_dir) if seed_from_history else None)
    return tracker.valid_events(spark, root)


def expire_bindings(spark: SparkSession, data_dir: str, run_root: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None, frames: DataFrame | None = None, on_batch=None,
                    seed_from_history: bool = False, late_days: int = tracker.LATE_DAYS) -> DataFrame:
    """Binding events with eager retention (days from the monitor table).

    The state of an address idle past its retention is freed; ``late_days`` is how long after newer frames one may land.
    """
    root = run_root or job_dir(spark, "expire")
    frames = frames if frames is not None else _frames(spark, data_dir, source, max_files_per_trigger)
    _track(frames, root, retention_days(read_table(spark, data_dir, "monitors")),
           _stored_history(spark, data_dir) if seed_from_history else None, on_batch, late_days)
    return tracker.valid_events(spark, root)


def stream_current_bindings(spark: SparkSession, data_dir: str, run_root: str | None = None,
                            source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Live table of which MAC holds each address now; each micro-batch adds the addresses it touched."""
    root = run_root or job_dir(spark, "current")
    _track(_frames(spark, data_dir, source, max_files_per_trigger), root)
    return tracker.latest_states(spark, root).drop("last")


def stream_reject_counts(spark: SparkSession, data_dir: str, run_root: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of refused frames per interface and reason, each frame counted once.

    A batch adds the counts of frames that no earlier batch has seen.
    """
    root = run_root or job_dir(spark, "rejects")

    def each(counts: DataFrame, batch_id: int) -> None:
        counts.groupBy("ifname", "reason").agg(F.sum("frames").alias("frames")).write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    frames = _frames(spark, data_dir, source, max_files_per_trigger)
    _run(repeats.count_reasons(dec.decode(frames).select("ifname", "seq", "reason")), root, each)
    return spark.read.schema(f"{repeats.COUNTS}, batch bigint").parquet(f"{root}/counts").groupBy("ifname", "reason").agg(F.sum("frames").alias("frames"))


def device_sessions(spark: SparkSession, data_dir: str, run_root: str | None = None,
                    source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """When each device joined and left each network, with the addresses it used meanwhile."""
    root = run_root or job_dir(spark, "sessions")
    frames = dec.decode(_frames(spark, data_dir, source, max_files_per_trigger)).select("ifname", "seq", F.unix_micros("ts").alias("us"), "ipaddr", "hwaddr")
    _run(repeats.new_sightings(frames), root, sessions.write_presence(root))
    return sessions.read_sessions(spark, root)


ALERT_COLUMNS = ["date_time", "ifname", "hostname", "ipaddr", "new_hwaddr", "new_hwaddr_org", "old_hwaddr", "old_hwaddr_org", "seq"]
WITHDRAWAL = "ifname string, seq bigint, new_hwaddr string, old_hwaddr string"


def delivered_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts in the outbox without those that a later batch withdrew."""
    withdrawn = spark.read.schema(f"{WITHDRAWAL}, batch bigint").parquet(f"{root}/outbox/withdrawals").groupBy("ifname", "seq").agg(
        F.max("batch").alias("_withdrawn"))
    alerts = spark.read.parquet(f"{root}/outbox/alerts").join(withdrawn, ["ifname", "seq"], "left")
    return alerts.where(F.col("_withdrawn").isNull() | (F.col("batch") >= F.col("_withdrawn"))).drop("batch", "_withdrawn")


def alert_batches(registry_root: str, hostnames: DataFrame, outbox: str,
                  handler: Callable[[DataFrame, int], None] | None = None, notify: DataFrame | None = None):
    """A per-batch function that enriches new and changed events and delivers them.

    The newest published registry is read again for every batch, the alerts
    are written to the outbox under the batch id (a replayed batch overwrites
    its own folder, so nothing is delivered twice) and then handed to the
    user's ``handler``.  Where a late frame proves an alert of an earlier batch wrong, the outbox
    gets a withdrawal that names it, and the alert that is right instead, if any.
    """
    def each(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        registry = read_registry(spark, registry_root)
        changes = events.where(F.col("kind").isin("new", "changed")).select(
            "ifname", "seq", "ts", "ipaddr", F.col("hwaddr").alias("new_hwaddr"), "old_hwaddr", "sign")
        changes.where("sign = -1").select("ifname", "seq", "new_hwaddr", "old_hwaddr").write.mode("overwrite").parquet(
            f"{outbox}/withdrawals/batch={batch_id}")
        alerts = enrich.enrich_changes(changes.where("sign = 1").drop("sign"), registry, hostnames)
        alerts.write.mode("overwrite").parquet(f"{outbox}/alerts/batch={batch_id}")
        alerts = spark.read.parquet(f"{outbox}/alerts/batch={batch_id}")
        if notify is not None:
            msgs = enrich.alert_messages(alerts.join(notify, "ifname", "left_semi"))
            msgs.write.mode("overwrite").parquet(f"{outbox}/messages/batch={batch_id}")
        if handler is not None:
            handler(alerts, batch_id)

    return each


def stream_alerts(spark: SparkSession, data_dir: str, run_root: str | None = None, source: str | None = None,
                  max_files_per_trigger: int | None = None, handler=None, registry_root: str | None = None,
                  seed_from_history: bool = False) -> DataFrame:
    """Enriched alerts of the eager-retention tracker, delivered per micro-batch exactly once.

    ``registry_root`` names a registry that ``update_vendor_db`` publishes to; each
    batch reads its newest version.  Without it, one is built for this run.
    """
    root = run_root or job_dir(spark, "alerts")
    registry_root = registry_root or f"{root}/registry"
    if not snapshots.complete_versions(spark, registry_root):
        publish_registry(spark, read_table(spark, data_dir, "oui_lines"), registry_root)
    each = alert_batches(registry_root, read_table(spark, data_dir, "hostnames"), f"{root}/outbox", handler)
    expire_bindings(spark, data_dir, root, source, max_files_per_trigger, on_batch=each, seed_from_history=seed_from_history)
    return delivered_alerts(spark, root).select(*ALERT_COLUMNS)


def watch_stream(spark: SparkSession, data_dir: str, run_root: str | None = None, source: str | None = None,
                 max_files_per_trigger: int | None = None, handler=None, registry_root: str | None = None,
                 seed_from_history: bool = False) -> DataFrame:
    """The watch as one streaming job over all interfaces.

    Frames pass the discovery filter and scope rules; the rejects of kept
    frames go to their own table; sightings feed the eager-retention tracker,
    whose events make up the history store (``tracker.history_store`` reads it), the
    alert outbox and the notification messages of interfaces with notification on.
    """
    root = run_root or job_dir(spark, "watch_stream")
    registry_root = registry_root or f"{root}/registry"
    if not snapshots.complete_versions(spark, registry_root):
        publish_registry(spark, read_table(spark, data_dir, "oui_lines"), registry_root)
    kept = _kept_frames(spark, data_dir, source, max_files_per_trigger)
    rejects = dec.rejected_frames_stream(kept)
    run_to_end(rejects.writeStream.format("parquet").option("checkpointLocation", f"{root}/rejects_checkpoint")
               .option("path", f"{root}/rejects").trigger(availableNow=True))
    notify = read_table(spark, data_dir, "monitors").where("notify").select("ifname")
    each = alert_batches(registry_root, read_table(spark, data_dir, "hostnames"), f"{root}/outbox", handler, notify)
    expire_bindings(spark, data_dir, root, frames=kept, on_batch=each, seed_from_history=seed_from_history)
    return delivered_alerts(spark, root).select(*ALERT_COLUMNS)


def live_changes(spark: SparkSession, data_dir: str, run_root: str, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New and changed bindings as :func:`watch_stream` alerts them, with the packet time and without names."""
    events = expire_bindings(spark, data_dir, run_root, frames=_kept_frames(spark, data_dir, source, max_files_per_trigger))
    return events.where("kind != 'refreshed'").drop("kind", "utime").withColumnRenamed("hwaddr", "new_hwaddr")


def resume_watch(spark: SparkSession, data_dir: str, run_root: str | None = None, source: str | None = None,
                 max_files_per_trigger: int | None = None, handler=None, registry_root: str | None = None) -> DataFrame:
    """The streaming watch started from stored history: addresses already known raise no alert."""
    return watch_stream(spark, data_dir, run_root, source, max_files_per_trigger, handler, registry_root, seed_from_history=True)


def live_history(spark: SparkSession, data_dir: str, run_root: str | None = None, source: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored history brought up to date from the frame stream, with refreshes and retention applied.

    While the stream runs, ``tracker.history_store`` reads the same store from the run folder.
    """
    root = run_root or job_dir(spark, "live_history")
    expire_bindings(spark, data_dir, root, frames=_kept_frames(spark, data_dir, source, max_files_per_trigger), seed_from_history=True)
    return tracker.history_store(spark, root, retention_days(read_table(spark, data_dir, "monitors")))
