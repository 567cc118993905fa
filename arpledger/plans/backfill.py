"""History over a long frame archive, built slice by slice and continued as frames land.

A run folder holds every delivery of frames in decoded form, split by slices of
whole UTC days, and one table per slice: the runs that ended in it, the runs still
open after it and each interface's last sweep.  A slice starts from the
open runs and sweeps of the slice before.  Its folder names the newest delivery
with frames in that slice or an earlier one, so a new delivery makes stale
exactly the slices from its oldest frame on; the others are reused.  Every table is a
snapshot in a new folder, complete once its marker is written, so a stopped run
resumes from its first missing slice and nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import SECONDS_PER_DAY, job_dir
from arpledger.functions.timeutil import epoch_seconds
from arpledger.operators import tracking as trk
from arpledger.plans.frames import landed_frames
from arpledger.plans.tracking import decode_once, sightings_of, triggers_of
from arpledger.sources import snapshots
from arpledger.sources.tables import read_table

RUN = [*trk.KEY, "hwaddr", "first_seen", "seq", "utime"]
RUN_SCHEMA = "ifname string, iptype int, ipaddr string, hwaddr string, first_seen timestamp, seq bigint, utime bigint"
SLICE_SCHEMA = f"kind string, {RUN_SCHEMA}"
FRAME_SCHEMA = ("ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, hwaddr string, sweeps boolean, slice bigint")


def take_in(spark: SparkSession, frames: DataFrame, root: str, slice_days: int = 1) -> None:
    """Decode the frames that the run folder does not hold yet and store them as one more delivery.

    Frames are told apart by ``(ifname, seq)``; a delivery without new frames adds nothing.
    ``slice_days`` must stay the same for one run folder.
    """
    for path in snapshots.complete_versions(spark, f"{root}/frames"):
        known = spark.read.schema(FRAME_SCHEMA).parquet(path).select("ifname", "seq")
        frames = frames.join(known, ["ifname", "seq"], "left_anti")
    if frames.isEmpty():
        return
    slice_start = F.floor(epoch_seconds(F.col("ts")) / (slice_days * SECONDS_PER_DAY)).cast("long") * slice_days
    decoded = decode_once(frames).select("ifname", "seq", "ts", "iptype", "ipaddr", "hwaddr", "sweeps", slice_start.alias("slice"))
    snapshots.publish(decoded, f"{root}/frames", ["slice"])


def extend_history(spark: SparkSession, monitors: DataFrame, root: str, stop_after: int | None = None) -> DataFrame:
    """Build the slices that are missing or stale and publish the history under ``root``/history.

    Returns the history with a column ``complete``: false in every row when
    ``stop_after`` new slices ended the run before the last one.
    """
    deliveries = [spark.read.schema(FRAME_SCHEMA).parquet(p) for p in snapshots.complete_versions(spark, f"{root}/frames")]
    # One small row per slice, whatever the number of frames.
    found = [[r.slice for r in d.select("slice").distinct().collect()] for d in deliveries]
    state, sweeps = spark.createDataFrame([], RUN_SCHEMA), spark.createDataFrame([], "ifname string, sweep_sec bigint, ts timestamp, seq bigint")
    ended, built, complete = [], 0, True
    days = {r.ifname: r.days for r in trk.retention_days(monitors).collect()}
    for start in sorted(set().union(*found)):
        newest = max(n for n, slices in enumerate(found) if min(slices) <= start)
        folder = f"{root}/slices/delivery={newest}/day={dt.date(1970, 1, 1) + dt.timedelta(days=start)}"
        if not snapshots.complete_versions(spark, folder):
            if stop_after is not None and built >= stop_after:
                complete = False
                break
            frames = [d.where(F.col("slice") == start) for d, slices in zip(deliveries, found, strict=True) if start in slices]
            decoded = frames[0]
            for more in frames[1:]:
                decoded = decoded.unionByName(more)
            snapshots.publish(_slice(decoded, days, state, sweeps), folder)
            built += 1
        path = snapshots.latest_version(spark, folder)
        table = spark.read.schema(SLICE_SCHEMA).parquet(path)
        state = table.where("kind = 'open'").select(RUN)
        sweeps = table.where("kind = 'sweep'").select("ifname", F.col("utime").alias("sweep_sec"), F.col("first_seen").alias("ts"), "seq")
        ended.append(path)
    rows = state
    if ended:
        rows = spark.read.schema(SLICE_SCHEMA).parquet(*ended).where("kind = 'ended'").select(RUN).unionByName(state)
    rows = trk.with_days(rows.join(sweeps.select("ifname", F.col("sweep_sec").alias("last")), "ifname", "left"), monitors)
    survives = F.coalesce(F.col("utime") > F.col("last") - F.col("days") * SECONDS_PER_DAY, F.lit(True))
    path = snapshots.publish(rows.select(*RUN, survives.alias("survives"), F.lit(complete).alias("complete")), f"{root}/history")
    return spark.read.schema(f"{RUN_SCHEMA}, survives boolean, complete boolean").parquet(path)


def _slice(decoded: DataFrame, days: dict[str, int], state: DataFrame, last_sweeps: DataFrame) -> DataFrame:
    """Rows of one slice: runs ended in it, runs open after it, and every interface's last sweep."""
    # A slice has a few sweeps per interface, whatever the number of frames.
    sweeps = last_sweeps.select("ifname", "sweep_sec", "ts", "seq").unionByName(
        trk.sweep_schedule(triggers_of(decoded), seeds=last_sweeps).drop("sweep_no")).select("ifname", "sweep_sec", F.unix_micros("ts").alias("us"), "seq").collect()
    last = {r.ifname: r for r in sorted(sweeps, key=lambda r: r.sweep_sec)}
    kept = decoded.sparkSession.createDataFrame([(r.ifname, r.us, r.seq, r.sweep_sec) for r in last.values()], "ifname string, us bigint, seq bigint, utime bigint")
    return trk.continue_runs(sightings_of(decoded), state, sweeps, days).select("kind", *RUN).unionByName(
        kept.select(F.lit("sweep").alias("kind"), "ifname", F.timestamp_micros("us").alias("first_seen"), "seq", "utime"), allowMissingColumns=True)


def backfill_history(spark: SparkSession, data_dir: str, run_root: str | None = None, stop_after: int | None = None,
                     slice_days: int = 1) -> DataFrame:
    """Build history day by day, with the result of one pass over all frames.

    A rerun with the same ``run_root`` resumes from the first missing slice and takes in frames landed
    since.  A run that ``stop_after`` new slices ended early returns its rows with a column ``complete``, which is false.
    """
    root = run_root or job_dir(spark, "backfill")
    take_in(spark, landed_frames(spark, data_dir), root, slice_days)
    rows = extend_history(spark, read_table(spark, data_dir, "monitors"), root, stop_after)
    return rows if rows.where("not complete").limit(1).count() else rows.drop("complete")


def history_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that turn history ``old`` into ``new``: runs ``added``, ``removed`` or ``updated`` (in utime or survives).

    Runs match by the sighting that opened them, ``(ifname, seq)``; a removed run keeps its old values.
    """
    keys = ["ifname", "seq"]
    values = ["iptype", "ipaddr", "hwaddr", "first_seen", "utime", "survives"]
    both = old.select(*keys, F.struct(*values).alias("old")).join(new.select(*keys, F.struct(*values).alias("new")), keys, "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when((F.col("old.utime") != F.col("new.utime")) | (F.col("old.survives") != F.col("new.survives")), "updated"))
    return (both.select(*keys, change.alias("change"), F.coalesce("new", "old").alias("run")).where("change is not null")
            .select(*keys, "change", "run.*"))


def continue_backfill(spark: SparkSession, frames: DataFrame, monitors: DataFrame, root: str, slice_days: int = 1) -> DataFrame:
    """Take newly landed ``frames`` into the history under ``root`` and return what that changes in it.

    Only slices from the oldest new frame on are built again.
    """
    old = spark.read.parquet(snapshots.latest_version(spark, f"{root}/history"))
    take_in(spark, frames, root, slice_days)
    return history_changes(old, extend_history(spark, monitors, root))
