"""Jobs that report on devices, names and addresses, and the frame archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import DEFAULT_SNAPLEN, job_dir
from arpledger.operators import analytics as ana
from arpledger.operators import decode as dec
from arpledger.operators import inventory as inv
from arpledger.operators import tracking as trk
from arpledger.plans import tracking as ptrk
from arpledger.plans.frames import landed_frames
from arpledger.plans.registry import build_registry
from arpledger.sources import archive
from arpledger.sources.tables import read_table


def _sightings_and_current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sightings (repeated deliveries included) and current bindings, from frames decoded once."""
    decoded = ptrk.decoded_frames(landed_frames(spark, data_dir))
    obs = ptrk.sightings_of(decoded)
    history = trk.build_history(obs, ptrk.triggers_of(decoded), read_table(spark, data_dir, "monitors"))
    return obs, ana.current_rows(history.where("survives"))


def vendor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.vendor_changes(ptrk.detect_changes(spark, data_dir), build_registry(spark, data_dir))


def device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    obs, current = _sightings_and_current(spark, data_dir)
    return inv.device_inventory(obs, current, build_registry(spark, data_dir), read_table(spark, data_dir, "hostnames"))


def dns_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    obs, current = _sightings_and_current(spark, data_dir)
    return inv.dns_audit(obs, current, read_table(spark, data_dir, "hostnames"))


def dual_stack_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.dual_stack_hosts(ptrk.build_history(spark, data_dir))


def unanswered_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.unanswered_targets(dec.addressed_frames(landed_frames(spark, data_dir)))


def binding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflicts in the landed frames and the short full-rate captures, taken together."""
    seen = [dec.observations_with_duplicates(dec.cut_frames(read_table(spark, data_dir, name), DEFAULT_SNAPLEN)).withColumn("capture", F.lit(name))
            for name in ("frames", "trace_frames")]
    return inv.binding_conflicts(seen[0].unionByName(seen[1]).checkpoint())


def archive_frames(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land the frames in the archive at ``path`` (a new one by default) and describe what it holds."""
    path = path or f"{job_dir(spark, 'archive')}/frames"
    archive.archive_frames(read_table(spark, data_dir, "frames"), path)
    return archive.archive_summary(archive.read_archive(spark, path))


def subnet_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How full each IPv4 network was on each day, from the built history."""
    return inv.subnet_occupancy(ptrk.build_history(spark, data_dir))
