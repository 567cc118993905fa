"""Jobs over stored binding history and user lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import job_dir
from arpledger.operators import history as hist
from arpledger.operators import reports as rep
from arpledger.operators import filters
from arpledger.plans.frames import landed_frames
from arpledger.plans.registry import build_registry
from arpledger.plans.tracking import sightings
from arpledger.schemas import MERGED_HISTORY
from arpledger.sources import snapshots
from arpledger.sources.buckets import BucketTable
from arpledger.sources.tables import read_table

# Default reference times of the retention jobs, in epoch seconds (UTC).
EXPIRE_AS_OF = 1772409600      # 2026-03-02 00:00:00
REFRESH_AS_OF = 1776297600     # 2026-04-16 00:00:00


def read_history(spark: SparkSession, data_dir: str, ifname: str | None = None) -> DataFrame:
    return hist.read_history(read_table(spark, data_dir, "ipmap"), ifname)


def current_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.current_bindings(read_table(spark, data_dir, "ipmap")).drop("sec", "usec")


def expire_history(spark: SparkSession, data_dir: str, as_of: int = EXPIRE_AS_OF, out_root: str | None = None) -> DataFrame:
    """Drop rows not refreshed within retention; the kept rows are written as a new snapshot."""
    kept = hist.expire_history(read_table(spark, data_dir, "ipmap"), read_table(spark, data_dir, "monitors"), as_of)
    root = out_root or job_dir(spark, "history")
    path = snapshots.publish(kept, root, ["ifname"])
    return spark.read.schema(kept.schema).parquet(path).select("ifname", "iptype", "ipaddr", "hwaddr", "sec", "usec", "utime")


def validate_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine stored rows that break the store's invariants; clean rows are written apart."""
    checked = hist.validate_history(read_table(spark, data_dir, "ipmap")).checkpoint()
    root = out_root or job_dir(spark, "validated")
    snapshots.publish(checked.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    snapshots.publish(checked.where(F.col("reason").isNull()).drop("reason", "copies"), f"{root}/clean", ["ifname"])
    return checked.where(F.col("reason").isNotNull())


def classify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.classify_addresses(read_table(spark, data_dir, "lookups"))


def lookup_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.lookup_current(read_table(spark, data_dir, "lookups"), read_table(spark, data_dir, "ipmap"))


def select_history(spark: SparkSession, data_dir: str) -> DataFrame:
    sel = hist.select_history(read_table(spark, data_dir, "lookups"), read_table(spark, data_dir, "ipmap"))
    return sel.select("lookup_id", "ifname", "iptype", "ipaddr", "hwaddr", "sec", "usec", "utime")


def _report_inputs(spark: SparkSession, data_dir: str):
    sel = hist.select_history(read_table(spark, data_dir, "lookups"), read_table(spark, data_dir, "ipmap"))
    return sel, build_registry(spark, data_dir), read_table(spark, data_dir, "hostnames")


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.history_report(*_report_inputs(spark, data_dir))


def current_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.current_report(*_report_inputs(spark, data_dir))


def answer_lookups(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each lookup's full or current report by its show-all flag.

    Over-long addresses are recorded as errors, and the report text of every
    lookup is written as its own folder of lines.
    """
    lookups = read_table(spark, data_dir, "lookups")
    sel, registry, hostnames = _report_inputs(spark, data_dir)
    full = rep.history_report(sel.where("show_all"), registry, hostnames)
    cur = rep.current_report(sel.where(~F.col("show_all")), registry, hostnames)
    answers = full.unionByName(cur).checkpoint()
    root = out_root or job_dir(spark, "answers")
    errors = hist.lookup_requests(lookups).where(F.col("mode") == "error").select(
        "lookup_id", "ifname", "addr", F.lit("address longer than 46 characters").alias("error"))
    snapshots.publish(errors, f"{root}/errors")
    rep.write_report_text(rep.report_lines(answers), f"{root}/reports")
    return answers


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.report_lines(answer_lookups(spark, data_dir))


def history_table(spark: SparkSession, root: str) -> BucketTable:
    """The history kept by interface and address bucket at ``root``."""
    return BucketTable(spark, root, MERGED_HISTORY, hist.KEY)


def merge_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the landed frames' sightings to stored history, as a new version of it.

    The history at ``out_root`` is continued; where there is none yet, it begins with the landed
    ``ipmap`` table, which stays as it is.  All frames count as newer than that history, so each
    delivery should be merged once.
    """
    table, obs = history_table(spark, out_root or job_dir(spark, "history")), sightings(spark, data_dir)
    if table.exists():
        return hist.merge_into(table, obs)
    table.publish(hist.merge_history(read_table(spark, data_dir, "ipmap"), obs), [])
    return table.read()


def refresh_stored_history(spark: SparkSession, data_dir: str, as_of: int = REFRESH_AS_OF,
                           out_root: str | None = None) -> DataFrame:
    """Merge the filtered frames' sightings into stored history, then apply retention.

    The new snapshot is written to a fresh version folder; the input is never
    overwritten, and a rerun computes the same rows.
    """
    from arpledger.operators import tracking as trk
    frames = filters.scope_filter(filters.discovery_filter(landed_frames(spark, data_dir)),
                                  read_table(spark, data_dir, "scope_rules"))
    obs = sightings(spark, data_dir, frames)
    merged = hist.merge_history(read_table(spark, data_dir, "ipmap"), obs)
    kept = trk.with_days(merged, read_table(spark, data_dir, "monitors"))
    kept = kept.where(F.col("utime") > F.lit(as_of) - F.col("days") * 86400).drop("days")
    root = out_root or job_dir(spark, "history")
    path = snapshots.publish(kept, root, ["ifname"])
    return spark.read.schema(kept.schema).parquet(path).select("ifname", "iptype", "ipaddr", "hwaddr", "first_seen", "seq", "utime", "stored")


def device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.device_groups(read_table(spark, data_dir, "ipmap"))


# Reference SQL (DuckDB, tables as views) stating what these jobs return.
READ_HISTORY_SQL = """
SELECT ifname, iptype, ipaddr, hwaddr, make_timestamp(sec * 1000000 + usec) AS first_seen, utime FROM ipmap
"""

CURRENT_BINDINGS_SQL = """
SELECT ifname, iptype, ipaddr, hwaddr, make_timestamp(sec * 1000000 + usec) AS first_seen, utime
FROM (SELECT *, row_number() OVER (PARTITION BY ifname, iptype, ipaddr
                                   ORDER BY sec DESC, usec DESC, hwaddr DESC, utime DESC) AS rn FROM ipmap)
WHERE rn = 1
"""

EXPIRE_HISTORY_SQL = """
SELECT i.ifname, i.iptype, i.ipaddr, i.hwaddr, i.sec, i.usec, i.utime
FROM ipmap i LEFT JOIN monitors m ON i.ifname = m.ifname
WHERE i.utime > 1772409600 - coalesce(m.delete_days, 30) * 86400
"""
