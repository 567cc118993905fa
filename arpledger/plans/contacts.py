"""Jobs on who asks for whom: contacts, what spreads along them, and scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import DEFAULT_SNAPLEN
from arpledger.operators import contacts as con
from arpledger.operators import decode as dec
from arpledger.plans.analytics import spoofing_suspects
from arpledger.plans.frames import landed_frames
from arpledger.sources.tables import read_table


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return con.contacts(dec.addressed_frames(landed_frames(spark, data_dir)))


def contact_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which device asked for which, by who held the requested address at that moment."""
    return con.contact_map(_contacts(spark, data_dir))


def incident_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that the sources of spoofed frames may have reached since, and how early."""
    suspects = spoofing_suspects(spark, data_dir).select(F.col("eth_src").alias("hwaddr"), F.col("first_seen").alias("since"))
    return con.incident_reach(_contacts(spark, data_dir), suspects)


def address_scans(spark: SparkSession, data_dir: str, seconds: int = con.SCAN_SECONDS, targets: int = con.SCAN_TARGETS) -> DataFrame:
    """Scanning devices in the landed frames and the short full-rate captures, taken together."""
    seen = [dec.addressed_frames(dec.cut_frames(read_table(spark, data_dir, name), DEFAULT_SNAPLEN)) for name in ("frames", "trace_frames")]
    return con.address_scans(seen[0].unionByName(seen[1]).where("asks and target_ip != src_ip"), seconds, targets)
