"""Vendor-registry jobs: parse the IEEE files, publish the registry, look vendors up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import job_dir
from arpledger.operators import decode as dec
from arpledger.operators import registry as reg
from arpledger.operators.enrich import with_hostname as _with_hostname
from arpledger.plans.frames import landed_frames
from arpledger.sources import snapshots
from arpledger.sources.tables import read_table


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.load_registry(read_table(spark, data_dir, "oui_lines"))


def dedupe_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.dedupe_registry(load_registry(spark, data_dir))


def build_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.build_registry(spark, read_table(spark, data_dir, "oui_lines"))


def registry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_rejects(read_table(spark, data_dir, "oui_lines"))


def publish_registry(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Rebuild the registry from landed IEEE lines and publish it as a new version.

    Fails, publishing nothing, when one of the three files is missing or a
    counted line has an assignment of bad length; the previous version stays
    the one readers get.
    """
    present = {r[0] for r in lines.select("source").distinct().collect()}
    missing = sorted(set(reg.SOURCE_TIERS) - present)
    if missing:
        raise FileNotFoundError(f"registry files missing: {', '.join(missing)}")
    return snapshots.publish(reg.build_registry(spark, lines), root)


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete registry under ``root``; fails clearly when none was published."""
    try:
        path = snapshots.latest_version(spark, root)
    except FileNotFoundError as err:
        raise FileNotFoundError(f"no vendor registry has been published under {root}") from err
    return spark.read.schema("tier string, prefix string, org string").parquet(path)


def update_vendor_db(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or job_dir(spark, "registry")
    publish_registry(spark, read_table(spark, data_dir, "oui_lines"), root)
    return read_registry(spark, root)


def with_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    macs = read_table(spark, data_dir, "ipmap").select("hwaddr").distinct()
    return reg.with_vendor(macs, build_registry(spark, data_dir), "hwaddr", "org")


def with_hostname(spark: SparkSession, data_dir: str) -> DataFrame:
    addrs = read_table(spark, data_dir, "ipmap").select("ipaddr").distinct()
    return _with_hostname(addrs, read_table(spark, data_dir, "hostnames"), "ipaddr", "hostname")


def vendor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation for each typed lookup text, unvalidated, so a bare prefix resolves."""
    lk = read_table(spark, data_dir, "lookups").where(F.col("addr").isNotNull())
    lk = lk.withColumn("_t", F.lower(F.regexp_replace("addr", r"^\s+|\s+$", "")))
    out = reg.with_vendor(lk, build_registry(spark, data_dir), "_t", "org")
    return out.select("lookup_id", "addr", "org")


def vendor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and sightings of each vendor per interface.

    Sightings are first counted per (interface, MAC) with map-side partial
    aggregation, so the vendor join runs on distinct MACs only.
    """
    obs = dec.observations(landed_frames(spark, data_dir))
    per_mac = obs.groupBy("ifname", "hwaddr").agg(F.count(F.lit(1)).alias("n"))
    named = reg.with_vendor(per_mac, build_registry(spark, data_dir), "hwaddr", "org")
    return named.groupBy("ifname", "org").agg(F.count(F.lit(1)).alias("macs"), F.sum("n").alias("observations"))


# Reference SQL (DuckDB, tables as views) stating what these jobs return.
LOAD_REGISTRY_SQL = """
WITH m AS (
  SELECT source, line_no,
         regexp_matches(line, '^MA-[LMS][^,]*,[^,]*,("[^"]*"|([^",][^,]*)?,)') AS counted,
         lower(regexp_extract(line, '^MA-[LMS][^,]*,([^,]*),', 1)) AS a,
         CASE WHEN regexp_matches(line, '^MA-[LMS][^,]*,[^,]*,"')
              THEN regexp_extract(line, '^MA-[LMS][^,]*,[^,]*,"([^"]*)"', 1)
              ELSE regexp_extract(line, '^MA-[LMS][^,]*,[^,]*,([^,]*),', 1) END AS org
  FROM oui_lines)
SELECT source, line_no,
       CASE source WHEN 'ma_l.csv' THEN 'ma_l' WHEN 'ma_m.csv' THEN 'ma_m' ELSE 'ma_s' END AS tier,
       CASE length(a)
         WHEN 6 THEN substr(a, 1, 2) || ':' || substr(a, 3, 2) || ':' || substr(a, 5, 2)
         WHEN 7 THEN substr(a, 1, 2) || ':' || substr(a, 3, 2) || ':' || substr(a, 5, 2) || ':' || substr(a, 7, 1)
         WHEN 9 THEN substr(a, 1, 2) || ':' || substr(a, 3, 2) || ':' || substr(a, 5, 2) || ':' || substr(a, 7, 2)
                     || ':' || substr(a, 9, 1)
       END AS prefix,
       substr(replace(org, '''', '`'), 1, 128) AS org
FROM m WHERE counted AND source IN ('ma_l.csv', 'ma_m.csv', 'ma_s.csv')
"""

DEDUPE_REGISTRY_SQL = f"""
SELECT tier, prefix, arg_max(org, line_no) AS org FROM ({LOAD_REGISTRY_SQL}) GROUP BY tier, prefix
"""

BUILD_REGISTRY_SQL = f"""
{DEDUPE_REGISTRY_SQL}
UNION ALL SELECT 'ma_u', '2', '(private)'
UNION ALL SELECT 'ma_u', '6', '(private)'
UNION ALL SELECT 'ma_u', 'a', '(private)'
UNION ALL SELECT 'ma_u', 'e', '(private)'
"""

REGISTRY_REJECTS_SQL = """
WITH m AS (
  SELECT source, line_no,
         regexp_matches(line, '^MA-[LMS]') AS starts,
         regexp_matches(line, '^MA-[LMS][^,]*,[^,]*,("[^"]*"|([^",][^,]*)?,)') AS counted,
         lower(regexp_extract(line, '^MA-[LMS][^,]*,([^,]*),', 1)) AS a
  FROM oui_lines),
p AS (SELECT *, CASE WHEN counted AND length(a) IN (6, 7, 9) THEN a END AS pa FROM m),
last AS (SELECT source, pa, max(line_no) AS last_line FROM p WHERE pa IS NOT NULL GROUP BY source, pa),
r AS (
  SELECT p.source, p.line_no,
         CASE WHEN NOT p.starts THEN 'not_assignment' WHEN NOT p.counted THEN 'unparsed'
              WHEN p.pa IS NULL THEN 'bad_length' WHEN p.line_no < last.last_line THEN 'replaced' END AS reason
  FROM p LEFT JOIN last ON p.source = last.source AND p.pa = last.pa)
SELECT source, line_no, reason FROM r WHERE reason IS NOT NULL
"""

WITH_VENDOR_SQL = f"""
WITH reg AS ({BUILD_REGISTRY_SQL}), m AS (SELECT DISTINCT hwaddr, lower(hwaddr) AS h FROM ipmap)
SELECT m.hwaddr, coalesce(s.org, mm.org, l.org, u.org, '(unknown)') AS org
FROM m
LEFT JOIN reg s ON s.tier = 'ma_s' AND s.prefix = substr(m.h, 1, 13)
LEFT JOIN reg mm ON mm.tier = 'ma_m' AND mm.prefix = substr(m.h, 1, 10)
LEFT JOIN reg l ON l.tier = 'ma_l' AND l.prefix = substr(m.h, 1, 8)
LEFT JOIN reg u ON u.tier = 'ma_u' AND u.prefix = substr(m.h, 2, 1)
"""

VENDOR_LOOKUP_SQL = f"""
WITH reg AS ({BUILD_REGISTRY_SQL}),
k AS (SELECT lookup_id, addr, lower(regexp_replace(addr, '^\\s+|\\s+$', '', 'g')) AS t FROM lookups WHERE addr IS NOT NULL)
SELECT k.lookup_id, k.addr, coalesce(s.org, mm.org, l.org, u.org, '(unknown)') AS org
FROM k
LEFT JOIN reg s ON s.tier = 'ma_s' AND s.prefix = substr(k.t, 1, 13)
LEFT JOIN reg mm ON mm.tier = 'ma_m' AND mm.prefix = substr(k.t, 1, 10)
LEFT JOIN reg l ON l.tier = 'ma_l' AND l.prefix = substr(k.t, 1, 8)
LEFT JOIN reg u ON u.tier = 'ma_u' AND u.prefix = substr(k.t, 2, 1)
"""
