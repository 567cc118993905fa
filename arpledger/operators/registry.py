"""IEEE MAC-assignment registry: parse, deduplicate and complete the vendor table.

The three IEEE CSV files (MA-L 24-bit, MA-M 28-bit, MA-S 36-bit blocks) land
as one row per line.  A line counts only if it has the assignment shape the
query tool was built around; the organisation is cleaned the same way so
vendor strings match.  The registry is small and bounded by the IEEE
assignment space in use (tens of thousands of rows), which is why the
vendor join broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File name of each IEEE registry and the tier its rows belong to.
SOURCE_TIERS = {"ma_l.csv": "ma_l", "ma_m.csv": "ma_m", "ma_s.csv": "ma_s"}
# A counted line: MA-L/M/S registry, assignment, then a quoted organisation or
# an unquoted one followed by a comma.  A doubled quote ends a quoted org early.
LINE_PATTERN = r'^MA-[LMS][^,]*,([^,]*),(?:"([^"]*)"|(?!")([^,]*),)'
# Organisation names are cut to this many characters.
ORG_MAX_CHARS = 128
# Locally administered MACs: second hex digit of the first octet.
PRIVATE_DIGITS = ["2", "6", "a", "e"]
PRIVATE_ORG = "(private)"
UNKNOWN_ORG = "(unknown)"
# Prefix length in characters that each tier is matched on (longest first).
TIER_PREFIX_CHARS = [("ma_s", 13), ("ma_m", 10), ("ma_l", 8)]


def _parsed(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    counted = line.rlike(LINE_PATTERN)
    assignment = F.regexp_extract(line, LINE_PATTERN, 1)
    quoted = F.regexp_extract(line, LINE_PATTERN, 2)
    org = F.when(F.regexp_extract(line, r'^MA-[LMS][^,]*,[^,]*,(")', 1) == '"', quoted).otherwise(
        F.regexp_extract(line, LINE_PATTERN, 3))
    length = F.length(assignment)
    prefix = F.when(length.isin(6, 7, 9), F.regexp_replace(F.lower(assignment), r"(..)(?!$)", "$1:"))
    return lines.select(
        "source", "line_no", "line",
        F.element_at(F.create_map(*[x for kv in SOURCE_TIERS.items() for x in map(F.lit, kv)]), F.col("source")).alias("tier"),
        counted.alias("_counted"),
        length.alias("_len"),
        prefix.alias("prefix"),
        F.substring(F.translate(org, "'", "`"), 1, ORG_MAX_CHARS).alias("org"),
    )


def load_registry(lines: DataFrame) -> DataFrame:
    """Parse counted lines into ``(source, line_no, tier, prefix, org)``.

    Any counted line whose assignment is not 6, 7 or 9 characters fails the
    whole job: the error is raised inside the scan, so nothing is produced.
    """
    df = _parsed(lines).where("_counted")
    # In a filter, so that the check also runs when nobody reads the prefix.
    good = F.when(F.col("prefix").isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("registry line with an assignment of bad length: "),
                               F.col("source"), F.lit(":"), F.col("line_no").cast("string"))).cast("boolean"))
    return df.where(good).where(F.col("tier").isNotNull()).select("source", "line_no", "tier", "prefix", "org")


def registry_rejects(lines: DataFrame) -> DataFrame:
    """Lines the loader does not use, or whose value a later line of the same file replaces."""
    df = _parsed(lines)
    starts = F.col("line").startswith("MA-L") | F.col("line").startswith("MA-M") | F.col("line").startswith("MA-S")
    replaced = (
        df.where(F.col("_counted") & F.col("prefix").isNotNull())
        .groupBy("source", "prefix").agg(F.max("line_no").alias("_last"))
    )
    base = df.join(replaced, ["source", "prefix"], "left")
    reason = (
        F.when(~starts, F.lit("not_assignment"))
        .when(~F.col("_counted"), F.lit("unparsed"))
        .when(F.col("prefix").isNull(), F.lit("bad_length"))
        .when(F.col("line_no") < F.col("_last"), F.lit("replaced"))
    )
    return base.select("source", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def dedupe_registry(rows: DataFrame) -> DataFrame:
    """One organisation per ``(tier, prefix)``: the last line of the file wins."""
    return rows.groupBy("tier", "prefix").agg(F.max_by("org", "line_no").alias("org"))


def private_rows(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("tier", "prefix", "org")])
    return spark.createDataFrame([("ma_u", d, PRIVATE_ORG) for d in PRIVATE_DIGITS], schema)


def build_registry(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The full vendor registry: three deduplicated tiers plus the ``(private)`` rows."""
    return dedupe_registry(load_registry(lines)).unionByName(private_rows(spark))


def with_vendor(df: DataFrame, registry: DataFrame, mac_col: str = "hwaddr", out: str = "org") -> DataFrame:
    """Longest-prefix vendor match of ``mac_col`` (compared lower-cased).

    MA-S on the first 13 characters, else MA-M on 10, else MA-L on 8, else the
    private tier on the second character, else ``(unknown)``.  Each tier is a
    broadcast hash join, so the probed table is never shuffled.
    """
    h = F.lower(F.col(mac_col))
    names = []
    for tier, chars in TIER_PREFIX_CHARS + [("ma_u", None)]:
        p, o = f"_vp_{tier}", f"_vo_{tier}"
        side = registry.where(F.col("tier") == tier).select(F.col("prefix").alias(p), F.col("org").alias(o))
        key = F.substring(h, 2, 1) if chars is None else F.substring(h, 1, chars)
        df = df.join(F.broadcast(side), key == F.col(p), "left").drop(p)
        names.append(o)
    return df.withColumn(out, F.coalesce(*[F.col(n) for n in names], F.lit(UNKNOWN_ORG))).drop(*names)
