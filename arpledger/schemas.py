"""Declared schemas of the landed tables and of the tables the jobs produce."""

from pyspark.sql import types as T

FRAMES = T.StructType([
    T.StructField("ifname", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("wire_len", T.IntegerType()),
    T.StructField("frame", T.BinaryType()),
])

CAPTURE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

OUI_LINES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

IPMAP = T.StructType([
    T.StructField("ifname", T.StringType()),
    T.StructField("iptype", T.IntegerType()),
    T.StructField("ipaddr", T.StringType()),
    T.StructField("hwaddr", T.StringType()),
    T.StructField("sec", T.LongType()),
    T.StructField("usec", T.IntegerType()),
    T.StructField("utime", T.LongType()),
])

HOSTNAMES = T.StructType([
    T.StructField("ipaddr", T.StringType()),
    T.StructField("hostname", T.StringType()),
])

LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("ifname", T.StringType()),
    T.StructField("addr", T.StringType()),
    T.StructField("family", T.IntegerType()),
    T.StructField("show_all", T.BooleanType()),
    T.StructField("asked_at", T.TimestampType()),
])

SCOPE_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("ifname", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("direction", T.StringType()),
])

MONITORS = T.StructType([
    T.StructField("ifname", T.StringType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("delete_days", T.IntegerType()),
    T.StructField("snaplen", T.IntegerType()),
    T.StructField("promisc", T.BooleanType()),
    T.StructField("notify", T.BooleanType()),
])

TABLES = {
    "frames": FRAMES,
    "trace_frames": FRAMES,
    "capture_files": CAPTURE_FILES,
    "oui_lines": OUI_LINES,
    "ipmap": IPMAP,
    "hostnames": HOSTNAMES,
    "lookups": LOOKUPS,
    "scope_rules": SCOPE_RULES,
    "monitors": MONITORS,
}

# Binding history as the batch jobs produce it.
HISTORY = T.StructType([
    T.StructField("ifname", T.StringType()),
    T.StructField("iptype", T.IntegerType()),
    T.StructField("ipaddr", T.StringType()),
    T.StructField("hwaddr", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("utime", T.LongType()),
    T.StructField("survives", T.BooleanType()),
])

# Rows the stream trackers emit: one per new, changed or refreshed binding.
TRACK_EVENTS = T.StructType([
    T.StructField("ifname", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("iptype", T.IntegerType()),
    T.StructField("ipaddr", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("hwaddr", T.StringType()),
    T.StructField("old_hwaddr", T.StringType()),
    T.StructField("utime", T.LongType()),
])

# Stored history after new sightings were merged into it.
MERGED_HISTORY = T.StructType([
    T.StructField("ifname", T.StringType()),
    T.StructField("iptype", T.IntegerType()),
    T.StructField("ipaddr", T.StringType()),
    T.StructField("hwaddr", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("utime", T.LongType()),
    T.StructField("stored", T.BooleanType()),
])
