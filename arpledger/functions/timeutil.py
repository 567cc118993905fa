"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpledger.config import MICROS_PER_SECOND, SECONDS_PER_DAY


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("long")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def utc_hour(ts: Column) -> Column:
    us = F.unix_micros(ts)
    hour_us = 3600 * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(us / F.lit(hour_us)).cast("long") * F.lit(hour_us))


def utc_text_from_seconds(sec: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC for whole epoch seconds."""
    days = F.floor(sec / F.lit(SECONDS_PER_DAY)).cast("int")
    rest = sec - days.cast("long") * F.lit(SECONDS_PER_DAY)
    return F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit(" "),
        F.format_string("%02d:%02d:%02d", (rest / 3600).cast("int"), ((rest % 3600) / 60).cast("int"), (rest % 60).cast("int")),
    )


def utc_text(ts: Column) -> Column:
    return utc_text_from_seconds(epoch_seconds(ts))


def timestamp_from_parts(sec: Column, usec: Column) -> Column:
    """Lossless timestamp from epoch seconds and microseconds."""
    return F.timestamp_micros(sec * F.lit(MICROS_PER_SECOND) + usec.cast("long"))
