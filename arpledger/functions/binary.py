"""Byte access into a frame.

Every field is cut from the frame's bytes, which takes the same time wherever it lies, and only
the cut is turned into text.  So decoding stays in built-in, code-generated expressions.
Positions are 1-based byte positions, as in the protocol tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F


def cut(frame: Column, pos, count: int) -> Column:
    """``count`` bytes starting at byte ``pos`` (an int or a Column); fewer at the frame's end."""
    return F.substring(frame, pos, count) if isinstance(pos, int) else frame.substr(pos, F.lit(count))


def hex_bytes(frame: Column, pos, count: int) -> Column:
    """Lower-case hex text of ``count`` bytes starting at byte ``pos`` (an int or a Column)."""
    return F.lower(F.hex(cut(frame, pos, count)))


def has_bytes(frame: Column, pos: int, *values: str) -> Column:
    """Whether one of ``values`` (hex text) stands at byte ``pos``."""
    found = [cut(frame, pos, len(value) // 2) == F.lit(bytes.fromhex(value)) for value in values]
    return functools.reduce(Column.__or__, found)


def uint(frame: Column, pos, count: int = 1) -> Column:
    """Unsigned big-endian integer of ``count`` bytes at ``pos``; null past the end."""
    return F.conv(F.hex(cut(frame, pos, count)), 16, 10).cast("long")


def mac_text(frame: Column, pos: int) -> Column:
    """Six bytes at ``pos`` as 17-character lower-case colon-separated hex."""
    return F.lower(F.concat_ws(":", *[F.hex(cut(frame, pos + i, 1)) for i in range(6)]))


def ipv4_text(frame: Column, pos: int) -> Column:
    """Four bytes at ``pos`` as a dotted quad without leading zeros."""
    return F.concat_ws(".", *[F.conv(F.hex(cut(frame, pos + i, 1)), 16, 10) for i in range(4)])


def is_zero(frame: Column, pos: int, count: int) -> Column:
    return has_bytes(frame, pos, "00" * count)
