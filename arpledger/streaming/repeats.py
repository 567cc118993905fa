"""Count each frame of a stream once, however often and in whatever order it lands.

The seq numbers seen on an interface are kept as merged ranges.  They run on without gaps once
all frames have landed, so the state grows with the gaps and not with the frames.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

# Frames of an interface whose ranges are kept together; a busy interface is spread over tasks.
BLOCK = 1 << 20
COUNTS = "ifname string, reason string, frames bigint"
SIGHTINGS = "ifname string, us bigint, ipaddr string, hwaddr string"


def add_to_ranges(ranges: np.ndarray, seqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the distinct ``seqs`` no range holds, and the ranges (first, last) with them, merged where they touch."""
    at = np.searchsorted(ranges[:, 0], seqs, "right") - 1
    new = (at < 0) | (seqs > ranges[np.maximum(at, 0), 1]) if len(ranges) else np.ones(len(seqs), bool)
    both = np.concatenate([ranges, np.stack([seqs[new]] * 2, axis=1)])
    both = both[np.argsort(both[:, 0])]
    begins = np.flatnonzero(np.r_[True, both[1:, 0] > both[:-1, 1] + 1])
    return new, np.stack([both[begins, 0], both[np.r_[begins[1:], len(both)] - 1, 1]], axis=1)


class SeenFrames(StatefulProcessor):
    """Counts new frames by reason."""

    def init(self, handle) -> None:
        self.ranges = handle.getValueState("ranges", "ranges binary")

    def first_landed(self, rows) -> pd.DataFrame:
        """The frames that have not landed before, once each."""
        found = pd.concat(rows).drop_duplicates("seq")
        ranges = np.frombuffer(self.ranges.get()[0], np.int64).reshape(-1, 2) if self.ranges.exists() else np.empty((0, 2), np.int64)
        new, ranges = add_to_ranges(ranges, found.seq.to_numpy())
        self.ranges.update((ranges.tobytes(),))
        return found[new]

    def handleInputRows(self, key, rows, timerValues):
        counts = self.first_landed(rows).groupby("reason").size()
        yield pd.DataFrame({"ifname": key[0], "reason": counts.index, "frames": counts.to_numpy()})

    def close(self) -> None:
        pass


class NewSightings(SeenFrames):
    """Hands on new frames that were accepted."""

    def handleInputRows(self, key, rows, timerValues):
        new = self.first_landed(rows)
        yield new.loc[new.hwaddr.notna(), ["ifname", "us", "ipaddr", "hwaddr"]]


def _by_block(frames: DataFrame, *columns: str):
    return frames.select("ifname", F.floor(F.col("seq") / BLOCK).alias("block"), "seq", *columns).groupBy("ifname", "block")


def count_reasons(frames: DataFrame) -> DataFrame:
    """Counts ``(ifname, reason, frames)`` to add per batch, from all frames of a stream (ifname, seq, reason or null)."""
    return _by_block(frames, "reason").transformWithStateInPandas(SeenFrames(), COUNTS, "Append", "None")


def new_sightings(frames: DataFrame) -> DataFrame:
    """Each sighting once, from all frames of a stream (ifname, seq, us, ipaddr, hwaddr or null where refused)."""
    return _by_block(frames, "us", "ipaddr", "hwaddr").transformWithStateInPandas(NewSightings(), SIGHTINGS, "Append", "None")
