import datetime as dt

from arpledger.schemas import FRAMES

EPOCH = 1704067200  # 2024-01-01 00:00:00 UTC, origin of the hand-written timelines


def ts(seconds, micros=0):
    return dt.datetime.fromtimestamp(EPOCH + seconds, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def frames_df(spark, rows):
    """rows: (ifname, seq, seconds, frame bytes)."""
    return spark.createDataFrame([(i, s, ts(t), len(f), f) for i, s, t, f in rows], FRAMES)
