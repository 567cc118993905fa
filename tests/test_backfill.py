"""Day-sliced backfill, stopped and resumed, equals one pass over all frames."""

import struct

from pyspark.sql import functions as F

from arpledger.plans import backfill, tracking
from arpledger.schemas import MONITORS
from helpers import frames_df

HEAD = bytes.fromhex("ffffffffffff")


def arp(mac6: bytes, ip4: bytes) -> bytes:
    return HEAD + mac6 + bytes.fromhex("0806000108000604" "0001") + mac6 + ip4 + bytes(6) + bytes.fromhex("c0000201")


def test_backfill_resumes_and_takes_in_new_days_and_late_frames(spark, tmp_path):
    macs = [bytes.fromhex(h) for h in ("00000c000001", "00000c000002", "0255da000003")]
    rows = []
    seq = 0
    for day in range(5):
        for k in range(30):
            seq += 1
            t = day * 86400 + k * 2900 + (seq % 7) * 13
            ip = struct.pack(">I", 0xC0000200 + (seq % 4) + 1)
            mac = macs[(seq // 11 + day) % 3]
            rows.append(("eth0", seq, t, arp(mac, ip)))
    rows.append(("eth0", 5, 4 * 2900, rows[4][3]))  # a repeated delivery
    # Landed later: a new day, another interface, and a frame two days late that splits a run.
    late = [("eth0", 200 + k, 5 * 86400 + k * 9000, rows[k][3]) for k in range(8)]
    late += [("eth1", 1, 86400 * 4, rows[0][3]), ("eth0", 300, 3 * 86400 + 20000, arp(bytes.fromhex("00000c0000ff"), rows[0][3][28:32]))]
    data = tmp_path / "landing"
    frames_df(spark, rows).write.parquet(str(data / "frames.parquet"))
    monitors = spark.createDataFrame([("eth0", "sensor", 1, 128, False, True)], MONITORS)
    monitors.write.parquet(str(data / "monitors.parquet"))
    root = str(tmp_path / "run")

    stopped = backfill.backfill_history(spark, str(data), run_root=root, stop_after=2)
    assert {r.complete for r in stopped.collect()} == {False}
    old = backfill.backfill_history(spark, str(data), run_root=root).collect()
    whole = tracking.build_history(spark, str(data)).collect()
    assert sorted(map(tuple, old)) == sorted(map(tuple, whole))
    assert len(whole) > 5

    frames_df(spark, late).write.mode("append").parquet(str(data / "frames.parquet"))
    changes = backfill.continue_backfill(spark, frames_df(spark, late).withColumn("caplen", F.length("frame")), monitors, root).collect()
    new = tracking.build_history(spark, str(data)).collect()
    state = {(r.ifname, r.seq): r.asDict() for r in old}
    for r in changes:
        row = r.asDict()
        change = row.pop("change")
        assert ((r.ifname, r.seq) in state) == (change != "added")
        if change == "removed":
            del state[r.ifname, r.seq]
        else:
            state[r.ifname, r.seq] = row
    assert state == {(r.ifname, r.seq): r.asDict() for r in new}
    assert {r.change for r in changes} >= {"added", "updated"}
    again = backfill.backfill_history(spark, str(data), run_root=root).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, new))


def test_a_further_day_takes_few_jobs(spark, tmp_path):
    context, jobs = spark.sparkContext, []
    monitors = spark.createDataFrame([("eth0", "sensor", 1, 128, False, True)], MONITORS)
    for days in (1, 4):
        rows = [("eth0", day + 1, day * 86400, arp(bytes.fromhex("00000c000001"), bytes([192, 0, 2, 1]))) for day in range(days)]
        frames, root = frames_df(spark, rows).withColumn("caplen", F.length("frame")), str(tmp_path / f"run{days}")
        backfill.take_in(spark, frames, root)
        context.setJobGroup(root, "history")
        assert backfill.extend_history(spark, monitors, root).count() == 1
        jobs.append(len(context.statusTracker().getJobIdsForGroup(root)))
        context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] <= 3 * 10
