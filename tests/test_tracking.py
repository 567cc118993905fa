"""Tracking on hand-written timelines: changes, the 8-hour throttle and retention sweeps."""

import random

import pytest
from pyspark.sql import functions as F

from arpledger.operators import tracking as trk
from arpledger.operators import history as hist
from arpledger.schemas import MONITORS
from helpers import ts

A, B = "00:00:0c:12:34:56", "00:55:da:51:23:45"


def obs_df(spark, rows, ip="192.0.2.10"):
    """rows: (seq, seconds, mac)."""
    return spark.createDataFrame([("eth0", s, ts(t), 4, ip, m) for s, t, m in rows],
                                 "ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, hwaddr string")


def monitors(spark, days):
    return spark.createDataFrame([("eth0", "sensor", days, 128, False, True)], MONITORS)


TIMELINE = [(1, 0, A), (2, 28799, A), (3, 28800, A), (4, 50000, A), (5, 60000, B), (6, 70000, A)]


def test_changes_and_heartbeats(spark):
    obs = obs_df(spark, TIMELINE + [(2, 28799, A)])  # a repeated delivery
    ch = sorted((r.seq, r.old_hwaddr, r.new_hwaddr) for r in trk.detect_changes(obs, bucket_seconds=600).collect())
    assert ch == [(1, "(none)", A), (5, A, B), (6, B, A)]
    hb = sorted((r.seq, r.utime - 1704067200) for r in trk.heartbeats(obs, bucket_seconds=600).collect())
    assert hb == [(1, 0), (3, 28800), (5, 60000), (6, 70000)]


def test_history_runs_and_ages(spark):
    obs = obs_df(spark, TIMELINE)
    runs = trk.build_history(obs, obs.select("ifname", "seq", "ts"), monitors(spark, 30), bucket_seconds=600)
    got = sorted((r.seq, r.hwaddr, r.utime - 1704067200, r.survives) for r in runs.collect())
    assert got == [(1, A, 28800, True), (5, B, 60000, True), (6, A, 70000, True)]


def test_late_sighting_is_placed_by_time(spark):
    obs = obs_df(spark, TIMELINE + [(7, 65000, B)])
    runs = trk.history_runs(obs, expiry=None, bucket_seconds=600)
    assert sorted(r.seq for r in runs.collect()) == [1, 5, 6]


def _retention(spark, rows, expiry):
    obs = spark.createDataFrame([("eth0", s, ts(t), 4, ip, "00:00:0c:00:00:01") for s, t, ip in rows],
                                "ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, hwaddr string")
    if expiry == "sweep":
        runs = trk.build_history(obs, obs.select("ifname", "seq", "ts"), monitors(spark, 1), bucket_seconds=600)
    else:
        runs = trk.build_history_eager(obs, monitors(spark, 1), bucket_seconds=600)
    return sorted(r.seq for r in runs.where(F.col("ipaddr") == "10.0.0.1").collect())


def test_retention_sweeps(spark):
    x, y = "10.0.0.1", "10.0.0.2"
    assert _retention(spark, [(1, 0, x), (2, 100000, x)], "sweep") == [1]
    assert _retention(spark, [(1, 0, x), (2, 100000, x)], "eager") == [1, 2]
    assert _retention(spark, [(1, 0, x), (2, 86400, y), (3, 100000, x)], "sweep") == [1, 3]
    assert _retention(spark, [(1, 0, x), (2, 86399, y), (3, 100000, x)], "sweep") == [1]
    assert _retention(spark, [(1, 0, x), (2, 86399, y), (3, 100000, x)], "eager") == [1, 3]


def test_bucket_width_does_not_change_results(spark):
    import random
    rnd = random.Random(11)
    rows = []
    t = 0
    for seq in range(1, 400):
        t += rnd.choice([1, 5, 600, 3600, 30000, 90000])
        rows.append((seq, t, rnd.choice([A, A, A, B]), rnd.choice(["10.0.0.1", "10.0.0.2"])))
    obs = spark.createDataFrame([("eth0", s, ts(tt), 4, ip, m) for s, tt, m, ip in rows],
                                "ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, hwaddr string")
    trig = obs.select("ifname", "seq", "ts")
    results = []
    for width in (60, 3600, 10 ** 9):
        runs = trk.build_history(obs, trig, monitors(spark, 1), bucket_seconds=width)
        results.append(sorted(tuple(r) for r in runs.collect()))
    assert results[0] == results[1] == results[2]


def test_current_row_is_newest_start_not_newest_update(spark):
    ipmap = spark.createDataFrame(
        [("eth0", 4, "10.0.0.1", A, 100, 0, 900), ("eth0", 4, "10.0.0.1", B, 200, 0, 300),
         ("eth0", 4, "10.0.0.1", B, 200, 0, 300)],
        "ifname string, iptype int, ipaddr string, hwaddr string, sec bigint, usec int, utime bigint")
    cur = hist.current_bindings(ipmap).collect()
    assert [(r.hwaddr, r.utime) for r in cur] == [(B, 300)]


def test_expired_address_returns_without_naming_its_old_mac(spark):
    day = 86400
    obs = obs_df(spark, [(1, 0, A), (2, 3 * day, B), (3, 3 * day + 600, A)])
    # Another address keeps the interface busy, so that a sweep runs before the return.
    triggers = obs.select("ifname", "seq", "ts").union(spark.createDataFrame([("eth0", 9, ts(2 * day + 100))], "ifname string, seq bigint, ts timestamp"))
    runs = trk.history_runs(obs, monitors(spark, 1), trk.sweep_schedule(triggers), "sweep", bucket_seconds=600)
    assert sorted((r.seq, r.old_hwaddr) for r in runs.collect()) == [(1, "(none)"), (2, "(none)"), (3, B)]
    runs = trk.history_runs(obs, monitors(spark, 30), trk.sweep_schedule(triggers), "sweep", bucket_seconds=600)
    assert sorted((r.seq, r.old_hwaddr) for r in runs.collect()) == [(1, "(none)"), (2, A), (3, B)]


def sequential_throttle(seconds, gap):
    kept = []
    for s in sorted(seconds):
        if not kept or s >= kept[-1] + gap:
            kept.append(s)
    return kept


def test_throttle_of_unbroken_runs_equals_the_sequential_rule(spark):
    import random
    rnd = random.Random(4)
    groups = {"every second": range(5, 700), "even": range(0, 5000, 2), "one": [77], "gaps": [0, 99, 100, 101, 900, 950, 999, 1000, 1099],
              "random": rnd.sample(range(20_000), 3000), "sparse": rnd.sample(range(100_000), 200)}
    rows = [(g, 1, s, f"row {s}") for g, seconds in groups.items() for s in seconds]
    # A row carried over from before takes the first place, also where later ones are older.
    rows += [("seeded", 0, 500, "seed")] + [("seeded", 1, s, f"row {s}") for s in range(450, 900)]
    found = trk.throttled(spark.createDataFrame(rows, "g string, _ord int, s bigint, note string"), ["g"], 100).collect()
    kept = {g: sorted(r.s for r in found if r.g == g) for g in (*groups, "seeded")}
    assert kept == {g: sequential_throttle(seconds, 100) for g, seconds in groups.items()} | {"seeded": [500, 600, 700, 800]}
    before = {(r.g, r.s): r.u_prev for r in found}
    assert all(before[g, s] == prev for g, seconds in kept.items() for prev, s in zip([None, *seconds], seconds))
    assert all(r.note in (f"row {r.s}", "seed") for r in found)


def sequential_beats(rows, seeds):
    """Sightings that begin a run or come 8 hours after its last update: (address, seq, previous MAC and second, last update before)."""
    kept, state = [], {ip: (mac, u, mac, u) for ip, mac, u in seeds}
    for ip, t, seq, mac in sorted({(ip, t, seq, mac) for seq, t, mac, ip in rows}):
        run, u, prev, prev_s = state.get(ip, (None, None, None, None))
        begins, s = run != mac, int(t)
        if begins or s >= u + 28800:
            kept.append((ip, seq, prev, prev_s, None if begins else u))
            u = s
        state[ip] = mac, u, mac, s
    return kept


@pytest.mark.parametrize("busy", [1_000_000, 150, 0])
def test_busy_addresses_are_followed_like_all_others(spark, monkeypatch, busy):
    monkeypatch.setattr(trk, "BUSY", busy)
    rnd, rows, t = random.Random(5), [], 0
    for seq in range(1, 600):
        t += rnd.choice([0, 0.25, 0.5, 5, 600, 3600, 30000, 90000])
        rows.append((seq, t, rnd.choice([A, A, A, A, B]), rnd.choice(["10.0.0.1", "10.0.0.1", "10.0.0.2", "10.0.0.3"])))
    rows += rnd.sample(rows, 60)  # repeated deliveries
    seeds = [("10.0.0.1", A, 50000), ("10.0.0.2", B, -50000), ("10.0.0.9", A, 0)]
    obs = spark.createDataFrame([("eth0", seq, ts(int(t), round(t % 1 * 1e6)), 4, ip, mac) for seq, t, mac, ip in rows],
                                "ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, hwaddr string")
    seeded = spark.createDataFrame([("eth0", 4, ip, mac, 1704067200 + u) for ip, mac, u in seeds], "ifname string, iptype int, ipaddr string, hwaddr string, u bigint")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        for given in ([], seeds):
            found = trk.run_heartbeats(obs, seeded if given else None).collect()
            at = lambda s: None if s is None else s - 1704067200
            assert sorted((r.ipaddr, r.seq, r.prev_hw, at(r.prev_s), at(r.u_prev)) for r in found if r._ord) == sorted(sequential_beats(rows, given))
            assert sum(r._ord == 0 for r in found) == len(given)
            assert all(r.change == (r.run_start == (r._ord, r.ts, r.seq)) for r in found)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
