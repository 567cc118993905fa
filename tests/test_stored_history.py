"""Merging sightings into stored history by bucket, and selecting and reporting history for lookups."""

import os

from arpledger.operators import history as hist
from arpledger.operators import skew
from arpledger.schemas import MERGED_HISTORY, TABLES
from arpledger.sources.buckets import BucketTable
from helpers import EPOCH, ts

A, B, C = "00:00:0c:12:34:56", "00:55:da:51:23:45", "02:00:00:00:00:01"
OBS = "ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, hwaddr string"
HOURS = 3600


def ipmap(spark, rows):
    """rows: (ifname, ipaddr, hwaddr, start, last update), in seconds from the epoch of the tests."""
    return spark.createDataFrame([(i, 6 if ":" in ip else 4, ip, h, EPOCH + s, 7, EPOCH + u) for i, ip, h, s, u in rows], TABLES["ipmap"])


def text(rows):
    return sorted((r.ifname, r.ipaddr, r.hwaddr, round(r.first_seen.timestamp() * 1e6) - EPOCH * 10**6, r.seq, r.utime - EPOCH, r.stored) for r in rows)


def test_merge_continues_and_opens_runs(spark):
    stored = ipmap(spark, [("eth0", "192.0.2.1", A, 0, 10), ("eth0", "192.0.2.1", B, 20, 30), ("eth0", "192.0.2.1", B, 20, 30), ("eth0", "192.0.2.2", A, 0, 10)])
    obs = spark.createDataFrame([("eth0", 1, ts(8 * HOURS), 4, "192.0.2.1", B), ("eth0", 2, ts(30 + 8 * HOURS), 4, "192.0.2.1", B),
                                 ("eth0", 3, ts(40 + 8 * HOURS), 4, "192.0.2.1", A), ("eth0", 4, ts(5), 4, "192.0.2.3", C)], OBS)
    assert text(hist.merge_history(stored, obs).collect()) == text([]) + sorted([
        ("eth0", "192.0.2.1", A, 7, None, 10, True), ("eth0", "192.0.2.1", B, 20_000_007, None, 30 + 8 * HOURS, True),
        ("eth0", "192.0.2.1", A, (40 + 8 * HOURS) * 10**6, 3, 40 + 8 * HOURS, False), ("eth0", "192.0.2.2", A, 7, None, 10, True),
        ("eth0", "192.0.2.3", C, 5_000_000, 4, 5, False)], key=lambda r: r[:4])


def files(root):
    return {os.path.join(folder, n) for folder, _, names in os.walk(os.path.join(root, "rows")) for n in names if n.endswith(".parquet")}


def test_merge_writes_only_touched_buckets(spark, tmp_path):
    rows = [(i, f"10.0.{n}.1", A, n, n + 5) for i in ("007", "eth 0/1") for n in range(150)]
    begun = hist.read_history(ipmap(spark, rows)).selectExpr("*", "cast(null AS bigint) seq", "true stored")
    table = BucketTable(spark, str(tmp_path), MERGED_HISTORY, hist.KEY, buckets=50)
    table.publish(begun, [])
    before = files(tmp_path)
    seen = [("007", 1, ts(50 * HOURS), 4, "10.0.3.1", A), ("007", 2, ts(51 * HOURS), 4, "10.0.3.1", B)]
    whole = ipmap(spark, rows)
    for number, sighting in enumerate(seen, 1):
        obs = spark.createDataFrame([sighting], OBS)
        found = hist.merge_into(table, obs)
        assert text(found.collect()) == text(hist.merge_history(whole, obs).collect())
        whole = found.selectExpr(*hist.KEY, "hwaddr", "unix_seconds(first_seen) sec", "cast(unix_micros(first_seen) % 1000000 AS int) usec", "utime")
        assert len(files(tmp_path) - before) == number and len(before) > 80
    assert len(table.folders()) == len(before)


def lookups(spark, rows):
    """rows: (lookup_id, addr, family, show_all)."""
    asked = {"ifname": "eth0", "asked_at": ts(3 * 86400)}
    names = TABLES["lookups"].names
    return spark.createDataFrame([tuple((asked | {"lookup_id": i, "addr": a, "family": f, "show_all": s}).get(n) for n in names) for i, a, f, s in rows], TABLES["lookups"])


def test_selection_is_the_same_however_keys_are_dealt(spark, monkeypatch):
    stored = ipmap(spark, [("eth0", f"10.0.0.{n % 9}", [A, B][n % 2], n, n) for n in range(60)] + [("eth0", "2001:db8::1", A, 1, 1), ("eth1", "10.0.0.1", A, 1, 1)])
    asked = lookups(spark, [(1, f" {A.upper()} ", None, True), (2, A, 6, True), (3, "2001:DB8:0::1", 4, True), (4, None, None, True), (5, None, 6, True),
                            (6, "nothing", None, True), (7, "1" * 47, None, True), (8, "10.0.0.1", None, False)])
    own = [r for r in stored.collect() if r.ifname == "eth0"]
    expected = {1: [r for r in own if r.hwaddr == A], 2: [r for r in own if r.hwaddr == A and r.iptype == 6], 3: [r for r in own if r.iptype == 6],
                4: own, 5: [r for r in own if r.iptype == 6], 8: [r for r in own if r.ipaddr == "10.0.0.1"]}
    for share in (1_000_000, 7):
        found = hist.select_history(asked, stored, share).collect()
        assert sorted((r.lookup_id, r.ipaddr, r.hwaddr, r.sec) for r in found) == sorted((i, r.ipaddr, r.hwaddr, r.sec) for i, rows in expected.items() for r in rows)


def test_heavy_keys_are_dealt_by_their_rows(spark):
    rows = spark.createDataFrame([("busy", n) for n in range(95)] + [("quiet", n) for n in range(5)], "ifname string, n int")
    assert [(r.ifname, r._shares) for r in skew.heavy_keys(rows, ["ifname"], 10).collect()] == [("busy", 10)]


def test_current_lookups(spark):
    stored = ipmap(spark, [("eth0", "192.0.2.1", A, 0, 100), ("eth0", "192.0.2.1", B, 50, 86400), ("eth1", "192.0.2.2", A, 5, 9)])
    asked = lookups(spark, [(1, "192.0.2.1", None, True), (2, "192.0.2.2", None, True), (3, A, None, True)])
    assert sorted((r.lookup_id, r.ipaddr, r.found, r.hwaddr, r.age_sec) for r in hist.lookup_current(asked, stored).collect()) == [
        (1, "192.0.2.1", True, B, 2 * 86400), (2, "192.0.2.2", False, None, None)]
