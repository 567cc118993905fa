"""Device, name and conflict reports, and the frame archive, on rows made up for the tests."""

import random
from itertools import combinations

from arpledger.operators import decode as dec
from arpledger.operators import inventory as inv
from arpledger.sources import archive
from helpers import frames_df, ts
from test_decode import ARP, ND

A, B, C = "00:00:0c:12:34:56", "00:55:da:51:23:45", "02:00:00:00:00:01"
OBS = "capture string, ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, hwaddr string"
RUNS = "ifname string, iptype int, ipaddr string, hwaddr string, first_seen timestamp, seq bigint, utime bigint"
REGISTRY = "tier string, prefix string, org string"
NAMES = "ipaddr string, hostname string"


def registry(spark):
    return spark.createDataFrame([("ma_l", "00:00:0c", "Alpha"), ("ma_l", "00:55:da", "Beta"), ("ma_u", "2", "(private)")], REGISTRY)


def test_conflicts_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = [("frames", "eth0", n, ts(rng.randrange(2000), rng.choice([0, 0, 1])), 4, rng.choice(["192.0.2.1", "192.0.2.2"]), rng.choice([A, A, A, B, C]))
            for n in range(120)]
    rows += [("traces", "eth0", 1, ts(5000), 4, "192.0.2.3", A), ("frames", "eth0", 1000, ts(5060), 4, "192.0.2.3", B),
             ("frames", "eth0", 1001, ts(5120, 1), 4, "192.0.2.3", A), ("frames", "eth1", 1, ts(5000), 4, "192.0.2.3", B)]
    expected = {}
    for x, y in combinations(rows, 2):
        if x[1] == y[1] and x[5] == y[5] and x[6] != y[6] and abs((x[3] - y[3]).total_seconds()) <= 60:
            expected.setdefault((x[1], x[5], *sorted((x[6], y[6]))), set()).update((x, y))
    found = inv.binding_conflicts(spark.createDataFrame(rows + rows[:30], OBS)).selectExpr("*", "unix_micros(first_seen) f", "unix_micros(last_seen) l").collect()

    def micros(t):
        return round(t.timestamp() * 1e6)
    assert {(r.ifname, r.ipaddr, r.hwaddr_a, r.hwaddr_b): (r.sightings, r.f, r.l) for r in found} == {
        k: (len(v), micros(min(x[3] for x in v)), micros(max(x[3] for x in v))) for k, v in expected.items()}
    assert ("eth0", "192.0.2.3", A, B) in expected


def test_vendor_changes(spark):
    changes = [(1, "(none)", A), (2, A, B), (3, B, "00:55:da:00:00:01"), (4, C, "06:00:00:00:00:01"), (5, C, A)]
    df = spark.createDataFrame([("eth0", s, ts(s), 4, "192.0.2.1", old, new) for s, old, new in changes],
                               "ifname string, seq bigint, ts timestamp, iptype int, ipaddr string, old_hwaddr string, new_hwaddr string")
    private = spark.createDataFrame([("ma_u", "6", "(private)")], REGISTRY)
    found = inv.vendor_changes(df, registry(spark).union(private)).collect()
    assert {(r.seq, r.old_hwaddr_org, r.new_hwaddr_org) for r in found} == {(2, "Alpha", "Beta"), (5, "(private)", "Alpha")}


def test_inventory_and_name_audit(spark):
    obs = spark.createDataFrame([("f", "eth1", 1, ts(9), 4, "192.0.2.1", A), ("f", "eth0", 1, ts(3), 6, "fe80::1", A),
                                 ("f", "eth0", 2, ts(5), 4, "192.0.2.2", B), ("f", "eth0", 3, ts(7), 4, "192.0.2.9", C)], OBS)
    current = obs.where("hwaddr != '" + B + "'").select("ifname", "ipaddr", "hwaddr")
    names = spark.createDataFrame([("192.0.2.1", "a.example"), ("192.0.2.2", "gone.example"), ("192.0.2.9", None),
                                   ("2001:DB8::0:5", "never.example"), ("fe80::7", "local.example"), ("junk", "x")], NAMES)
    found = {r.hwaddr: r for r in inv.device_inventory(obs, current, registry(spark), names).collect()}
    assert (found[A].org, found[A].ifnames, found[A].ipaddrs, found[A].hostnames) == ("Alpha", ["eth0", "eth1"], ["192.0.2.1", "fe80::1"], ["a.example"])
    assert (found[B].org, found[B].ipaddrs, found[B].hostnames) == ("Beta", [], [])
    assert (found[C].ipaddrs, found[C].hostnames) == (["192.0.2.9"], [])
    audit = {r.ipaddr: (r.finding, r.hostname, r.last_seen is not None) for r in inv.dns_audit(obs, current, names).collect()}
    assert audit == {"192.0.2.2": ("stale", "gone.example", True), "192.0.2.9": ("unnamed", None, True),
                     "2001:db8::5": ("stale", "never.example", False)}


def test_dual_stack_pairs_overlap_once(spark):
    day, start = 86400, 1704067200
    runs = [(4, "192.0.2.1", 1, 0, 5 * day), (6, "2001:db8::1", 2, day, 3 * day), (6, "2001:db8::2", 3, 5 * day, 6 * day), (6, "2001:db8::3", 4, 5 * day + 1, 6 * day)]
    df = spark.createDataFrame([("eth0", t, ip, A, ts(a, 500), s, start + b) for t, ip, s, a, b in runs], RUNS)
    found = inv.dual_stack_hosts(df).collect()
    assert sorted((r.seq4, r.seq6, r.from_sec - start, r.to_sec - start) for r in found) == [(1, 2, day, 3 * day), (1, 3, 5 * day, 5 * day)]


def test_unanswered_targets(spark):
    rows = [(1, "192.0.2.1", "192.0.2.2", A, True), (2, "192.0.2.1", "192.0.2.9", A, True), (3, "192.0.2.3", "192.0.2.9", B, True),
            (4, "192.0.2.1", "192.0.2.9", A, True), (5, "192.0.2.2", "192.0.2.1", B, False), (6, "192.0.2.4", "192.0.2.4", B, True),
            (7, "192.0.2.1", "192.0.2.8", A, False)]
    df = spark.createDataFrame([("eth0", s, ts(s), 4, asks, mac, src, to) for s, src, to, mac, asks in rows],
                               "ifname string, seq bigint, ts timestamp, iptype int, asks boolean, src_mac string, src_ip string, target_ip string")
    assert [(r.target_ip, r.requests, r.requesters) for r in inv.unanswered_targets(df).collect()] == [("192.0.2.9", 3, 2)]


def test_requests_are_told_from_replies(spark):
    reply, advert = bytearray(ARP), bytearray(ND)
    reply[21], advert[54] = 3 - ARP[21], 271 - ND[54]
    frames = dec.cut_frames(frames_df(spark, [("eth0", n, n, bytes(f)) for n, f in enumerate([ARP, reply, ND, advert])]))
    found = {r.seq: r.asks for r in dec.addressed_frames(frames).collect()}
    assert found == {0: ARP[21] == 1, 1: reply[21] == 1, 2: ND[54] == 135, 3: advert[54] == 135}


def test_archive_takes_deliveries_in_any_order(spark, tmp_path):
    rows = [("007", s, t, bytes([s])) for s, t in [(1, 10), (2, 86400), (3, 86399), (4, 90000)]] + [("eth0", 1, 5, b"xyz")]
    path = str(tmp_path / "archive")
    for part in (rows[2:], rows[:3] + rows[:1], rows):
        archive.archive_frames(frames_df(spark, part), path)
    stored = archive.read_archive(spark, path)
    assert sorted((r.ifname, r.seq, bytes(r.frame)) for r in stored.collect()) == sorted((i, s, f) for i, s, _, f in rows)
    assert sorted((r.ifname, str(r.day), r.frames, r.bytes) for r in archive.archive_summary(stored).collect()) == [
        ("007", "2024-01-01", 2, 2), ("007", "2024-01-02", 2, 2), ("eth0", "2024-01-01", 1, 3)]
