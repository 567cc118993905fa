"""Contacts, reach, scans, occupancy and incidents against brute force, on rows made up for the tests."""

import random
from collections import defaultdict

from arpledger.operators import contacts as con
from arpledger.operators import incidents, inventory
from helpers import EPOCH, ts

ADDRESSED = "ifname string, seq bigint, ts timestamp, asks boolean, src_mac string, src_ip string, target_ip string"


def micros(t):
    return round(t.timestamp() * 1e6) - EPOCH * 10**6


def test_contacts_and_reach_equal_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["eth0", "eth0", "eth1"]), n, rng.randrange(0, 40_000, 10), rng.random() < 0.6, f"m{rng.randrange(9)}", f"ip{rng.randrange(6)}", f"ip{rng.randrange(7)}")
            for n in range(160)]
    met = []
    for ifname, seq, t, asks, asker, _, target in rows:
        senders = [(r[2], r[1], r[4]) for r in rows if r[0] == ifname and r[5] == target and (r[2], r[1]) <= (t, seq)]
        if asks and senders and max(senders)[2] != asker:
            met.append((ifname, asker, max(senders)[2], target, t))
    found = con.contacts(spark.createDataFrame([(i, s, ts(t), *rest) for i, s, t, *rest in rows], ADDRESSED)).checkpoint()
    assert sorted((*r[:4], micros(r.ts) // 10**6) for r in found.collect()) == sorted(met)
    pairs = defaultdict(list)
    for ifname, asker, holder, target, t in met:
        pairs[ifname, asker, holder].append((t, target))
    assert {r[:3]: (r.requests, r.addresses, micros(r.first_asked) // 10**6, micros(r.last_asked) // 10**6) for r in con.contact_map(found).collect()} == {
        k: (len(v), len({x for _, x in v}), min(v)[0], max(v)[0]) for k, v in pairs.items()}

    suspects = {"m1": 15_000, "m2": 25_000}
    at = dict(suspects)
    while True:
        after = dict(at)
        for _, asker, holder, _, t in met:
            if asker in after and t >= after[asker]:
                after[holder] = min(t, after.get(holder, t))
        if after == at:
            break
        at = after
    given = spark.createDataFrame([(m, ts(t)) for m, t in suspects.items()] + [("m1", ts(39_999))], "hwaddr string, since timestamp")
    reached = {r.hwaddr: micros(r.reached_at) // 10**6 for r in con.incident_reach(found, given).collect()}
    assert reached == {m: t for m, t in at.items() if m not in suspects} and reached


def test_scans_equal_brute_force(spark):
    rng = random.Random(3)
    rows = {("eth0", f"m{rng.randrange(4)}", f"ip{rng.randrange(12)}", rng.choice([0, 3600, 7200]) + rng.randrange(-400, 400)) for _ in range(250)}
    rows |= {("eth0", "edge", "a", 3500), ("eth0", "edge", "b", 3800), ("eth0", "far", "a", 3500), ("eth0", "far", "b", 3801), ("eth0", "same", "a", 1), ("eth0", "same", "a", 2)}
    expected = {}
    for device in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == device]
        peak, start = max((len({r[2] for r in own if t <= r[3] <= t + 300}), -t) for *_, t in own)
        if peak >= 2:
            expected[device] = (peak, -start)
    df = spark.createDataFrame([(i, m, ip, ts(t)) for i, m, ip, t in rows] * 2, "ifname string, src_mac string, target_ip string, ts timestamp")
    assert {r.src_mac: (r.peak, micros(r.peak_start) // 10**6) for r in con.address_scans(df, 300, 2).collect()} == expected
    assert "edge" in expected and "far" not in expected


def test_occupancy_equals_counting_every_second(spark):
    rng, day = random.Random(5), 86400
    runs = []
    for _ in range(60):
        start = rng.choice([day - 40, 2 * day - 20, 50]) + rng.randrange(30)
        runs.append((f"10.0.{rng.randrange(2)}.{rng.randrange(5)}", start, start + rng.randrange(60)))
    runs += [("10.9.0.1", 10, 3 * day), ("10.9.0.1", 3 * day, 3 * day), ("10.0.0.1", 77, 77)]
    held = defaultdict(lambda: defaultdict(set))
    for ip, start, end in runs:
        for second in range(start, end + 1):
            held[ip.rpartition(".")[0] + ".0/24", second // day][second].add(ip)
    expected = {}
    for key, seconds in held.items():
        peak, back = max((len(ips), -s) for s, ips in seconds.items())
        expected[key] = (len(set().union(*seconds.values())), peak, -back)
    df = spark.createDataFrame([("eth0", 4, ip, ts(a, 500_000), EPOCH + b) for ip, a, b in runs] + [("eth0", 6, "2001:db8::1", ts(1), EPOCH + 5)],
                               "ifname string, iptype int, ipaddr string, first_seen timestamp, utime bigint")
    found = inventory.subnet_occupancy(df).selectExpr("*", "unix_date(day) n").collect()
    assert {(r.subnet, r.n - EPOCH // day): (r.held, r.peak, r.peak_sec - EPOCH) for r in found} == expected


def test_incidents_equal_linking_all_pairs(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["eth0", "eth1"]), n, rng.randrange(0, 60_000, 100), f"ip{rng.randrange(8)}", f"m{rng.randrange(9)}", rng.choice(["(none)", f"m{rng.randrange(9)}"]))
            for n in range(70)]
    rows += [("eth2", 1, 0, "x", "a", "(none)"), ("eth2", 2, 3600, "x", "b", "(none)"), ("eth2", 3, 7201, "x", "c", "(none)")]
    groups = []
    for row in sorted(rows, key=lambda r: (r[2], r[1])):
        def linked(other, row=row):
            return row[0] == other[0] and abs(row[2] - other[2]) <= 3600 and bool((set(row[3:]) & set(other[3:])) - {"(none)"})
        own = [g for g in groups if any(map(linked, g))]
        groups = [g for g in groups if g not in own] + [sum(own, []) + [row]]
    expected = {}
    for group in groups:
        group.sort(key=lambda r: (r[2], r[1]))
        text = "\n".join(f"IP address {r[3]} changed from {r[5]} to {r[4]}" for r in group)
        expected[group[0][:2]] = (len(group), group[0][2], group[-1][2], sorted({r[3] for r in group}), sorted({m for r in group for m in r[4:]} - {"(none)"}), text)
    df = spark.createDataFrame([(i, s, ts(t), *rest) for i, s, t, *rest in rows], "ifname string, seq bigint, ts timestamp, ipaddr string, new_hwaddr string, old_hwaddr string")
    found = incidents.alert_incidents(df).collect()
    assert {(r.ifname, r.seq): (r.alerts, micros(r.first_ts) // 10**6, micros(r.last_ts) // 10**6, r.ipaddrs, r.hwaddrs, r.message) for r in found} == expected
    assert ("eth2", 1) in expected and ("eth2", 3) in expected
