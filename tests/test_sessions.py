"""Device sessions from frames that land late, twice and in several runs, against one pass in order."""

import random
from collections import defaultdict

from arpledger.plans import streams
from helpers import EPOCH, frames_df

GAP = 28800


def arp(mac, ip):
    """A made-up ARP request in which device ``mac`` uses the address 192.0.2.``ip``."""
    sender = bytes([0, 0, 12, 0, 0, mac])
    return b"\xff" * 6 + sender + bytes.fromhex("08060001080006040001") + sender + bytes([192, 0, 2, ip]) + bytes(6) + bytes([192, 0, 2, 1])


def model(rows):
    seen = defaultdict(list)
    for ifname, seq, t, mac, ip in set(rows):
        seen[ifname, f"00:00:0c:00:00:{mac:02x}"].append((t, f"192.0.2.{ip}"))
    found = []
    for device, held in seen.items():
        held.sort()
        starts = [i for i in range(len(held)) if i == 0 or held[i][0] - held[i - 1][0] >= GAP]
        for a, b in zip(starts, [*starts[1:], len(held)]):
            found.append((*device, held[a][0], held[b - 1][0], b - a, sorted({ip for _, ip in held[a:b]})))
    return sorted(found)


def test_sessions_do_not_depend_on_how_frames_land(spark, tmp_path):
    rng = random.Random(5)
    rows = [(rng.choice(["eth0", "eth1"]), n, rng.randrange(0, 40 * GAP, GAP // 4), rng.randrange(1, 5), rng.randrange(2, 9)) for n in range(170)]
    # Pauses of exactly the limit and of one second less.
    rows += [("eth2", n, t, 1, 2) for n, t in enumerate([0, GAP, 2 * GAP - 1, 3 * GAP - 2])]
    rng.shuffle(rows)
    parts = [rows[:80], rows[60:120], rows[110:]]  # some frames land again
    landed, root = str(tmp_path / "landed"), str(tmp_path / "run")
    for i, part in enumerate(parts):
        refused = [("eth0", 1000 + i, 0, b"")]
        frames_df(spark, refused + [(ifname, seq, t, arp(mac, ip)) for ifname, seq, t, mac, ip in part + part[:5]]).coalesce(2).write.mode("append").parquet(landed)
        found = streams.device_sessions(spark, "", root, landed)
        so_far = [r for p in parts[:i + 1] for r in p]
        assert sorted((r.ifname, r.hwaddr, round(r.session_start.timestamp()) - EPOCH, round(r.session_end.timestamp()) - EPOCH, r.sightings, r.ipaddrs)
                      for r in found.collect()) == model(so_far)
