"""Scope rules: verdict ranges give the same frames as testing every rule on every frame."""

import ipaddress
import random

from arpledger.operators import decode, filters
from arpledger.schemas import TABLES
from helpers import frames_df

RULES = "rule_id bigint, ifname string, action string, target string, direction string"


def arp(sender, target, mac):
    return b"\xff" * 6 + mac + bytes.fromhex("08060001080006040001") + mac + sender + bytes(6) + target


def solicitation(source, destination, mac):
    return b"\x33\x33\xff\0\0\1" + mac + bytes.fromhex("86dd600000000018 3aff") + source + destination + b"\x87" + bytes(7) + destination


def hits(rule, ends):
    _, _, _, target, direction = rule
    tested = {"src": ends[:1], "dst": ends[1:]}.get(direction, ends)
    if target.count(":") == 5 and "/" not in target and "::" not in target:
        return any(mac == bytes.fromhex(target.replace(":", "")) for _, mac in tested)
    try:
        net = ipaddress.ip_network(target, strict=False)
    except ValueError:
        return False
    return any(ipaddress.ip_address(ip) in net for ip, _ in tested)


def test_ranges_equal_every_rule_on_every_frame(spark):
    rng = random.Random(11)
    macs = [bytes([2, 0, 0, 0, 0, n]) for n in range(4)]
    targets = ["10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/24", "10.1.2.3", "0.0.0.0/0", "10.1.2.255", "10.1.3.0", "::/0", "2001:db8::/32", "2001:db8::5",
               "02:00:00:00:00:01", "02:00:00:00:00:02", "ff:ff:ff:ff:ff:ff", "no address", "255.255.255.255"]
    rules = [(n, f"if{rng.randrange(12)}", rng.choice(["include", "exclude", "exclude"]), rng.choice(targets), rng.choice(["src", "dst", "any"])) for n in range(40)]
    rules += [(90, "bad", "include", "no address", "any")]
    v4 = [bytes(map(int, ip.split("."))) for ip in ("10.1.2.3", "10.1.2.255", "10.1.3.0", "10.200.0.1", "9.255.255.255", "11.0.0.0", "255.255.255.255")]
    v6 = [ipaddress.ip_address(ip).packed for ip in ("2001:db8::5", "2001:db9::1", "fe80::1", "ffff:ffff::")]
    frames = []
    for n in range(1500):
        make, ips = rng.choice([(arp, v4), (solicitation, v6)])
        frames.append((rng.choice([f"if{n % 14}", "bad"]), n, n, make(rng.choice(ips), rng.choice(ips), rng.choice(macs))))

    def kept(ifname, frame):
        v6_frame = frame[12:14] == b"\x86\xdd"
        ends = [(frame[22:38] if v6_frame else frame[28:32], frame[6:12]), (frame[38:54] if v6_frame else frame[38:42], frame[:6])]
        own = [r for r in rules if r[1] == ifname]
        includes = [r for r in own if r[2] == "include"]
        return (not includes or any(hits(r, ends) for r in includes)) and not any(hits(r, ends) for r in own if r[2] == "exclude")
    found = filters.scope_filter(decode.cut_frames(frames_df(spark, frames)), spark.createDataFrame(rules, RULES))
    expected = {s for i, s, _, f in frames if kept(i, f)}
    assert {r.seq for r in found.collect()} == expected and 0 < len(expected) < len(frames)


def test_no_rules_keep_all(spark):
    frames = decode.cut_frames(frames_df(spark, [("eth0", 1, 0, b"x" * 60)]))
    assert filters.scope_filter(frames, spark.createDataFrame([], TABLES["scope_rules"])).count() == 1
