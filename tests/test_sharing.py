"""Shared frames hide addresses and keep what analyses need."""

import random

import pytest
from pyspark.sql import functions as F

from arpledger.operators import decode as dec
from arpledger.operators import tracking
from arpledger.operators.pseudonyms import Pseudonyms, share_frames
from arpledger.sources.tables import read_table
from helpers import frames_df

KEY = b"a key made up for the tests"
# An ARP request with two bytes of padding, and a solicitation with a source MAC, a nonce and one stray byte.
ARP = bytes.fromhex("ffffffffffff00000c1234560806000108000604000100000c123456c000020a000000000000c0000201abcd")
ND = bytes.fromhex("3333ff00000100000c12345686dd60000000002a3aff20010db8000000000000000000000010ff0200000000000000000001ff000001"
                   "8700beef0000000020010db8000000000000000000000001010100000c1234560e01aabbccddeeff07")


def shared_bits(a, b):
    return 8 * len(a) - (int.from_bytes(a) ^ int.from_bytes(b)).bit_length()


@pytest.mark.parametrize("size, fixed, local, bits", [
    (4, ["00000000", "ffffffff"], "a9fe", 16), (16, ["00" * 16, "ff" * 16, "ff02" + "00" * 13 + "01"], "fe80", 10)])
def test_ip_pseudonyms_keep_shared_leading_bits(size, fixed, local, bits):
    rng, names = random.Random(size), Pseudonyms(KEY)
    fixed, local = [bytes.fromhex(a) for a in fixed], bytes.fromhex(local)
    ips = [*fixed, *(local + rng.randbytes(size - 2) for _ in range(20)), *(rng.randbytes(size) for _ in range(60))]
    ips += [(int.from_bytes(ip) ^ 1 << rng.randrange(8 * size)).to_bytes(size) for ip in ips]
    for a in ips:
        assert all(shared_bits(a, b) == shared_bits(names.ip(a), names.ip(b)) for b in ips)
    assert [names.ip(a) for a in fixed] == fixed
    assert all(shared_bits(names.ip(a)[:2], local) >= bits for a in ips if a.startswith(local))
    assert sum(names.ip(a) != a for a in ips) > 100
    assert names.ip(ips[-1]) != Pseudonyms(KEY + b"2").ip(ips[-1])


def test_mac_pseudonyms_are_distinct_and_keep_the_two_flags():
    rng, names = random.Random(1), Pseudonyms(KEY)
    macs = {rng.randbytes(6) for _ in range(3000)} | {bytes([0, 0, 12, 0, i // 256, i % 256]) for i in range(3000)}
    assert len({names.mac(m) for m in macs}) == len(macs)
    assert all(names.mac(m)[0] & 3 == m[0] & 3 for m in macs)
    for m in (bytes(6), b"\xff" * 6, bytes.fromhex("333300000001")):
        assert names.mac(m) == m
    with pytest.raises(ValueError):
        Pseudonyms(b"short")


def test_every_field_of_a_frame():
    names = Pseudonyms(KEY)
    mac = names.mac(bytes.fromhex("00000c123456"))
    assert names.frame(ARP) == (b"\xff" * 6 + mac + ARP[12:22] + mac + names.ip(ARP[28:32]) + bytes(6) + names.ip(ARP[38:42]) + bytes(2))
    target = names.ip(ND[62:78])
    assert names.frame(ND) == (ND[:3] + target[13:] + mac + ND[12:22] + names.ip(ND[22:38]) + ND[38:51] + target[13:] + ND[54:56] + bytes(2) + ND[58:62]
                               + target + b"\1\1" + mac + b"\x0e\1" + bytes(7))


def test_analyses_of_shared_frames_give_the_same_places(spark, data_root):
    frames = dec.cut_frames(read_table(spark, f"{data_root}/sf0.001", "frames"))
    shared = share_frames(frames, KEY).checkpoint()
    before, after = dec.observations(frames).checkpoint(), dec.observations(dec.cut_frames(shared)).checkpoint()
    assert after.count() == before.count() == shared.count() > 0

    def places(observations):
        return {(r.ifname, r.seq) for r in tracking.detect_changes(observations).collect()}
    assert places(after) == places(before)
    same = before.join(after.select("ifname", "seq", F.col("ipaddr").alias("ip"), F.col("hwaddr").alias("mac")), ["ifname", "seq"])
    assert same.where("ip = ipaddr or mac = hwaddr").count() < before.count() // 100


def test_repeated_and_refused_frames(spark):
    rows = [("eth0", 1, 0, ARP), ("eth0", 1, 0, ARP), ("eth0", 2, 1, ARP[:41]), ("eth0", 3, 2, b""), ("eth1", 1, 3, ND)]
    found = share_frames(dec.cut_frames(frames_df(spark, rows)), KEY).collect()
    assert sorted((r.ifname, r.seq, len(r.frame)) for r in found) == [("eth0", 1, len(ARP)), ("eth1", 1, len(ND))]
    assert share_frames(dec.cut_frames(frames_df(spark, [])), KEY).collect() == []
