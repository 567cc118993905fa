"""Decoder checks on hand-built ARP and ND frames, one edit per refusal reason."""

from pyspark.sql import functions as F

from arpledger.operators import decode as dec
from helpers import frames_df

# A 42-byte ARP request and an 86-byte neighbor solicitation with one
# source link-layer option (addresses from documentation ranges).
ARP = bytes.fromhex("ffffffffffff00000c1234560806000108000604000100000c123456c000020a000000000000c0000201")
ND = bytes.fromhex(
    "3333ff0000010055da51234586dd60000000" "00203aff"
    "20010db8000000000000000000000010" "ff0200000000000000000001ff000001"
    "87000000" "00000000" "20010db8000000000000000000000001" "01010055da512345")


def at(frame, pos, hexstr):
    b = bytes.fromhex(hexstr)
    return frame[:pos - 1] + b + frame[pos - 1 + len(b):]


CASES = [
    (ARP[:13], "eth_short"), (at(ARP, 7, "000000000000"), "eth_bad_source"),
    (at(ARP, 7, "ffffffffffff"), "eth_bad_source"), (at(ARP, 13, "8100"), "eth_type"),
    (ARP[:41], "arp_short"), (at(ARP, 15, "0002"), "arp_hw_type"), (at(ARP, 15, "0006"), None),
    (at(ARP, 17, "86dd"), "arp_proto_type"), (at(ARP, 19, "08"), "arp_hw_len"),
    (at(ARP, 20, "10"), "arp_proto_len"), (at(ARP, 21, "0002"), None), (at(ARP, 21, "0003"), "arp_opcode"),
    (at(ARP, 28, "57"), "arp_mac_mismatch"), (at(ARP, 29, "00000000"), "arp_zero_sender"),
    (ARP + bytes(2), None),
    (ND[:53], "ip6_short"), (at(ND, 21, "00"), "ip6_next_header"), (ND[:61], "icmp6_short"),
    (at(ND, 55, "86"), "icmp6_type"), (at(ND, 55, "88"), None), (ND[:77], "nd_short"), (ND[:78], None),
    (ND[:85], "nd_opt_short"), (at(ND, 80, "00"), "nd_opt_short"), (ND + bytes(1), None),
    (ND + bytes(2), "nd_opt_short"), (ND + bytes.fromhex("0e01aabbccddeeff"), None),
    (ND + bytes.fromhex("02020055da5123450000000000000000"), "nd_opt_lladdr_len"),
    (at(ND, 86, "46"), "nd_opt_mac_mismatch"),
    (at(ND, 23, "00000000000000000000000000000000"), "nd_unspecified_source"),
]


def test_every_reason(spark):
    rows = [("eth0", i, i, f) for i, (f, _) in enumerate(CASES)]
    got = {r.seq: r.reason for r in dec.decode(dec.cut_frames(frames_df(spark, rows))).select("seq", "reason").collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got[i] == reason, (i, got[i], reason)


def test_bindings_and_warning(spark):
    rows = [("eth0", 1, 0, ARP), ("eth0", 2, 1, ND), ("eth0", 3, 2, ND[:78])]
    df = dec.decode(dec.cut_frames(frames_df(spark, rows)))
    got = {r.seq: (r.iptype, r.ipaddr, r.hwaddr, r.missing_bytes) for r in df.collect()}
    assert got[1] == (4, "192.0.2.10", "00:00:0c:12:34:56", None)
    # The IPv6 source is bound, not the solicited target.
    assert got[2] == (6, "2001:db8::10", "00:55:da:51:23:45", None)
    assert got[3] == (6, "2001:db8::10", "00:55:da:51:23:45", 8)


def test_repeated_frames_count_once_and_accounting(spark):
    rows = [("eth0", i, i, f) for i, (f, _) in enumerate(CASES)] + [("eth0", 0, 0, CASES[0][0])]
    frames = dec.cut_frames(frames_df(spark, rows))
    obs = dec.observations(frames).count()
    refused = dec.rejected_frames(frames).where(F.col("reason").isNotNull()).count()
    assert obs + refused == len(CASES)


def test_random_bytes_never_fail(spark):
    import random
    rnd = random.Random(7)
    rows = [("eth0", i, i, bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 140)))) for i in range(300)]
    rows += [("eth0", 1000 + i, i, ND[:70] + bytes(rnd.getrandbits(8) for _ in range(rnd.randint(0, 60)))) for i in range(300)]
    assert dec.decode(dec.cut_frames(frames_df(spark, rows))).count() == 600


def test_option_walk_counts_options(spark):
    rows = [("eth0", 1, 0, ND), ("eth0", 2, 1, ND + bytes.fromhex("0e01aabbccddeeff"))]
    got = {r.seq: (r.options, r.reason) for r in dec.check_nd_options(dec.cut_frames(frames_df(spark, rows))).collect()}
    assert got == {1: (1, None), 2: (2, None)}


def test_no_frame_is_turned_into_text_as_a_whole(spark):
    frames = frames_df(spark, [])
    plan = dec.decode(dec.cut_frames(frames))._jdf.queryExecution().analyzed().toString()
    assert "hex(substring(frame#" in plan and "hex(frame#" not in plan
