"""Address text: formatting and parsing agree with Python's ipaddress module."""

import ipaddress
import random

from pyspark.sql import functions as F

from arpledger.functions.addresses import with_ipv6_text, with_network_bounds, with_parsed_ip


def test_ipv6_text_matches_rfc5952(spark):
    rnd = random.Random(3)
    values = [0, 1, 2**128 - 1, 0x20010db8 << 96, (0x20010db8 << 96) | 1, 0xfe80 << 112]
    for mask in range(256):
        v = 0
        for g in range(8):
            if mask >> g & 1:
                v |= rnd.randint(1, 0xffff) << (16 * g)
        values.append(v)
    df = spark.createDataFrame([(f"{v:032x}",) for v in values], "h string")
    got = with_ipv6_text(df, F.col("h"), "t").collect()
    for r in got:
        a = ipaddress.IPv6Address(int(r.h, 16))
        expected = a.compressed
        if "." in str(a):
            continue
        assert r.t == expected, (r.h, r.t, expected)


def test_parse_matches_ipaddress(spark):
    texts = ["10.0.0.1", "255.255.255.255", "01.2.3.4", "256.1.1.1", "1.2.3", "", "::", "::1", "1::", "2001:DB8::1",
             "2001:0db8:0000:0000:0000:0000:0000:0001", "::ffff:192.0.2.1", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9",
             ":::", "1::2::3", "fe80::1%eth0", "g::1", "12345::", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4",
             "::ffff:01.2.3.4", "1.2.3.4::", "FE80::ABCD"]
    got = {r.t: (r.h, r.c) for r in with_parsed_ip(spark.createDataFrame([(t,) for t in texts], "t string"),
                                                  F.col("t"), "h", "c").collect()}
    for t in texts:
        try:
            if ":" in t and "%" not in t:
                a = ipaddress.IPv6Address(t)
            elif ":" not in t:
                a = ipaddress.IPv4Address(t)
            else:
                a = None
        except ValueError:
            a = None
        if a is None:
            assert got[t] == (None, None), t
        else:
            assert got[t][0] == a.packed.hex(), t
            if a.version == 4 or "." not in str(a):
                assert got[t][1] == a.compressed, t


def test_network_bounds(spark):
    nets = ["10.12.161.0/26", "2001:db8:66::/48", "fe80::/10", "10.13.64.1", "1.2.3.4/33", "nonsense"]
    df = with_network_bounds(spark.createDataFrame([(n,) for n in nets], "t string"), F.col("t"), "lo", "hi")
    for r in df.collect():
        try:
            n = ipaddress.ip_network(r.t, strict=False)
            assert (r.lo, r.hi) == (n.network_address.packed.hex(), n.broadcast_address.packed.hex())
        except ValueError:
            assert r.lo is None and r.hi is None
