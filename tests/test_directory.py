"""The address directory against a brute-force one, on history rows made up for the tests."""

import random
import re
from collections import defaultdict

from arpledger.operators import directory
from arpledger.schemas import MERGED_HISTORY
from helpers import ts


def build(spark, rows):
    return directory.address_directory(spark.createDataFrame([{**r, "first_seen": ts(r["first_seen"])} for r in rows], MERGED_HISTORY))


def test_directory_equals_brute_force(spark, tmp_path):
    rng = random.Random(3)
    rows = [{"ifname": rng.choice(["eth0", "eth1"]), "iptype": 4, "ipaddr": f"192.0.2.{rng.randrange(12)}", "hwaddr": f"00:00:0c:00:00:0{rng.randrange(6)}",
             "first_seen": rng.randrange(50), "seq": None if stored else n, "utime": rng.randrange(1000), "stored": stored}
            for n in range(150) for stored in [rng.random() < 0.6]]
    pairs, newest = defaultdict(list), {}
    for r in rows:
        key = r["ifname"], r["ipaddr"]
        pairs[*key, r["hwaddr"]].append(r)
        newest[key] = max(newest.get(key, ()), (not r["stored"], r["first_seen"], -1 if r["stored"] else r["seq"], r["hwaddr"]))
    expected = set()
    for (ifname, ip, mac), held in pairs.items():
        rest = len(held), ts(min(r["first_seen"] for r in held)).timestamp(), max(r["utime"] for r in held), newest[ifname, ip][3] == mac
        expected |= {("ip", ip, ifname, mac, *rest), ("mac", mac, ifname, ip, *rest)}
    directory.publish_directory(build(spark, rows), str(tmp_path))
    found = directory.read_directory(spark, str(tmp_path))

    def flat(df):
        return [(r.kind, r.address, r.ifname, r.partner, r.bindings, r.first_seen.timestamp(), r.last_update, r.current) for r in df.collect()]
    assert sorted(flat(found)) == sorted(expected)

    # One address is answered from its own folder, and an unknown one without an error.
    one = directory.read_directory(spark, str(tmp_path), "192.0.2.3")
    assert sorted(flat(one)) == sorted(e for e in expected if e[1] == "192.0.2.3")
    assert re.search(r"PartitionFilters: \[isnotnull\(share#\d+\), \(share#\d+ = \d+\)\]", one._jdf.queryExecution().toString())
    assert directory.read_directory(spark, str(tmp_path), "192.0.2.99").collect() == []


def test_holder_when_all_rows_repeat_and_without_rows(spark):
    row = {"ifname": "eth0", "iptype": 6, "ipaddr": "2001:db8::1", "hwaddr": "00:00:0c:00:00:01", "first_seen": 5, "seq": None, "utime": 7, "stored": True}
    found = build(spark, [row, row]).collect()
    assert [(r.kind, r.bindings, r.current) for r in sorted(found)] == [("ip", 2, True), ("mac", 2, True)]
    assert build(spark, []).collect() == []
