"""Registry parsing, last-line-wins deduplication and longest-prefix vendor lookup."""

import pytest

from arpledger.operators import registry as reg
from arpledger.schemas import OUI_LINES

HEADER = "Registry,Assignment,Organization Name,Organization Address"
# Sample registry lines in the IEEE layout (addresses made up for the test).
FILES = {
    "ma_l.csv": [HEADER, "MA-L,000000,XEROX CORPORATION,addr", 'MA-L,00000C,"Cisco Systems, Inc",addr',
                 'MA-L,00000E,FUJITSU LIMITED,"addr, with comma"', "MA-L,0055DA,IEEE Registration Authority,addr",
                 "MA-L,70B3D5,IEEE Registration Authority,addr",
                 'MA-L,000001,"A ""B"" C",x', "MA-L,000002,,x", "MA-L,000003,NoComma", 'MA-L,000004,"Q, Inc"',
                 'MA-L,000005,"open,x', "MA-L,000006,O'Neil,x", "MA-L,000007,First,x", "MA-L,000007,Second,x",
                 "CID,0A0000,Other,x"],
    "ma_m.csv": [HEADER, "MA-M,0055DA5,Nanoleaf,addr", ""],
    "ma_s.csv": [HEADER + "\r", "MA-S,70B3D5E3D,Leo Bodnar Electronics Ltd,addr\r"],
}


def lines_df(spark, files):
    rows = [(src, i + 1, line) for src, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, OUI_LINES)


def test_parsing_rules(spark):
    got = {(r.tier, r.prefix): r.org for r in reg.dedupe_registry(reg.load_registry(lines_df(spark, FILES))).collect()}
    assert got[("ma_l", "00:00:0c")] == "Cisco Systems, Inc"
    assert got[("ma_l", "00:00:01")] == "A "
    assert got[("ma_l", "00:00:02")] == ""
    assert ("ma_l", "00:00:03") not in got
    assert got[("ma_l", "00:00:04")] == "Q, Inc"
    assert ("ma_l", "00:00:05") not in got
    assert got[("ma_l", "00:00:06")] == "O`Neil"
    assert got[("ma_l", "00:00:07")] == "Second"
    assert got[("ma_m", "00:55:da:5")] == "Nanoleaf"
    assert got[("ma_s", "70:b3:d5:e3:d")] == "Leo Bodnar Electronics Ltd"


def test_bad_assignment_length_fails_the_load(spark):
    bad = dict(FILES, **{"ma_l.csv": FILES["ma_l.csv"] + ["MA-L,00008,Short,x"]})
    with pytest.raises(Exception):
        reg.load_registry(lines_df(spark, bad)).collect()


def test_rejects(spark):
    got = {(r.source, r.line_no): r.reason for r in reg.registry_rejects(lines_df(spark, FILES)).collect()}
    assert got[("ma_l.csv", 1)] == "not_assignment"
    assert got[("ma_l.csv", 9)] == "unparsed"
    assert got[("ma_l.csv", 13)] == "replaced"
    assert got[("ma_l.csv", 15)] == "not_assignment"


def test_longest_prefix_lookup(spark):
    registry = reg.build_registry(spark, lines_df(spark, FILES))
    macs = ["00:00:0c:12:34:56", "00:55:da:51:23:45", "00:55:da:61:23:45", "70:b3:d5:e3:d0:01",
            "70:b3:d5:e3:e0:01", "02:00:00:00:00:01", "03:00:00:00:00:01", "00:00:0c", "00:00:0C:12:34:56"]
    df = spark.createDataFrame([(m,) for m in macs], "hwaddr string")
    got = {r.hwaddr: r.org for r in reg.with_vendor(df, registry).collect()}
    assert got == {
        "00:00:0c:12:34:56": "Cisco Systems, Inc", "00:55:da:51:23:45": "Nanoleaf",
        "00:55:da:61:23:45": "IEEE Registration Authority", "70:b3:d5:e3:d0:01": "Leo Bodnar Electronics Ltd",
        "70:b3:d5:e3:e0:01": "IEEE Registration Authority", "02:00:00:00:00:01": "(private)",
        "03:00:00:00:00:01": "(unknown)", "00:00:0c": "Cisco Systems, Inc", "00:00:0C:12:34:56": "Cisco Systems, Inc",
    }


def test_vendor_join_broadcasts(spark):
    registry = reg.build_registry(spark, lines_df(spark, FILES))
    df = spark.createDataFrame([(f"00:00:0c:12:34:{i:02x}",) for i in range(10)], "hwaddr string")
    plan = reg.with_vendor(df, registry)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
