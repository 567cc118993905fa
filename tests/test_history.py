"""Stored history: groups of devices, validation, snapshots that keep their types, scope rules."""

import pytest

from arpledger.operators import decode, filters
from arpledger.operators import history as hist
from arpledger.operators import registry
from arpledger.plans import history as plans
from arpledger.schemas import TABLES
from helpers import frames_df

MAC = "02:00:00:00:{:02x}:{:02x}".format


def ipmap(spark, rows):
    """rows: (ifname, ipaddr, hwaddr, sec, utime)."""
    return spark.createDataFrame([(i, 4, ip, h, s, 0, u) for i, ip, h, s, u in rows],
                                 "ifname string, iptype int, ipaddr string, hwaddr string, sec bigint, usec int, utime bigint")


def test_long_chain_of_shared_addresses_is_one_group(spark):
    n = 301
    rows = [("eth0", f"10.0.{i // 200}.{i % 200}", MAC(*divmod(m, 256)), 1, 1) for i in range(n - 1) for m in (i, i + 1)]
    rows += [("eth1", "10.0.0.1", MAC(0, 5), 1, 1), ("eth1", "10.0.0.2", MAC(0, 7), 1, 1)]
    found = hist.device_groups(ipmap(spark, rows)).collect()
    assert {(r.group_mac, r.macs, r.addresses) for r in found if r.ifname == "eth0"} == {(MAC(0, 0), n, n - 1)}
    assert {(r.hwaddr, r.group_mac, r.macs, r.addresses) for r in found if r.ifname == "eth1"} == {(m, m, 1, 1) for m in (MAC(0, 5), MAC(0, 7))}


def test_address_with_a_line_end_is_not_canonical(spark):
    found = hist.validate_history(ipmap(spark, [("eth0", "10.0.0.1\n", MAC(0, 1), 1, 2), ("eth0", "10.0.0.1", MAC(0, 1) + "\n", 1, 2),
                                                ("eth0", "10.0.0.1", MAC(0, 1), 1, 2)])).collect()
    assert sorted(str(r.reason) for r in found) == ["None", "bad_hwaddr", "bad_ipaddr"]


def test_snapshot_keeps_interface_names_that_look_like_numbers(spark, tmp_path):
    ipmap(spark, [("007", "10.0.0.1", MAC(0, 1), 2_000_000_000, 2_000_000_000)]).write.parquet(str(tmp_path / "ipmap.parquet"))
    spark.createDataFrame([], TABLES["monitors"]).write.parquet(str(tmp_path / "monitors.parquet"))
    assert [r.ifname for r in plans.expire_history(spark, str(tmp_path)).collect()] == ["007"]


def test_registry_with_a_bad_line_fails_whatever_is_read(spark):
    lines = spark.createDataFrame([("ma_l.csv", 2, "MA-L,00000C,Good,x"), ("ma_l.csv", 3, "MA-L,00000,Bad,x")], TABLES["oui_lines"])
    with pytest.raises(Exception, match="bad length"):
        registry.load_registry(lines).count()


def test_frames_are_cut_before_they_are_shuffled(spark, capsys):
    decode.read_frames(frames_df(spark, [("eth0", 1, 0, b"x" * 500)]), 128).explain()
    plan = capsys.readouterr().out
    assert "substring(frame" in plan[plan.index("Exchange"):]


def test_scope_rules(spark):
    def arp(sender, target, mac=b"\2\0\0\0\0\1"):
        return b"\xff" * 6 + mac + bytes.fromhex("08060001080006040001") + mac + bytes(sender) + bytes(6) + bytes(target)
    frames = decode.cut_frames(frames_df(spark, [
        ("in", 1, 0, arp((10, 0, 0, 1), (10, 9, 0, 1))), ("in", 2, 0, arp((10, 1, 0, 1), (10, 0, 0, 1))), ("out", 3, 0, arp((10, 0, 0, 1), (10, 1, 0, 1))),
        ("out", 4, 0, arp((10, 2, 0, 1), (10, 0, 0, 1), b"\2\0\0\0\0\2")), ("out", 5, 0, arp((10, 2, 0, 1), (10, 3, 0, 1))), ("free", 6, 0, arp((1, 1, 1, 1), (2, 2, 2, 2)))]))
    rules = spark.createDataFrame([(1, "in", "Include", "10.0.0.0/16", "src"), (2, "out", "exclude", "10.0.0.0/16", "src"),
                                   (3, "out", "exclude", "02:00:00:00:00:02", "any")], "rule_id bigint, ifname string, action string, target string, direction string")
    assert sorted(r.seq for r in filters.scope_filter(filters.discovery_filter(frames), rules).collect()) == [1, 5, 6]
