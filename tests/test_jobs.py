"""Whole jobs on a small landing folder, whose results are worked out by hand.

Frames and names are made up for the tests.  On eth0, A holds .10, loses it to B and gets it back, then takes
.11; a day later C takes .12 and sends one frame in A's name.  On eth1, B holds .10.
"""

import datetime as dt

import pytest

from arpledger.plans import analytics, frames, history, registry, watch
from arpledger.schemas import TABLES
from helpers import EPOCH, frames_df, ts

A, B, C = "00:00:0c:00:00:01", "02:00:00:00:00:02", "00:55:da:50:00:03"
NET, DAY, DAYS = "192.0.2.", 86400, [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
LINES = [("ma_l.csv", 1, "Registry,Assignment,Organization Name,Organization Address"), ("ma_l.csv", 2, "MA-L,00000C,Cisco,x"),
         ("ma_l.csv", 3, 'MA-L,0055DA,"Shared, Block",x'), ("ma_m.csv", 2, "MA-M,0055DA5,Nanoleaf,x"), ("ma_s.csv", 2, "MA-S,70B3D5000,Small,x")]


def arp(mac, ip, claimed=None):
    source, sender = (bytes.fromhex(m.replace(":", "")) for m in (mac, claimed or mac))
    return b"\xff" * 6 + source + bytes.fromhex("08060001080006040001") + sender + bytes([192, 0, 2, ip]) + bytes(6) + bytes([192, 0, 2, 1])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landing"))
    seen = [("eth0", 1, 0, arp(A, 10)), ("eth0", 1, 0, arp(A, 10)), ("eth0", 2, 60, arp(B, 10)), ("eth0", 3, 120, arp(A, 10)), ("eth0", 4, 180, arp(A, 11)),
            ("eth0", 5, 90_000, arp(C, 12)), ("eth0", 6, 90_060, arp(C, 10, A)), ("eth1", 1, 30, arp(B, 10))]
    frames_df(spark, seen).write.parquet(f"{root}/frames.parquet")
    asked = ts(10 * DAY)
    tables = {
        "oui_lines": LINES, "scope_rules": [], "hostnames": [(NET + "10", "printer.example")],
        "monitors": [("eth0", None, None, None, None, True), ("eth1", None, None, None, None, False)],
        "ipmap": [("eth0", 4, NET + "20", A, EPOCH, 5, EPOCH + 2 * DAY), ("eth0", 4, NET + "20", B, EPOCH + 100, 0, EPOCH + 3 * DAY)],
        "lookups": [(1, "eth0", NET + "20", None, True, asked), (2, "eth0", f" {NET}20\n", None, False, asked), (3, "eth0", "x" * 50, None, True, asked),
                    (4, "eth0", A.upper(), 6, True, asked), (5, "eth0", None, 6, True, asked), (6, "eth1", "FE80:0::1", None, False, asked),
                    (7, "eth1", "169.254.0.1", None, False, asked), (8, "eth1", "010.0.0.1", None, False, asked)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    """Sorted rows; times are in seconds since the first frame."""
    def plain(value):
        return round(value.timestamp()) - EPOCH if isinstance(value, dt.datetime) else value
    return sorted(tuple(map(plain, r)) for r in (df.select(*columns) if columns else df).collect())


def test_changes_and_history(spark, folder):
    assert rows(analytics.flip_flops(spark, folder)) == [("eth0", 4, NET + "10", 2, 1, 2, 60, 120)]
    assert rows(analytics.new_addresses_daily(spark, folder)) == [("eth0", DAYS[0], 4, 2), ("eth0", DAYS[1], 4, 1), ("eth1", DAYS[0], 4, 1)]
    assert rows(analytics.multi_address_macs(spark, folder)) == [("eth0", A, 2, [NET + "10", NET + "11"])]
    assert rows(analytics.current_devices(spark, folder), "ifname", "ipaddr", "hwaddr", "org", "first_seen", "seq") == [
        ("eth0", NET + "10", A, "Cisco", 120, 3), ("eth0", NET + "11", A, "Cisco", 180, 4), ("eth0", NET + "12", C, "Nanoleaf", 90_000, 5),
        ("eth1", NET + "10", B, "(private)", 30, 1)]
    assert rows(analytics.bindings_at(spark, folder, ts(90)), "ifname", "ipaddr", "hwaddr", "seq") == [("eth0", NET + "10", B, 2), ("eth1", NET + "10", B, 1)]


def test_devices_and_traffic(spark, folder):
    assert rows(analytics.private_mac_share(spark, folder)) == [("eth0", DAYS[0], 2, 1, 0.5), ("eth0", DAYS[1], 1, 0, 0.0), ("eth1", DAYS[0], 1, 1, 1.0)]
    assert rows(analytics.mac_roaming(spark, folder)) == [(B, 2, ["eth0", "eth1"], 30, 60)]
    assert rows(analytics.frequent_talkers(spark, folder)) == [("eth0", A, 0.6), ("eth0", C, 0.2), ("eth0", B, 0.2), ("eth1", B, 1.0)]
    assert rows(analytics.interface_activity(spark, folder)) == [
        ("eth0", 0, 4, 4, 0, 2, 2), ("eth0", 90_000, 2, 1, 1, 1, 1), ("eth1", 0, 1, 1, 0, 1, 1)]
    assert rows(registry.vendor_mix(spark, folder)) == [
        ("eth0", "(private)", 1, 1), ("eth0", "Cisco", 1, 3), ("eth0", "Nanoleaf", 1, 1), ("eth1", "(private)", 1, 1)]
    assert rows(analytics.reject_summary(spark, folder)) == [("eth0", DAYS[1], "arp_mac_mismatch", 1, 0)]
    assert rows(analytics.spoofing_suspects(spark, folder)) == [("eth0", C, 1, 1, 0, 1, 90_060, 90_060)]
    assert rows(frames.frame_addresses(spark, folder).where("seq = 5")) == [("eth0", 5, 4, C, "ff:ff:ff:ff:ff:ff", NET + "12", None, NET + "1")]


def test_watch(spark, folder):
    printer, none = "printer.example", "(none)"
    alerts = [("eth0", 1, "2024-01-01 00:00:00", printer, A, "Cisco", none, none), ("eth0", 2, "2024-01-01 00:01:00", printer, B, "(private)", A, "Cisco"),
              ("eth0", 3, "2024-01-01 00:02:00", printer, A, "Cisco", B, "(private)"), ("eth0", 4, "2024-01-01 00:03:00", "(unknown)", A, "Cisco", none, none),
              ("eth0", 5, "2024-01-02 01:00:00", "(unknown)", C, "Nanoleaf", none, none), ("eth1", 1, "2024-01-01 00:00:30", printer, B, "(private)", none, none)]
    columns = ["ifname", "seq", "date_time", "hostname", "new_hwaddr", "new_hwaddr_org", "old_hwaddr", "old_hwaddr_org"]
    assert rows(watch.watch_batch(spark, folder), *columns) == rows(watch.enrich_changes(spark, folder), *columns) == alerts
    assert rows(watch.notify_outbox(spark, folder), "ifname", "seq") == [("eth0", n) for n in range(1, 6)]
    assert rows(watch.alert_counts_daily(spark, folder)) == [
        ("eth0", DAYS[0], "changed", 2), ("eth0", DAYS[0], "new", 2), ("eth0", DAYS[1], "new", 1), ("eth1", DAYS[0], "new", 1)]


def test_lookups(spark, folder):
    found = {r.lookup_id: tuple(r)[1:] for r in history.classify_addresses(spark, folder).collect()}
    assert found == {
        1: ("ipv4", NET + "20", bytes([192, 0, 2, 20]), False), 2: ("ipv4", NET + "20", bytes([192, 0, 2, 20]), False), 3: ("invalid", None, None, None),
        4: ("mac", A, bytes.fromhex("00000c000001"), None), 5: (None,) * 4, 6: ("ipv6", "fe80::1", b"\xfe\x80" + bytes(13) + b"\1", True),
        7: ("ipv4", "169.254.0.1", bytes([169, 254, 0, 1]), True), 8: ("invalid", None, None, None)}
    old, new = (("eth0", "2024-01-01 00:00:00", 8, "(unknown)", NET + "20", A, "Cisco"), ("eth0", "2024-01-01 00:01:40", 7, "(unknown)", NET + "20", B, "(private)"))
    assert rows(history.answer_lookups(spark, folder)) == [(1, 1, *old), (1, 2, *new), (2, 1, *new)]


def test_refreshed_history_drops_what_retention_removes(spark, folder):
    kept = history.refresh_stored_history(spark, folder, EPOCH + 31 * DAY)
    assert rows(kept, "ipaddr", "hwaddr", "stored", "utime") == [
        (NET + "12", C, False, EPOCH + 90_000), (NET + "20", A, True, EPOCH + 2 * DAY), (NET + "20", B, True, EPOCH + 3 * DAY)]


def test_registry_stays_when_an_update_fails(spark, folder, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError, match="no vendor registry"):
        registry.read_registry(spark, root)
    before = rows(registry.update_vendor_db(spark, folder, root))
    assert ("ma_m", "00:55:da:5", "Nanoleaf") in before and len(before) == 4 + 4
    with pytest.raises(FileNotFoundError, match="ma_s.csv"):
        registry.publish_registry(spark, spark.createDataFrame(LINES[:4], TABLES["oui_lines"]), root)
    with pytest.raises(Exception, match="bad length"):
        registry.publish_registry(spark, spark.createDataFrame([*LINES, ("ma_l.csv", 9, "MA-L,00,Bad,x")], TABLES["oui_lines"]), root)
    assert rows(registry.read_registry(spark, root)) == before
    registry.publish_registry(spark, spark.createDataFrame([*LINES, ("ma_l.csv", 9, "MA-L,00000C,Renamed,x")], TABLES["oui_lines"]), root)
    assert ("ma_l", "00:00:0c", "Renamed") in rows(registry.read_registry(spark, root))
