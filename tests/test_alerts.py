"""Notification text of an enriched change."""

from arpledger.operators.enrich import alert_messages


def test_summary_and_body(spark):
    row = ("2024-01-01 00:00:00", "eth0", "printer.example", "192.0.2.10", "00:55:da:51:23:45", "Nanoleaf",
           "00:00:0c:12:34:56", "Cisco Systems, Inc", 7)
    cols = ("date_time string, ifname string, hostname string, ipaddr string, new_hwaddr string, "
            "new_hwaddr_org string, old_hwaddr string, old_hwaddr_org string, seq bigint")
    got = alert_messages(spark.createDataFrame([row], cols)).collect()[0]
    assert got.summary == "IP address 192.0.2.10 changed from 00:00:0c:12:34:56 to 00:55:da:51:23:45"
    assert got.body == (
        "             timestamp: 2024-01-01 00:00:00\n"
        "             interface: eth0\n"
        "              hostname: printer.example\n"
        "            ip address: 192.0.2.10\n"
        "  new ethernet address: 00:55:da:51:23:45\n"
        "      new ethernet org: Nanoleaf\n"
        "  old ethernet address: 00:00:0c:12:34:56\n"
        "      old ethernet org: Cisco Systems, Inc\n"
        "\n")
