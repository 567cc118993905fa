"""Host-name sentinels for invalid, link-local and unnamed addresses."""

from arpledger.operators.enrich import with_hostname


def test_sentinels(spark):
    dim = spark.createDataFrame([("192.0.2.10", "printer.example"), ("2001:DB8::0:5", "v6.example.")],
                                "ipaddr string, hostname string")
    addrs = ["192.0.2.10", "192.0.2.11", "fec0::1", "fe80::1", "febf::1", "169.254.1.1", "10.0.254.169",
             "not-an-ip", "2001:db8::5"]
    df = spark.createDataFrame([(a,) for a in addrs], "ipaddr string")
    got = {r.ipaddr: r.hostname for r in with_hostname(df, dim).collect()}
    assert got == {
        "192.0.2.10": "printer.example", "192.0.2.11": "(unknown)", "fec0::1": "(unknown)",
        "fe80::1": "(link-local)", "febf::1": "(link-local)", "169.254.1.1": "(link-local)",
        "10.0.254.169": "(unknown)", "not-an-ip": "(none)", "2001:db8::5": "v6.example.",
    }
