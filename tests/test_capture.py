"""Classic pcap files in both byte orders and precisions, and damaged ones."""

import datetime as dt
import struct

from arpledger.schemas import CAPTURE_FILES
from arpledger.sources import capture as cap

FRAME = bytes.fromhex("ffffffffffff00000c1234560806000108000604000100000c123456c000020a000000000000c0000201")


def pcap(order="<", nanos=False, link=1, records=((1_700_000_000, 5, FRAME),), cut=0):
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, link)
    for sec, frac, data in records:
        out += struct.pack(order + "IIII", sec, frac, len(data), len(data) + 18) + data
    return out[:len(out) - cut] if cut else out


def files_df(spark, files):
    now = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in files], CAPTURE_FILES)


def test_status_and_records(spark):
    files = [
        ("/captures/wlan1/a.pcap", pcap("<")),
        ("/captures/wlan1/b.pcap", pcap(">", nanos=True, records=((1_700_000_001, 123_456_789, FRAME),) * 2)),
        ("/captures/wlan1/c.pcap", pcap(link=113)),
        ("/captures/wlan1/d.pcap", pcap(records=((1, 0, FRAME), (2, 0, FRAME)), cut=5)),
        ("/captures/wlan1/e.pcap", pcap(records=())),
        ("/captures/wlan1/f.pcap", b"\x00\x01"),
        ("/captures/wlan1/g.pcap", pcap()[:20]),
    ]
    df = files_df(spark, files)
    status = {r.path[-6:]: (r.status, r.byte_order, r.precision, r.link_type, r.records)
              for r in cap.capture_status(df).collect()}
    assert status == {
        "a.pcap": ("ok", "little", "us", 1, 1), "b.pcap": ("ok", "big", "ns", 1, 2),
        "c.pcap": ("bad_link_type", "little", "us", 113, 0), "d.pcap": ("truncated", "little", "us", 1, 1),
        "e.pcap": ("empty", "little", "us", 1, 0), "f.pcap": ("bad_magic", None, None, None, 0),
        "g.pcap": ("short_header", "little", "us", None, 0),
    }
    recs = {(r.path[-6:], r.record_no): r for r in cap.capture_records(df).collect()}
    assert len(recs) == 1 + 2 + 1
    b1 = recs[("b.pcap", 1)]
    assert b1.ifname == "wlan1" and b1.frame == FRAME and b1.wire_len == len(FRAME) + 18
    assert b1.ts.replace(tzinfo=None) == dt.datetime(2023, 11, 14, 22, 13, 21, 123456)
