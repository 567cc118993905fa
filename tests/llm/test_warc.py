import base64
import hashlib

import zstandard

from arpledger.llm import warc


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_come_back_and_copies_refer_to_the_largest_id(frame, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (5, "http://b/ \r\nx", "<p>é</p>"), (3, None, "<p>é</p>"), (2, "u", None), (9, "u", ""), (7, "v", "x" * 90_000),
             (8, "v", "WARC/1.1\r\n\r\n"), (None, "w", "<p>é</p>"), *((i, "w", f"page {i}") for i in range(20, 60))]
    index = warc.write_archives(frame(pages, "page_id long, url string, html string"), str(tmp_path), frame_bytes=4096)
    found = {r.page_id: r for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha1(payload))
        if page_id is None or page_id == max(same):
            assert (r.record_type, r.refers_to, r.payload) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", max(same), None)


def test_frames_open_alone_by_the_seek_table(frame, tmp_path):
    warc.write_archives(frame([(i, "u", f"<p>{i}</p>" * 50) for i in range(200)], "page_id long, url string, html string"), str(tmp_path), 4096)
    system, root = warc.open_folder(str(tmp_path))
    count = 0
    for file in tmp_path.glob("*.warc.zst"):
        whole = b""
        with system.open_input_file(str(file)) as source:
            for start, packed, full in warc.seek_table(source):
                data = zstandard.ZstdDecompressor().decompress(source.read_at(packed, start))
                assert len(data) == full and data.startswith(b"WARC/1.1\r\n")
                whole += data
        # The bundle is also one ordinary Zstandard file.
        assert zstandard.ZstdDecompressor().stream_reader(file.read_bytes(), read_across_frames=True).read() == whole
        count += whole.count(b"WARC/1.1\r\n")
    assert count == 200


def test_empty_table(frame, tmp_path):
    index = warc.write_archives(frame([], "page_id long, url string, html string"), str(tmp_path))
    assert warc.read_archives(index, str(tmp_path)).collect() == []
