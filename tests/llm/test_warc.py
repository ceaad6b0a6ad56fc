import base64
import gzip
import glob
import hashlib

import pytest

from quarry.llm.warc import RECORD_START, archived_payloads, chunk_ends, read_archives, write_archives


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_no_chunk_can_be_taken_for_a_record_start():
    start = RECORD_START.decode()
    for text in ("", "x" * 40, start, start[4:], start[:-2], start * 3, "ab" + start[4:] + start, start[:-2] + start):
        for size in (1, 3, 7, 16, 1000):
            data, begin, parts = text.encode(), 0, []
            for end in chunk_ends(data, size):
                parts.append(data[begin:end])
                begin = end
            assert b"".join(parts) == data
            stored = b"".join(b"\r\n\r\n" + p + b"\r\n\r\n<next>" for p in parts)
            assert RECORD_START not in stored


@pytest.mark.parametrize("size", [5, 1 << 20])
def test_round_trip(spark, scratch, size):
    start = RECORD_START.decode()
    payloads = {1: "plain", 2: None, 3: "", 4: "plain", 5: "é\U0001f600" * 30, 6: f"a{start}b", 7: start, 8: start[4:], 9: "é\U0001f600" * 30,
                10: "\r\n\r\n", 11: "x" * 5000}
    records = spark.createDataFrame([(k, None if k == 1 else f"http://host/{k}\r\n", p, "x") for k, p in payloads.items()],
                                    "record_id long, url string, payload string, digest string")
    write_archives(records, f"{scratch}/a", "2024-01-01T00:00:00Z", size=size)
    got = archived_payloads(read_archives(spark, f"{scratch}/a")).collect()
    assert sorted(r.record_id for r in got) == sorted(payloads)
    first = {}
    for k, p in payloads.items():
        first.setdefault(p or "", k)
    for r in got:
        data = (payloads[r.record_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), digest(data))
        origin = first[payloads[r.record_id] or ""]
        assert (r.type, r.refers_to) == (("response", None) if origin == r.record_id else ("revisit", origin))


def test_files_hold_standard_records(spark, scratch):
    records = spark.createDataFrame([(1, "http://host/", "<p>hi</p>")], "record_id long, url string, payload string").coalesce(1)
    write_archives(records, f"{scratch}/a", "2024-01-01T00:00:00Z")
    data = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/a/*.gz"))
    head, _, rest = data.partition(b"\r\n\r\n")
    length = int(head.split(b"Content-Length: ")[1])
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert rest[:length].endswith(b"\r\n\r\n<p>hi</p>") and rest[length:] == b"\r\n\r\n"


def test_small_payloads_may_be_left_as_responses(spark, scratch):
    records = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abcd"), (4, None, "abcd")], "record_id long, url string, payload string")
    write_archives(records, f"{scratch}/a", "2024-01-01T00:00:00Z", min_revisit_bytes=3)
    got = {r.record_id: r.refers_to for r in archived_payloads(read_archives(spark, f"{scratch}/a")).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}
