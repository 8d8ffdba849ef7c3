"""Archives must give back every page."""

import gzip
from base64 import b32encode
from hashlib import sha1

from etlsmith.llm.archives import archived, record, stream_records


def test_round_trip(spark):
    # Made-up pages: copies, an empty and a null payload, odd addresses, repeated and missing ids.
    rows = [(i, f"http://x/{i}", f"<p>{i % 7}é</p>" * 50) for i in range(40)]
    rows += [(100, None, None), (101, "a b\r\nc", ""), (102, "é", "x" * 300_000), (103, "u", "once\r\n\r\nonly"), (103, "u", "once\r\n\r\nonly"), (None, "u", "none")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as archive").repartition(3)
    head = {}
    for page_id, _, html in rows:
        head[html or ""] = max(page_id or 0, head.get(html or "", 0))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = head[html or ""]
        again = page_id is not None and page_id < first
        expected.append((page_id, len(payload), b32encode(sha1(payload).digest()).decode(), "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, archived(pages).collect()), key=str) == sorted(expected, key=str)
    assert archived(pages.limit(0)).collect() == []


def test_streams_with_one_or_many_members():
    one = record("response", 1, "u", "d", "x", b"h\r\n\r\n", b"body")
    for stream in (gzip.compress(one * 3), gzip.compress(one) * 3):
        chunks = (stream[i : i + 7] for i in range(0, len(stream), 7))
        assert [body for _, body in stream_records(chunks)] == [b"h\r\n\r\nbody"] * 3
