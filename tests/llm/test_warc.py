"""Web archives: round trips of made-up pages, some of which hold archive records themselves."""

import base64
import hashlib
import re

import pytest

from shopstream.llm import warc

INNER = f"{warc.MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
HTML = [None, "", "é" * 3000, warc.MAGIC, INNER + INNER, INNER + INNER, f"a{warc.MAGIC}b{warc.MAGIC}{warc.MAGIC}", "\r\n\r\n", "\r\n" + INNER[:-20], "WARC/1.1", "\r\n", None]
SCHEMA = "page_id long, url string, html string, digest string"


def expected(rows, min_bytes=0):
    last = {}
    for page_id, _, html, _ in rows:
        last[html or ""] = max(last.get(html or "", -1), page_id)
    out = {}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        first = last[html or ""] if len(data) >= min_bytes else page_id
        sha = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[page_id] = ("response", None, len(data), sha, data) if page_id == first else ("revisit", first, len(data), sha, None)
    return out


@pytest.mark.parametrize(("files", "split", "min_bytes"), [(1, None, 0), (3, None, 4), (1, "3000", 0)])
def test_pages_come_back(spark, files, split, min_bytes):
    rows = [(i, None if i % 3 else "http://a/ b\r\nX: y", html, "x") for i, html in enumerate(HTML)]
    path = warc.write_archive(spark.createDataFrame(rows, SCHEMA).coalesce(files), min_bytes=min_bytes)
    if split:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = warc.read_archive(spark, path, payloads=True).collect()
        slim = warc.read_archive(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = expected(rows, min_bytes)
    assert len(got) == len(slim) == len(rows)
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) or (b"" if r.payload is not None else None)) for r in got} == want
    assert {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in slim} == {i: w[:4] for i, w in want.items()}


def test_files_are_plain_archives(spark):
    """Read with a few lines of Python that only follow the stated lengths."""
    path = warc.write_archive(spark.createDataFrame([(1, "u", "one", ""), (2, "u", "one", ""), (3, "v", INNER, "")], SCHEMA).coalesce(1))
    data = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect())
    types = []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        size = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
        types.append(re.search(rb"WARC-Type: (\w+)", head)[1])
        assert rest[size : size + 4] == b"\r\n\r\n"
        data = rest[size + 4 :]
    assert sorted(types) == [b"response", b"response", b"revisit"]


def test_null_and_repeated_ids(spark):
    rows = [(None, None, "same", ""), (5, None, "same", ""), (5, None, "same", ""), (None, None, "own", ""), (None, None, "own", "")]
    got = warc.read_archive(spark, warc.write_archive(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got if r.payload_bytes == 4) == [(0, "revisit", 5), (5, "response", None), (5, "response", None)]
    assert [(r.page_id, r.record_type) for r in got if r.payload_bytes == 3] == [(None, "response")] * 2
    assert warc.read_archive(spark, warc.write_archive(spark.createDataFrame([], SCHEMA))).count() == 0
