"""Web archives: exact round trips over pages made up for these tests, split at every kind of place."""

import gzip
import hashlib
import io
import os

import pytest

from rillet.llm import warc

SAME = "<p>" + "same text " * 200
PAGES = [(1, "https://a.example/1", SAME), (2, None, SAME), (9, "https://a.example/9\r\nX: y", SAME), (4, "u", "short"),
         (5, "u", "short"), (6, "u", None), (7, "u", ""), (8, "u", "naïve 🎉 \x00\x1f " * 100_000),
         (10, "u", "x" * 1000), (11, "u", "x" * 1000), (12, "u", "y" * 999), (13, "u", "y" * 999), (None, "u", SAME)]
REFERS = {1: 9, 2: 9, None: 9, 10: 11}


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, path string").repartition(3)


def test_pages_come_back_from_their_archives(pages):
    got = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    assert len(got) == len(PAGES)
    for page, url, html in PAGES:
        raw, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", REFERS[page]) if page in REFERS else ("response", None))
        assert row.url == (url and url.replace("\r\n", "%0D%0A"))
    assert warc.archive_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("split", [700, 5_000, 1 << 20])
def test_each_record_is_read_once_whatever_the_splits(pages, tmp_path, split):
    rows = pages.selectExpr("concat('urn:x:', coalesce(page_id, 0)) AS record_id", "url", "html AS payload",
                            "CAST(null AS string) AS refers_to")
    files = warc.write_archives(rows, str(tmp_path / "out"))
    listed = warc.list_archives(pages.sparkSession, str(tmp_path / "out"))
    assert sorted(r.length for r in listed.collect()) == sorted(r.length for r in files.collect())
    found = warc.read_archives(listed, split).collect()
    payloads = sorted(bytes(r.payload) for r in found if r.headers["WARC-Type"] == "response")
    assert payloads == sorted((html or "").encode() for _, _, html in PAGES)
    assert all(r.complete for r in found)


def read_in_parts(raw, size):
    file = io.BytesIO(raw)
    return [m for start in range(0, len(raw), size) for m in warc.members(file, start, start + size, 64)]


def test_false_and_broken_members():
    good = [warc.record({"WARC-Type": "metadata", "N": str(i)}, os.urandom(50 * i)) for i in range(6)]
    other = gzip.compress(b"not an archive record") + warc.MAGIC + b"\x00" * 20 + warc.MAGIC
    raw = good[0] + good[1] + other + good[2] + good[3][:60] + good[4] + good[5][:-3]
    for size in (1, 7, 100, 10_000):
        found = read_in_parts(raw, size)
        fields = [(warc.parse_record(data)[0].get("N"), whole) for _, data, whole in found]
        assert fields[:3] == [("0", True), ("1", True), ("2", True)]
        assert fields[-2:] == [("4", True), ("5", False)]
    assert warc.parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")[3] is False
    assert warc.stated_sha1({"WARC-Payload-Digest": "sha1:" + "A" * 32}) == "0" * 40
