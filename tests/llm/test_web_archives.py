from __future__ import annotations

import base64
import gzip
import hashlib
import os

from stratus.llm.web_archives import read_archives, write_archives

PAGES = "page_id long, url string, html string, extra int"
DATE = "2025-01-01T00:00:00Z"
ROWS = [
    (1, "http://a/", "<p>same</p>", 0), (5, "http://b/\r\nX: 1", "<p>same</p>", 0), (3, None, "<p>same</p>", 0), (4, "http://é/", "né\r\n\r\n", 0),
    (6, "u", None, 0), (7, "u", "", 0), (None, "u", "<p>same</p>", 0), (8, "u", "x" * 300_000, 0), (9, "u", "y", 0), (9, "u", "y", 0),
]


def files(folder):
    return {name: open(os.path.join(folder, name), "rb").read() for name in sorted(os.listdir(folder)) if name.endswith(".warc.gz")}


def test_round_trip(spark, tmp_path):
    folder = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(ROWS, PAGES), folder, DATE, roll_bytes=400, shard_bytes=200_000)
    found = read_archives(spark, folder).collect()
    expected = []
    for page, _, html, _ in ROWS:
        payload = (html or "").encode()
        largest = max(p for p, _, other, _ in ROWS if p is not None and (other or "") == (html or ""))
        older = largest if page is not None and page < largest else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page or 0, older or 0, "revisit" if older else "response", len(payload), digest, None if older else payload))
    key = lambda row: row[:5]
    assert sorted(((r.page_id or 0, r.refers_to or 0, r.record_type, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload is not None else None) for r in found), key=key) == sorted(expected, key=key)


def test_files_are_the_same_for_any_partitioning_and_complete(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i % 7}", f"page {i % 90} " * 50, 0) for i in range(400)], PAGES)
    one = write_archives(pages.coalesce(1), str(tmp_path / "one"), DATE, roll_bytes=5_000, shard_bytes=60_000).collect()
    write_archives(pages.repartition(7), str(tmp_path / "two"), DATE, roll_bytes=5_000, shard_bytes=60_000)
    made = files(tmp_path / "one")
    assert made == files(tmp_path / "two") and len(made) > 4
    assert {r.file: (r.bytes, r.sha256) for r in one} == {name: (len(data), hashlib.sha256(data).hexdigest()) for name, data in made.items()}
    assert sum(gzip.decompress(data).count(b"WARC/1.1\r\n") for data in made.values()) == sum(r.records for r in one) == 400
    assert not [name for name in os.listdir(tmp_path / "one") if name.startswith("_temporary")]


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    assert write_archives(spark.createDataFrame([], PAGES), folder, DATE).count() == 0
    assert read_archives(spark, folder).count() == 0
