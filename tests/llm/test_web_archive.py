"""The web archive: exact round trips, revisits, and searches through the index. All pages are made up."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import warc_records, web_archive

LONG = "<p>" + "long page " * 200
PAGES = [
    (1, "http://WWW.Example.com:80/a?x=1#top", LONG, "x"), (2, "https://example.com/b", LONG, "x"),
    (3, "https://user@shop.example.com", LONG, None), (3, "https://user@shop.example.com", LONG, None),
    (4, "http://example.org/", "short", ""), (5, "http://example.org/", "short", ""),
    (6, None, None, "x"), (7, "no address\n", "é\r\n\r\n語 😀", "x"), (None, "http://example.org/", "", "x"),
    (-8, "http://example.org/", "<b>" * 300_000, "x"),
]
SCHEMA = "page_id bigint, url string, html string, key string"


def expected(rows):
    """Rows as they should be read back, by comparing every page with every other."""
    out, kept = [], set()
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        same = [p for p, _, h, *_ in rows if (h or "").encode() == payload]
        keep = max((p for p in same if p is not None), default=None)
        revisit = len(same) > 1 and len(payload) >= 1000 and (page_id != keep or payload in kept)
        if page_id == keep:
            kept.add(payload)
        kind = ("revisit", keep) if revisit else ("response", None)
        out.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    return Counter(out)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive") / "pages")
    web_archive.write_archive(spark.createDataFrame(PAGES, SCHEMA).repartition(3), folder)
    return folder


def test_pages_come_back_whole(spark, archive):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    found = web_archive.find_captures(pages.select(web_archive.capture_key().alias("key")), archive)
    rows = web_archive.read_captures(found, archive).collect()
    kept = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert Counter(tuple(r[c] for c in kept) for r in rows) == expected(PAGES)
    texts = {p: (h or "").encode() for p, _, h, _ in PAGES}
    assert all(bytes(r.payload) == texts[r.page_id] for r in rows if r.record_type == "response")
    assert {r.url for r in rows if r.page_id == 7} == {"no%20address%0A"}


def test_searches_by_url_and_site(spark, archive):
    def pages(prefix):
        captures = web_archive.find_captures(spark.createDataFrame([(prefix,)], "key string"), archive)
        return sorted((r.page_id is not None, r.page_id) for r in web_archive.read_captures(captures, archive).collect())

    assert [p for _, p in pages("org,example)/ ")] == [None, -8, 4, 5]
    assert [p for _, p in pages("com,example,")] == [1, 3, 3]
    assert pages("com,absent)/ ") == []


def test_search_over_many_blocks_and_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "CAPTURES_A_BLOCK", 7)
    pages = spark.range(500).select(
        F.col("id").alias("page_id"), F.concat(F.lit("http://a.test/"), F.col("id") % 3).alias("url"), F.lit("x").alias("html")
    )
    folder = str(tmp_path / "many")
    web_archive.write_archive(pages, folder)
    key = web_archive.capture_key().alias("key")
    for keys in (pages.select(key), pages.select(F.concat(web_archive.site_key(), F.lit(" ")).alias("key"))):
        found = web_archive.read_captures(web_archive.find_captures(keys, folder), folder, payload=False)
        assert sorted(r.page_id for r in found.collect()) == list(range(500))


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    none = spark.createDataFrame([], SCHEMA)
    web_archive.write_archive(none, folder)
    found = web_archive.find_captures(none.select("key"), folder)
    assert web_archive.read_captures(found, folder).count() == 0


def test_damaged_payload_is_noticed():
    import gzip

    record = gzip.decompress(warc_records.write_record("1", "u", b"payload", "2020-01-01T00:00:00Z", None, False))
    with pytest.raises(ValueError, match="damaged"):
        warc_records.read_record(gzip.compress(record.replace(b"payload", b"pavload")))
