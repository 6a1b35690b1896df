"""Operators over web pages. All pages and archives are made up here."""

import base64
import hashlib

import pytest

from dropwise.llm.components import connected_components
from dropwise.llm.urls import declared_aliases, judge_urls
from dropwise.llm.warc import archive_pages, read_archives

PAGES = "page_id long, url string, html string, rule string, digest string"


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(501, 700)]
    got = connected_components(spark.createDataFrame([*chain, *star, (7, 7), (9, 3), (3, 9), (None, 4)], "a long, b long")).collect()
    want = {k: 100 for k in range(100, 161)} | {k: 500 for k in range(500, 700)} | {3: 3, 9: 3}
    assert len(got) == len(want) and {r["node"]: r["component"] for r in got} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rules_and_aliases(spark):
    canonical = lambda u: f'<head><link href="{u}" rel="canonical"></head>'
    pages = [
        (1, "http://A.Example.NET/en/x?q=1", None), (2, "https://example.net/de/", ""), (3, "http://b.example.com/de/1#t", "x"), (4, "http://x.org/fr/", "x"),
        (5, "http://mirror.info/a", canonical("https://bad.net/home")), (6, "http://second.info/b", canonical("//mirror.info/a")),
        (7, "http://both.info/", canonical("http://bad2.net/")), (8, "http://fine.org/fr/z", canonical("http://both.info/")),
        (9, "http://jump.info/p", '<meta http-equiv="refresh" content="0; url=/q">'), (10, "http://jump.info/q", canonical("http://x.example.com/de/9")),
        (11, None, "x"), (12, "no scheme", canonical("http://bad.net/home")), (13, "http://notnet", "x"), (14, "http://plain.net", "x"), (15, "ftp://UPPER.org", None),
    ]
    rows = [(*p, "clash", "clash") for p in pages]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"], r["decided_by"]) for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow", "rule"), 2: ("example.net", "/de/", "net/", "block", "rule"),
        3: ("b.example.com", "/de/1", "example.com/de/", "block", "rule"), 4: ("x.org", "/fr/", "org/fr/", "allow", "rule"),
        5: ("mirror.info", "/a", None, "block", "alias"), 6: ("second.info", "/b", None, "block", "alias"),
        7: ("both.info", "/", None, "allow", "alias"), 8: ("fine.org", "/fr/z", "org/fr/", "allow", "rule"),
        9: ("jump.info", "/p", None, "block", "alias"), 10: ("jump.info", "/q", None, "block", "alias"),
        11: ("", "", None, "allow", "default"), 12: ("", "", None, "allow", "default"), 13: ("notnet", "", None, "allow", "default"),
        14: ("plain.net", "", None, "allow", "default"), 15: ("upper.org", "", None, "allow", "default"),
    }
    assert judge_urls(spark.createDataFrame([], PAGES)).count() == 0


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archive_round_trip(spark, small_splits):
    record = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    bodies = [
        None, "", "", "same", "same", "same", "é漢" * 400, "WARC/1.0\r\n", "x WARC/1.0\r\n\r\n\r\n", record.format(1, "q") + record.format(2, "qq"), record.format(99, "q"),
        "\r\n\r\n" * 50, "WARC/1.0\r\n" * 200, record.format(0, "") * 60, *(f"page {k} " * k for k in range(200)),
    ]
    rows = [(k, f"http://h.org/{k}" if k % 3 else None, b, "clash", "clash") for k, b in enumerate(bodies)]
    got = {r["page_id"]: tuple(r)[1:] for r in archive_pages(spark.createDataFrame(rows, PAGES).repartition(3)).collect()}
    largest = {b or "": k for k, b in enumerate(bodies)}
    want = {}
    for k, b in enumerate(bodies):
        first = largest[b or ""]
        want[k] = (len((b or "").encode()), digest(b), "response" if first == k else "revisit", None if first == k else first)
    assert got == want
    assert archive_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_archives_of_others(spark, tmp_path, small_splits):
    """A file with a record of another kind first, lower-case fields, and an end that is cut off."""
    head = "WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    body = "WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <r>\r\ncontent-length: 3\r\n\r\nxyz\r\n\r\n"
    (tmp_path / "one.warc").write_bytes((head + body + "WARC/1.0\r\nWARC-Type: resp").encode())
    got = [(r["id"], r["type"], r["payload_bytes"], r["payload_digest"]) for r in read_archives(spark, str(tmp_path)).orderBy("at").collect()]
    assert got == [("<i>", "warcinfo", 5, digest("abcde")), ("<r>", "response", 3, digest("xyz"))]


@pytest.mark.parametrize("url, target, full", [
    ("http://a.com/x/y?q=1", "z.php?p=2", "a.com/x/z.php?p=2"), ("http://a.com/x/y?q=1", "?p=2", "a.com/x/y?p=2"), ("http://a.com/x/y", "../z", "a.com/z"),
    ("http://a.com/x/y", "../../../z", "a.com/z"), ("http://a.com/x/y", "./b/../c", "a.com/x/c"), ("http://a.com", "z", "a.com/z"), ("http://a.com/x/", "/z", "a.com/z"),
    ("http://a.com/x/y", "https://B.com/z", "b.com/z"), ("http://a.com/x/y", "mailto:me", None), ("no address", "z", None),
])
def test_relative_targets_are_resolved(spark, url, target, full):
    pages = spark.createDataFrame([(url, f'<link rel="canonical" href="{target}">')], "url string, html string")
    assert [r["b"] for r in declared_aliases(pages).collect()] == ([full] if full else [])
