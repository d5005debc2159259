"""The payload archive and the URL filter."""

import base64
import hashlib
import os
import re
from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F

from postpulse.llm import url_filter, warc

# Made-up pages; two payloads repeat, one is null and one empty.
PAGES = [
    (5, "http://a.net/x", "<p>é</p>"),
    (3, "http://b.net/\r\nWARC-Type: x", "<p>é</p>"),
    (9, None, None),
    (8, "http://c.net", ""),
    (1, "http://d.net", "y" * 200_000),
]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3
    got = warc.read_archive(spark, str(tmp_path / "archive")).withColumn("record", warc.record_bytes())
    rows = {r.id: r for r in got.collect()}
    assert {i: bytes(r.payload).decode() for i, r in rows.items()} == {i: html or "" for i, _, html in PAGES}
    assert b"WARC-Type: revisit\r\n" in rows[5].record and b"WARC-Refers-To: <urn:record:3>" in rows[5].record
    assert rows[3].record.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode()) and rows[3].header.count("\nWARC-Type") == 1


def test_page_records(spark):
    folder = data_dir("sf0.01")
    stored = spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()
    first, want = {}, {}
    for r in sorted(stored, key=lambda r: r.page_id):
        data = (r.html or "").encode()
        seen = first.setdefault(data, r.page_id)
        kind = ("response", None) if seen == r.page_id else ("revisit", seen)
        want[r.page_id] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind)
    assert {r[0]: tuple(r[1:]) for r in warc.page_records(spark, folder).collect()} == want


def test_repeated_and_unnamed_pages(spark, tmp_path):
    rows = [(5, "b", "x"), (5, "b", "x"), (5, "a", "x"), (None, "a", "x"), (7, "c", "x"), (None, None, "y"), (None, None, "y"), (8, None, None)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = warc.read_archive(spark, str(tmp_path / "archive")).select(
        "id", F.decode("payload", "UTF-8"), warc.header_value("WARC-Type"), warc.header_value("WARC-Refers-To"), warc.header_value("WARC-Date")
    ).collect()
    kinds = Counter((r[1], r[2], r[3]) for r in got)
    assert kinds == {
        ("x", "response", None): 1, ("x", "revisit", "<urn:record:5>"): 4, ("y", "response", None): 1, ("y", "revisit", "<urn:record:>"): 1,
        ("", "response", None): 1,
    }
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r[4]) for r in got)
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(empty, str(tmp_path / "empty"))
    assert warc.read_archive(spark, str(tmp_path / "empty")).count() == 0


def judge(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in url_filter.RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_urls(spark):
    urls = [r.url for r in spark.read.parquet(os.path.join(data_dir("sf0.01"), "pages.parquet")).collect()]
    urls += [None, "", "a.net/", "://", "http://", "x://NET/", "http://net", "http://net?/", "http://É.Example.NET/en/a?b#c", "http://example.net/en"]
    urls += ["http://xexample.com/de/", "http://a.example.com//de/", "http://org/fr/a/b/c#/d", "http://a..net/://x", "http://u@net:80/", "http://net/" + "a/" * 5000]
    urls += urls[-4:]
    pages = spark.createDataFrame([(i if i % 9 else None, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    got = url_filter.judge_urls(pages.selectExpr("*", "1 as rule"), rules).collect()
    assert sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in got), key=repr) == sorted(((u, *judge(u)) for u in urls), key=repr)
    partial = spark.createDataFrame([("block", "net", "/priv"), ("block", "com", "x")], "verdict string, host string, path string")
    some = spark.createDataFrame([(1, "http://a.net/private/x"), (2, "http://a.net/pri/v"), (3, "http://b.com/x")], "page_id long, url string")
    assert [r.verdict for r in url_filter.judge_urls(some, partial).orderBy("page_id").collect()] == ["block", "allow", "allow"]
    assert url_filter.judge_urls(some, partial.limit(0)).filter("rule is not null").count() == 0
