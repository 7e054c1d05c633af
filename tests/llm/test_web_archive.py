import base64
import hashlib
import os

from tidemark.llm.web_archive import archive, find, index_captures, read_records, url_key, write_archives

# Pages made up for the test, with odd addresses and payloads.
ROWS = [(1, "http://www.a.example/x?q=1", "<p>same</p>"), (2, "https://a.example:8443/", "<p>same</p>"), (3, None, None), (4, "http://[bad", ""),
        (5, "http://b.a.example/", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "http://c.example/\r\nX: y", "é" * 100_000), (6, "http://c.example/", "é" * 100_000)]


def expected(rows, least):
    first = {}
    for page, _, html in rows:
        first[html or ""] = min(page, first.get(html or "", page))
    for page, _, html in rows:
        data = (html or "").encode()
        to = first[html or ""] if len(data) >= least and first[html or ""] != page else None
        yield page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if to is None else "revisit", to


def check(pages, least=0):
    rows = [(r.page_id, r.url, r.html) for r in pages.collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted((tuple(r)[:5] for r in archive(pages, least).collect()), key=key) == sorted(expected(rows, least), key=key)


def test_records_come_back(spark, sf001):
    pages = spark.createDataFrame(ROWS, "page_id bigint, url string, html string")
    check(pages)
    check(pages, 50)
    check(pages.limit(0))
    check(spark.read.parquet(os.path.join(sf001, "pages.parquet")))


def test_lookup_reads_the_captures_of_an_address(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    wanted = pages.where("page_id % 10 = 3").union(spark.createDataFrame([(0, "http://nowhere.example/", "")], pages.schema))
    found = read_records(find(index_captures(write_archives(pages)), wanted)).collect()
    keys = {url_key(r.url) for r in wanted.collect()}
    assert {r.page_id for r in found} == {r.page_id for r in pages.collect() if url_key(r.url) in keys}


def test_keys_sort_by_reversed_host():
    assert url_key("https://www.blog.example.com:443/a?b=c#d") == "com,example,blog)/a?b=c"
