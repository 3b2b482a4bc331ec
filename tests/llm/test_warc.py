"""Derived archive records of small responses."""

from __future__ import annotations

import gzip
import time
import zlib

import pyarrow as pa

from marquee.llm.warc import attributes, build_derivatives, derived_records, digest, page_source, parse_record, serialized, visible_text

PAGE = ('<!DOCTYPE html><html lang="FR"><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no > --><p>One<b> two</b>\n'
        'three<br>4 &lt; 5<script>var t="</p>";</script><a href=\'/x?a=1&amp;b=2\'>link</a></p></body></html>')


def response(page: bytes, kind="response", ident="<urn:uuid:1>"):
    message = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + page
    return serialized({"WARC-Type": kind, "WARC-Record-ID": ident, "WARC-Target-URI": "http://a.example/", "WARC-Date": "2024-01-01T00:00:00Z",
                       "WARC-Payload-Digest": digest(page), "Content-Length": str(len(message))}, message)


def test_records_refer_to_their_source(spark):
    rows = [(response(PAGE.encode()), 1), (response(b"x", "request"), 2), (None, 3), (b"", 4), (response(b"", ident="<urn:uuid:2>"), 5)]
    found = build_derivatives(spark.createDataFrame(rows, "record binary, record_id int")).collect()
    assert len(found) == 4
    made = {r["warc_type"]: r for r in found if r["refers_to"] == "<urn:uuid:1>"}
    assert made["conversion"]["block"].decode() == "One two three\n4 < 5link"
    assert made["metadata"]["block"].decode().splitlines() == [
        "title: A & B", "language: fr", "content-type: text/html; charset=utf-8", "outlink: /x?a=1&b=2"]
    for row in found:
        assert row["headers"]["WARC-Refers-To"] == row["refers_to"] and row["headers"]["WARC-Date"] == "2024-01-01T00:00:00Z"
        assert row["headers"]["WARC-Block-Digest"] == digest(bytes(row["block"]))
        assert parse_record(serialized(row["headers"], bytes(row["block"]))) == (row["headers"], bytes(row["block"]))
    assert made["metadata"]["headers"]["WARC-Refers-To-Payload-Digest"] == digest(PAGE.encode())


def test_unfinished_markup():
    assert visible_text("<p>a<script>b") == "a" and visible_text("a < b <!-- c") == "a < b" and visible_text("") == ""


def test_long_broken_markup_is_read_once():
    started = time.monotonic()
    for part in ("<a ", "<p ", "<title>", "<title ", "<html ", "<a href='", "<script", "<!-", "</p "):
        for end in ("", ">"):
            derived_records(response((part * (1_000_000 // len(part)) + end).encode()))
    assert time.monotonic() - started < 60


def test_links_of_odd_tags():
    page = "<a name=x><a HREF = \"/1>2\">a</a><A class=y href='/3'><a href=/4>b</a><abbr href=/5><a href=/6"
    assert list(attributes(page, "a", "href")) == ["/1>2", "/3", "/4", "/6"]


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>A</title><style>p{}</style><script>x='<body>'</script>"
    for gap in ("</head><body>", "<body>", "</head>", ""):
        assert visible_text(head + gap + "<p>One<p>two") == "One\ntwo"


def test_source_headers_are_kept():
    message = b"HTTP/1.1 200 OK\r\nServer: a\r\nVary: b\r\nVary: c\r\n\r\n<p>x"
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:3>", "WARC-Block-Digest": digest(message), "WARC-Truncated": "length",
              "Content-Type": "application/http", "Content-Length": str(len(message))}
    metadata, conversion = derived_records(serialized(source, message))
    assert metadata["block"].decode().splitlines() == ["server: a", "vary: b, c"]
    kept = dict(metadata["headers"])
    assert "WARC-Truncated" not in kept and kept["WARC-Refers-To-Truncated"] == "length"
    assert kept["WARC-Refers-To-Content-Type"] == "application/http"
    assert kept["WARC-Type"] == "metadata" and kept["WARC-Block-Digest"] == digest(metadata["block"])
    assert kept["WARC-Refers-To-Block-Digest"] == dict(conversion["headers"])["WARC-Refers-To-Block-Digest"] == digest(message)


def test_packed_bodies():
    page = "<p>é</p>".encode() * 50
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(page[:90]) + gzip.compress(page[90:]), "deflate": zlib.compress(page), "Deflate": raw.compress(page) + raw.flush(),
              "br": pa.compress(page, "brotli", asbytes=True), "zstd": pa.compress(page, "zstd", asbytes=True), "identity": page}
    for coding, body in packed.items():
        chunks = b"".join(b"%x;n=1\r\n%s\r\n" % (len(x), x) for x in (body[:7], body[7:])) + b"0\r\n\r\n"
        head = f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\n".encode()
        for message in (head + b"\r\n" + body, head + b"Transfer-Encoding: chunked\r\n\r\n" + chunks, head + b"\r\n" + page):
            assert page_source(message)[1] == page.decode()
