import gzip
import time
import zlib

import pytest

from quadrules.llm import warc

PAGE = b"<title>T</title><p>Some words</p><a href='/u'>L</a>" * 3


def chunked(data):
    parts = [data[i : i + 20] for i in range(0, len(data), 20)]
    return b"".join(b"%X;x=y\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize(
    ("fields", "payload"),
    [
        (b"Content-Encoding: gzip", gzip.compress(PAGE[:60]) + gzip.compress(PAGE[60:])),
        (b"Content-Encoding: deflate", zlib.compress(PAGE)),
        (b"Content-Encoding: deflate", zlib.compress(PAGE, wbits=-15)),
        (b"Transfer-Encoding: chunked", chunked(PAGE)),
        (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(PAGE))),
        (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", PAGE),
    ],
)
def test_text_of_encoded_responses(spark, fields, payload):
    block = b"HTTP/1.1 200 OK\r\n" + fields + b"\r\n\r\n" + payload
    rows = [("r", "http://a.example/", "2026-01-01T00:00:00Z", block)]
    responses = spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, block binary"
    )
    found = {r["type"]: r for r in warc.derived_records(responses).collect()}
    assert found["conversion"]["block"] == warc.plain_text(PAGE.decode())
    assert '"title": "T", "links": ["/u", "/u", "/u"]' in found["metadata"]["block"]
    assert found["conversion"]["source_payload_digest"] == warc.digest(payload)


@pytest.mark.parametrize("charset", ["idna", "undefined", "utf-7", "unicode_escape", "no-such", "punycode", "hex", "latin-1"])
def test_any_charset_gives_text_that_can_be_written(charset):
    fields = {"content-type": f"text/html; charset={charset}"}
    text = warc.decoded(fields, b"caf\xe9 +2AA- \\ud800 <p>words")
    assert text.encode() and text.endswith("<p>words")


@pytest.mark.parametrize("part", ["<!--", "<script>", "<script", "<a ", "<title>", "<a href='", "<p", "</", "<a href "])
def test_unclosed_tags_take_no_longer_than_others(part):
    began = time.monotonic()
    found = warc._derived({"block": part.encode() * 100_000 + b" end", "record_id": "r", "target_uri": "u", "date": "d"})
    assert time.monotonic() - began < 2 and len(found) == 2


def test_what_is_hidden_and_what_is_not():
    page = "a<!-- x --><b>c</b><SCRIPT>y</Script ><style>z</style>d<!-- never closed<i>e</i>"
    assert warc.plain_text(page) == "a c d<!-- never closede"


def test_small_pages_cannot_fill_the_memory(monkeypatch):
    monkeypatch.setattr(warc, "MAX_CONTENT", 1000)
    bomb = gzip.compress(bytes(10**6)) * 3
    assert len(warc.content({"content-encoding": "gzip"}, bomb)) == 1000
