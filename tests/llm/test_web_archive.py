"""Records derived from archived responses."""

from __future__ import annotations

import gzip
import hashlib

from meterline.llm.web_archive import derive_records, html_text, read_fields

PAGE = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><h1>Café</h1><p>one <b>two</b>\n three<br>a &lt; b<script>var t='</p>';</script></body></html>"


def _response(body: bytes, *headers: str, kind: str = "response") -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    return f"WARC/1.1\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_html_text():
    assert html_text(PAGE) == "Café\none two three\na < b"
    assert html_text("") == "" and html_text("1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"


def test_records_refer_to_their_response_and_to_each_other(spark):
    packed = gzip.compress(PAGE.encode("latin-1"))
    records = [_response(packed, "Content-Type: text/html; charset=latin-1", "Content-Encoding: gzip"), None, b"", _response(b"x", kind="request")]
    rows = {r["type"]: r for r in derive_records(spark.createDataFrame([(r, "x") for r in records], "record binary, text string")).collect()}
    assert set(rows) == {"metadata", "conversion"}
    for kind, other in (("metadata", "conversion"), ("conversion", "metadata")):
        head, _, rest = bytes(rows[kind].record).partition(b"\r\n\r\n")
        fields = dict(read_fields(head))
        block = rest[: int(fields["Content-Length"])]
        assert rest[len(block) :] == b"\r\n\r\n" and block.decode() == rows[kind].text
        assert fields["WARC-Refers-To"] == rows[kind].refers_to == "<urn:x:1>"
        assert fields["WARC-Concurrent-To"] == rows[other].record_id
        assert fields["WARC-Block-Digest"] == rows[kind].digest == "sha256:" + hashlib.sha256(block).hexdigest()
        assert rows[kind].source_digest == "sha256:" + hashlib.sha256(packed).hexdigest()
    assert rows["conversion"].text == html_text(PAGE)
    about = dict(read_fields(b"\n" + rows["metadata"].text.encode()))
    assert about["title"] == "A & B" and about["http-status"] == "200" and about["http-header-content-encoding"] == "gzip"


def test_empty_and_damaged_bodies(spark):
    bodies = [_response(b"", "Content-Type: text/html"), _response(b"plain", "Content-Type: text/plain", "Content-Encoding: gzip"), _response(b"\x00\x01", "Content-Type: image/png")]
    texts = [r.text for r in derive_records(spark.createDataFrame([(b,) for b in bodies], "record binary")).where("type = 'conversion'").collect()]
    assert sorted(texts) == ["", "", "plain"]


def test_charsets_that_hold_no_text(spark):
    names = ["idna", "undefined", "utf-7", "unicode_escape", "hex", "no-such"]
    records = [(_response(b"caf\\ud800 +2AA- x", f"Content-Type: text/plain; charset={name}"),) for name in names]
    texts = [r.text for r in derive_records(spark.createDataFrame(records, "record binary")).where("type = 'conversion'").collect()]
    assert len(texts) == len(names) and all(text.startswith("caf") and text.endswith("x") for text in texts)
