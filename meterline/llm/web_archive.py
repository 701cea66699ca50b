"""Derived records of web-archive responses: metadata and plain text, in the WARC format.

Each archived HTTP response gives a metadata record, with its status, headers,
title and digests, and a conversion record with its text. Both name the response
they come from (WARC-Refers-To) and each other (WARC-Concurrent-To). Their ids
follow from the response's id, so a rerun gives the same records.
"""

from __future__ import annotations

import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "record_id string, type string, refers_to string, target_uri string, source_digest string, digest string, text string, record binary"
VERSION = "WARC/1.1"

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def html_text(page: str) -> str:
    """Readable text of a page: one line per block, white space collapsed; scripts, styles, comments and the title left out."""
    text = _TAG.sub("", _BREAK.sub("\0", _UNSEEN.sub(" ", page.replace("\0", " "))))
    lines = (" ".join(html.unescape(line).split()) for line in text.split("\0"))
    return "\n".join(line for line in lines if line)


def read_fields(head: bytes) -> list[tuple[str, str]]:
    """Named fields below a first line; a line that begins with white space continues the field above it."""
    found: list[tuple[str, str]] = []
    for line in head.decode("utf-8", "replace").splitlines()[1:]:
        if line[:1] in (" ", "\t") and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            found.append((name.strip(), value.strip()))
    return found


def _lower(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _unpack(body: bytes, headers: dict[str, str]) -> bytes:
    """Body without chunked transfer and compression; one that does not hold what its headers say stays as it is."""
    if headers.get("transfer-encoding", "").lower() == "chunked":
        parts, at = [], 0
        while (size := re.compile(rb"([0-9a-fA-F]+)[^\n]*\n").match(body, at)) and int(size[1], 16):
            parts.append(body[size.end() : size.end() + int(size[1], 16)])
            at = size.end() + int(size[1], 16) + 2
        body = b"".join(parts) or body
    try:
        return {"gzip": gzip.decompress, "x-gzip": gzip.decompress, "deflate": zlib.decompress}.get(headers.get("content-encoding", "").lower(), bytes)(body)
    except (OSError, EOFError, zlib.error):
        return body


def _decode(body: bytes, content_type: str) -> str:
    named = _CHARSET.search(content_type.encode()) or _CHARSET.search(body[:2048])
    try:
        text = body.decode(named[1].decode() if named else "utf-8", "replace")
    except (LookupError, UnicodeError):  # no such charset, or one that holds no text
        text = body.decode("utf-8", "replace")
    return text.encode("utf-8", "replace").decode()  # some charsets give halves of characters


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _fields(pairs: list[tuple[str, str | None]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs if value is not None).encode()


def derive(record: bytes) -> list[tuple]:
    """Rows of the two records derived from a response record, in the order of SCHEMA; other records give none."""
    head, _, rest = record.partition(b"\r\n\r\n")
    source = _lower(read_fields(head))
    if source.get("warc-type", "").lower() != "response":
        return []
    length = source.get("content-length", "")
    block = rest[: int(length)] if length.isdecimal() else rest
    http_head, _, payload = block.partition(b"\r\n\r\n")
    http = read_fields(http_head)
    headers = _lower(http)
    kind = headers.get("content-type", "")
    body = _decode(_unpack(payload, headers), kind)
    is_html = "html" in kind.lower() or not kind and "<" in body
    text = html_text(body) if is_html else body if kind.lower().startswith("text/") else ""
    title = _TITLE.search(body) if is_html else None

    source_id = source.get("warc-record-id") or f"<urn:{_digest(record)}>"
    source_digest = source.get("warc-payload-digest") or _digest(payload)
    about = _fields([
        ("source-payload-digest", source_digest), ("source-block-digest", source.get("warc-block-digest") or _digest(block)),
        ("http-status", " ".join(http_head.split(b"\n")[0].decode("latin-1").split()[1:2])), ("title", " ".join(html.unescape(title[1]).split()) if title else None),
        *((f"http-header-{name.lower()}", value) for name, value in http)])
    ids = {made: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{made} of {source_id}').urn}>" for made in ("metadata", "conversion")}
    rows = []
    for made, other, media, content in (("metadata", "conversion", "application/warc-fields", about), ("conversion", "metadata", "text/plain; charset=utf-8", text.encode())):
        fields = _fields([
            ("WARC-Type", made), ("WARC-Record-ID", ids[made]), ("WARC-Refers-To", source_id), ("WARC-Concurrent-To", ids[other]),
            ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Date", source.get("warc-date")), ("WARC-Block-Digest", _digest(content)),
            ("Content-Type", media), ("Content-Length", str(len(content)))])
        whole = VERSION.encode() + b"\r\n" + fields + b"\r\n" + content + b"\r\n\r\n"
        rows.append((ids[made], made, source_id, source.get("warc-target-uri"), source_digest, _digest(content), content.decode(), whole))
    return rows


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses in `record` (binary, one WARC record a row).

    Other columns are ignored. Returns two rows per response: record_id, type,
    refers_to, target_uri, source_digest (of the response's payload, as its
    headers give it or else computed), digest and text of the new block, and
    record: the new record's bytes, ready to be written one after another.
    Nulls and records of other types give no row; repeated responses give
    repeated rows. An empty response gives an empty text.
    """
    return responses.select("record").where("record is not null").mapInArrow(_derive_all, SCHEMA)


def _derive_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = [pa.string()] * 7 + [pa.binary()]
    for batch in batches:
        for at in range(0, batch.num_rows, 200):
            rows = [row for record in batch["record"].slice(at, 200).to_pylist() for row in derive(record)]
            if rows:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
