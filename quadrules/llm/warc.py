"""Metadata and plain-text records derived from web-archive responses."""

from __future__ import annotations

import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quadrules.llm.tables import kept_result
from quadrules.llm.token_files import open_fs

RECORD = (
    "record_id string, type string, refers_to string, target_uri string, date string, "
    "content_type string, source_headers map<string,string>, source_payload_digest string, "
    "block_digest string, block string"
)
ROWS_PER_STEP = 500

# Compressed content is inflated up to so many bytes, so that a small page can't fill the memory.
MAX_CONTENT = 256 << 20

# No pattern looks past the next "<", so pages with unclosed tags take no longer than others.
_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
_CLOSE = {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")
} | {None: re.compile("-->")}
_TITLE = re.compile(r"<title\b[^<>]*>", re.I)
_LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_BREAK = re.compile(
    r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|title|pre|blockquote)\b[^<>]*>",
    re.I,
)
_TAG = re.compile(r"<[/!?a-z][^<>]*>", re.I)
_CHUNK = re.compile(rb"[ \t]*([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
# Codecs that are no character sets of pages, though Python offers them by name.
_NOT_CHARSETS = {"idna", "punycode", "undefined", "unicode-escape", "raw-unicode-escape", "utf-7"}
_SURROGATE = re.compile("[\ud800-\udfff]")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, by lower-case name, and payload of an HTTP response.

    Repeated fields are joined by commas. What doesn't start like HTTP is all payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not block.startswith(b"HTTP/") or not gap:
        return {}, block
    fields: dict[str, str] = {}
    for line in head.decode("latin-1").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields, payload


def _unchunked(data: bytes) -> bytes:
    """The joined chunks; data that doesn't start with a chunk is returned as it is."""
    chunks, at = [], 0
    while size := _CHUNK.match(data, at):
        end = size.end() + int(size[1], 16)
        chunks.append(data[size.end() : end])
        if end == size.end():
            break
        at = end + 2
    return b"".join(chunks) if chunks else data


def _inflated(data: bytes) -> bytes:
    """The content of gzip members, or of a deflate stream with or without a zlib header.

    Of a stream that was cut off, what there is; other data is returned as it is. What lies
    beyond ``MAX_CONTENT`` bytes is left out."""
    for window in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        found, rest, room = [], data, MAX_CONTENT
        try:
            while rest and room > 0:
                stream = zlib.decompressobj(window)
                found.append(stream.decompress(rest, room))
                room -= len(found[-1])
                rest = stream.unused_data
        except zlib.error:
            pass
        if found:
            return b"".join(found)
    return data


def content(fields: dict[str, str], payload: bytes) -> bytes:
    """The payload without chunks, gzip and deflate, where the header fields name them."""
    for field in ("transfer-encoding", "content-encoding"):
        for coding in reversed(fields.get(field, "").lower().split(",")):
            if coding.strip() == "chunked":
                payload = _unchunked(payload)
            elif coding.strip() in ("gzip", "x-gzip", "deflate"):
                payload = _inflated(payload)
    return payload


def decoded(fields: dict[str, str], payload: bytes) -> str:
    """The payload as text, in the character set that its header names, else in UTF-8.

    What can't be decoded becomes U+FFFD."""
    payload = content(fields, payload)
    named = _CHARSET.search(fields.get("content-type", ""))
    charset = named[1].lower().replace("_", "-") if named else "utf-8"
    try:
        text = payload.decode("utf-8" if charset in _NOT_CHARSETS else charset, "replace")
    except (LookupError, ValueError):
        text = payload.decode("utf-8", "replace")
    return _SURROGATE.sub("\ufffd", text)


def visible(page: str) -> str:
    """The page without comments, scripts, styles and templates, in one pass.

    What is never closed stays."""
    parts, done, at, unclosed = [], 0, 0, set()
    while start := _HIDDEN.search(page, at):
        kind = start[1] and start[1].lower()
        at = start.end()
        end = None if kind in unclosed else _CLOSE[kind].search(page, at)
        if end:
            parts.append(page[done : start.start()])
            done = at = end.end()
        else:
            unclosed.add(kind)
    return " ".join([*parts, page[done:]])


def plain_text(page: str) -> str:
    """The text a reader sees, one line for each block of the page."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", visible(page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _derived(row: dict) -> list[dict]:
    fields, payload = split_response(row["block"] or b"")
    page = decoded(fields, payload)
    shown = visible(page)
    title = _TITLE.search(shown)
    title_end = title and _CLOSE["title"].search(shown, title.end())
    about = {
        "title": html.unescape(shown[title.end() : title_end.start()]).strip() if title_end else None,
        "links": [html.unescape("".join(m)) for m in _LINK.findall(shown)],
        "headers": fields,
    }
    source = {
        "refers_to": row["record_id"],
        "target_uri": row["target_uri"],
        "date": row["date"],
        "source_headers": list(fields.items()),
        "source_payload_digest": digest(payload),
    }
    found = []
    for kind, content_type, text in (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
        ("conversion", "text/plain; charset=utf-8", plain_text(page)),
    ):
        name = f"{row['record_id']} {row['target_uri']} {row['date']} {kind}"
        found.append(
            {
                "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
                "type": kind,
                "content_type": content_type,
                "block_digest": digest(text.encode()),
                "block": text,
                **source,
            }
        )
    return found


_ARROW = pa.schema(
    [
        (name, pa.map_(pa.string(), pa.string()) if name == "source_headers" else pa.string())
        for name in (part.split()[0] for part in RECORD.split(", "))
    ]
)


def derived_records(responses: DataFrame) -> DataFrame:
    """A ``metadata`` and a ``conversion`` record for each response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``block``, the HTTP response
    as bytes. Both records refer to the response by id and keep its address, date, header
    fields and payload digest. The metadata block is JSON with title, links and header
    fields; the conversion block is the page's plain text. Record ids follow from the
    source, so a repeated task gives equal records. A null or empty block gives records with
    empty text; repeated responses are each converted; other columns are ignored.
    """

    def derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_PER_STEP):
                rows = batch.slice(i, ROWS_PER_STEP).to_pylist()
                found = [r for row in rows for r in _derived(row)]
                yield pa.RecordBatch.from_pylist(found, schema=_ARROW)

    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(derive, RECORD)


def warc_record(row: dict) -> bytes:
    """A derived record in the WARC 1.1 format."""
    block = row["block"].encode()
    fields = {
        "WARC-Type": row["type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Date": row["date"],
        "WARC-Block-Digest": row["block_digest"],
        "WARC-Source-Payload-Digest": row["source_payload_digest"],
        "Content-Type": row["content_type"],
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write derived records as ``.warc.gz`` files, each record a gzip member of its own.

    Returns ``file, n_records``. Only files in this list count: a lost or repeated task
    leaves files under other names.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_fs(folder)
        fs.create_dir(base, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        n = 0
        with fs.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(gzip.compress(warc_record(row), mtime=0))
                    n += 1
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "n_records": n}])

    return kept_result(records.mapInArrow(write, "file string, n_records long"), "warc-file-list")
