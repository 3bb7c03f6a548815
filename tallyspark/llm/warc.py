"""Derived WARC records: metadata and plain text for each HTTP response.

Each response gives a ``metadata`` record with the facts about it and a ``conversion`` record
with its text. Both name the response in ``WARC-Refers-To`` and keep its target, date and payload digest. Chunked and compressed
payloads are decoded for the text. Record ids are made from the response's id, so a rerun gives the same records.

Defined results for odd rows: a null block counts as empty; a block without HTTP headers is all payload; a payload that is not
coded as its headers say, or in a coding unknown here, is taken as it is; a null id gives
a record without a reference; repeated responses give repeated records; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

_HIDING = re.compile(r"<!--|<(script|style|template|noscript|head|title)\b", re.IGNORECASE)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|nav|header|footer|main|aside|blockquote|pre|hr|title|body)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.IGNORECASE)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.IGNORECASE)

COLUMNS = (
    "source_id string, warc_type string, record_id string, refers_to string, target_uri string, warc_date string, content_type string, "
    "block_digest string, source_payload_digest string, block string, record binary"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _closing(name: str | None) -> re.Pattern:
    return re.compile(rf"</{name}\s*>" if name else "-->", re.IGNORECASE)


def _without_hidden(page: str) -> str:
    """The page without comments and elements that are not shown, in one pass; what is never closed stays."""
    shown, at, unclosed = [], 0, set()
    opening = _HIDING.search(page)
    while opening:
        name, after = opening[1] and opening[1].lower(), opening.end()
        closing = None if name in unclosed else _closing(name).search(page, after)
        if closing:
            shown.append(page[at : opening.start()])
            at = after = closing.end()
        else:
            unclosed.add(name)
        opening = _HIDING.search(page, after)
    return " ".join([*shown, page[at:]])


def _replace_tags(tags: re.Pattern, by: str, page: str) -> str:
    """``tags.sub``, but no search runs beyond the last tag's end."""
    end = page.rfind(">") + 1
    return tags.sub(by, page[:end]) + page[end:]


def page_title(page: str) -> str:
    opening = _TITLE.search(page, 0, page.rfind(">") + 1)
    closing = opening and _closing("title").search(page, opening.end())
    return " ".join(html.unescape(page[opening.end() : closing.start()]).split()) if closing else ""


def visible_text(page: str) -> str:
    """The text a reader sees: one line per block of the page, entities resolved."""
    plain = html.unescape(_replace_tags(_TAG, "", _replace_tags(_BREAK, "\n", _without_hidden(page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in plain.split("\n")) if line)


def split_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """HTTP headers by lower-case name, and the payload."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    head, _, payload = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    return {"status": lines[0].partition(" ")[2]} | {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}, payload


def _unchunked(payload: bytes) -> bytes:
    """The chunks' data; from where no chunk begins, the rest as it is."""
    parts, at = [], 0
    while at < len(payload):
        size = _CHUNK.match(payload, at)
        if not size:
            parts.append(payload[at:])
            break
        length = int(size[1], 16)
        if not length:
            break
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts)


def _inflated(data: bytes, window: int) -> bytes:
    """All members of a compressed payload; bytes behind them that are none are left out."""
    parts = []
    while data:
        member = zlib.decompressobj(window)
        try:
            parts.append(member.decompress(data))
        except zlib.error:
            if not parts:
                raise
            break
        data = member.unused_data
    return b"".join(parts)


def content(headers: dict[str, str], payload: bytes) -> bytes:
    """The payload without its transfer and content codings."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _unchunked(payload)
    for coding in reversed(headers.get("content-encoding", "").lower().split(",")):
        try:
            if coding.strip() in ("gzip", "x-gzip"):
                payload = _inflated(payload, 31)
            elif coding.strip() == "deflate":
                payload = _inflated(payload, 15 if payload[:1] == b"\x78" else -15)
            elif coding.strip() == "zstd":
                payload = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
        except (zlib.error, zstandard.ZstdError):
            break
    return payload


def serialised(headers: dict[str, str | None], block: bytes) -> bytes:
    """A complete record; records written one after the other are a WARC file."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derived(source: str | None, target: str | None, date: str | None, block: bytes | None, payload_digest: str | None = None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response; its payload's digest is computed where none is given."""
    headers, payload = split_response(block or b"")
    body = content(headers, payload)
    charset = _CHARSET.search(headers.get("content-type", ""))
    try:
        page = body.decode(charset[1] if charset else "utf-8", errors="replace")
    except LookupError:
        page = body.decode("utf-8", errors="replace")
    payload_digest, text = payload_digest or digest(payload), visible_text(page)
    facts = {f"http-{k}": v for k, v in headers.items()} | {"title": page_title(page), "payload-length": str(len(payload)), "text-length": str(len(text))}
    for kind, content_type, body in (
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts.items())),
        ("conversion", "text/plain; charset=utf-8", text),
    ):
        own, data = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {payload_digest}')}>", body.encode()
        fields = {
            "WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": source, "WARC-Target-URI": target, "WARC-Date": date,
            "WARC-Block-Digest": digest(data), "WARC-Source-Payload-Digest": payload_digest, "Content-Type": content_type,
        }
        yield source, kind, own, source, target, date, content_type, digest(data), payload_digest, body, serialised(fields, data)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses``: record_id, target_uri, warc_date, block (HTTP headers and payload).

    A column payload_digest, if there is one, holds the digests that the responses' own records state.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 256).columns), strict=True)
                records = [record for row in rows for record in derived(*row)]
                types = [*[pa.string()] * (len(names) - 1), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*records, strict=True), types, strict=True)], names)

    columns = {"record_id": "string", "target_uri": "string", "warc_date": "string", "block": "binary"}
    columns |= {"payload_digest": "string"} if "payload_digest" in responses.columns else {}
    return responses.select(*(responses[c].cast(t) for c, t in columns.items())).mapInArrow(run, COLUMNS)
