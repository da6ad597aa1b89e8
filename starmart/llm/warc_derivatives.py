"""Metadata and plain-text records derived from WARC response records.

Each response gives a metadata record, and a conversion record if its payload is text. Both refer
to the response by its id, and the metadata names the conversion, so the three can be followed in
either direction. Digests and HTTP headers of the response are kept in the metadata.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "warc_date string, content_type string, block_digest string, record binary"
)
#: A head ends at the first text or element that cannot stand in it, as its end tag may be left out.
HIDDEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)
    | <head\b[^>]*> (?:
        \s+
        | <!--.*?(?:-->|\Z)
        | <(script|style|template|noscript|noframes)\b.*?(?:</\2\s*>|\Z)
        | <title\b.*?(?:</title\s*>|(?=</head\s*>|<body\b)|\Z)
        | <(?:meta|link|base|basefont|bgsound)\b(?:(?:"[^"]*"|'[^']*'|[^"'>])*+>|[^>]*>)
        | <[!?][^>]*>
        | </(?!(?:head|body|html|br)\b)[^>]*>
    )*+""", re.S | re.I | re.X
)
BREAK = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|header|footer|nav|aside"
    r"|main|form|blockquote|pre|figure|figcaption|title|body|html|caption|option|optgroup|legend|fieldset"
    r"|summary|details|address|dialog|thead|tbody|tfoot|hgroup|search|menu)\b[^>]*>", re.I
)
#: What stands apart on the same line.
CELL = re.compile(r"</?(?:td|th|button|select|textarea|label|iframe|video|audio|object)\b[^>]*>", re.I)
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
#: Bytes that no text holds, unless its characters take two bytes or more.
BINARY = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")
SNIFFED_BYTES = 1024
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def split_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields and the rest of a WARC record or HTTP message. Continued header
    lines are joined; lines that are no fields are skipped."""
    head, *rest = BLANK_LINE.split(data, 1)
    rest = rest[0] if rest else b""
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    fields = [line.partition(":") for line in lines if ":" in line]
    return first, [(name.strip(), value.strip()) for name, _, value in fields], rest


def find(fields: list[tuple[str, str]], name: str) -> str | None:
    """The first value of a header field, whose name may be in any case."""
    return next((v for k, v in fields if k.lower() == name.lower()), None)


def inflated(body: bytes) -> bytes:
    """The contents of all gzip members of ``body``, or of its zlib or bare deflate stream. What
    follows them and is no member is left out; a body that does not begin with one stays as it is."""
    for wbits in (47, -15):
        parts, rest = [], body
        while rest:
            member = zlib.decompressobj(wbits=wbits)
            try:
                parts.append(member.decompress(rest))
            except zlib.error:
                break
            rest = member.unused_data if wbits > 0 else b""
        if parts:
            return b"".join(parts)
    return body


def decoded(fields: list[tuple[str, str]], body: bytes) -> bytes | None:
    """The payload without its transfer and content encodings; as it is where they are broken, and
    None if one of them is unknown."""
    if (find(fields, "Transfer-Encoding") or "").lower() == "chunked":
        parts, rest = [], body
        while m := re.match(rb"\s*([0-9a-fA-F]+)[^\n]*\n", rest):
            size = int(m[1], 16)
            parts.append(rest[m.end() : m.end() + size])
            rest = rest[m.end() + size :]
            if not size:
                break
        body = b"".join(parts) or body
    for encoding in reversed((find(fields, "Content-Encoding") or "").lower().split(",")):
        if encoding.strip() in ("gzip", "x-gzip", "deflate"):
            body = inflated(body)
        elif encoding.strip() not in ("", "identity"):
            return None
    return body


def text_of(fields: list[tuple[str, str]], payload: bytes | None) -> str | None:
    """The text of a payload; None if it is of another type, could not be decoded or is binary."""
    declared = find(fields, "Content-Type") or ""
    kind = declared.partition(";")[0].strip().lower() or "text/html"
    if payload is None or kind not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    named = CHARSET.search(declared.encode()) or CHARSET.search(payload[:2048])
    charset = named[1].decode().lower() if named else "utf-8"
    if payload[:2] in (b"\xff\xfe", b"\xfe\xff"):
        charset = "utf-16"
    uncertain = not declared or find(fields, "Content-Encoding")
    if uncertain and not charset.startswith(("utf-16", "utf-32")) and BINARY.search(payload[:SNIFFED_BYTES]):
        return None
    try:
        text = payload.decode(charset, "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return text if kind == "text/plain" else plain_text(text)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block, without blank lines."""
    text = CELL.sub(" ", BREAK.sub("\n", HIDDEN.sub(" ", page).replace("\n", " ")))
    text = html.unescape(TAG.sub("", text))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC record; fields without a value are left out, line breaks in values blanked."""
    fields = [*fields, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {' '.join(v.splitlines())}\r\n" for k, v in fields if v is not None)
    return f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derive(response: bytes) -> list[tuple]:
    """The rows (see SCHEMA) derived from one response record; none for other record types."""
    _, source, rest = split_headers(response)
    if (find(source, "WARC-Type") or "").lower() != "response":
        return []
    length = find(source, "Content-Length") or ""
    block = rest[: int(length)] if length.isdecimal() else rest
    status, headers, body = split_headers(block)
    source_id = find(source, "WARC-Record-ID") or f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, digest(response))}>"
    uri, date = find(source, "WARC-Target-URI"), find(source, "WARC-Date")

    def row(record_type: str, content_type: str, content: bytes) -> tuple:
        # The id follows from the source's, so a task that runs again makes the same records.
        new_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {source_id}')}>"
        fields = [
            ("WARC-Type", record_type), ("WARC-Record-ID", new_id), ("WARC-Refers-To", source_id),
            ("WARC-Target-URI", uri), ("WARC-Date", date), ("Content-Type", content_type),
        ]
        made = record(fields, content)
        return new_id, record_type, source_id, uri, date, content_type, digest(content), made

    rows = []
    text = text_of(headers, decoded(headers, body))
    if text is not None:
        rows.append(row("conversion", "text/plain", text.encode("utf-8", "replace")))
    notes = [
        ("http-status", status),
        *((f"http-header-{k.lower()}", v) for k, v in headers),
        ("source-block-digest", find(source, "WARC-Block-Digest") or digest(block)),
        ("source-payload-digest", find(source, "WARC-Payload-Digest") or digest(body)),
        *(("conversion", r[0]) for r in rows),
    ]
    content = "".join(f"{k}: {v}\r\n" for k, v in notes).encode()
    return [row("metadata", "application/warc-fields", content), *rows]


def derivatives(responses: DataFrame, key: str) -> DataFrame:
    """The records derived from ``responses``, whose column ``record`` holds whole WARC records.

    Each row has the source row's ``key`` (a bigint), the main header fields and the new record's
    bytes; records written one after another are a WARC file. Null or empty records and records
    that are no responses give no rows; equal ones each give theirs."""

    def run(batches):
        for b in batches:
            rows = [
                (k, *made)
                for k, data in zip(*(c.to_pylist() for c in b.columns), strict=True)
                for made in derive(data or b"")
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 9
            types = [pa.int64(), *[pa.string()] * 7, pa.binary()]
            names = [key, *(part.split()[0] for part in SCHEMA.split(", "))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
            )

    return responses.select(key, "record").mapInArrow(run, f"{key} bigint, {SCHEMA}")
