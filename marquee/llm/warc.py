"""Metadata and plain-text records derived from the response records of a web archive.

A response record holds the archive's own headers and the HTTP message of a fetched page. Each gives two new
records that refer back to it: `metadata` with all headers, the title, language and outgoing links of the
page, and `conversion` with its visible text.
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
from pyspark.sql import DataFrame

#: All that can stand in a page's head besides single tags; the head's own end tag may be left out.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|main|blockquote|pre|hr|title)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
BLANK = re.compile(r"[ \t\r\f\v]+")
#: Opening tags up to their end or that of the page, so that broken markup is passed over once.
OPENING = {name: re.compile(rf"<{name}\b[^>]*", re.I) for name in ("title", "html", "a")}
TITLE_END = re.compile(r"</title\s*>", re.I)
VALUE = re.compile(r"\"([^\"]*)\"|'([^']*)'|([^\s>]+)")
ATTRIBUTE = {name: re.compile(rf"\b{name}\s*=\s*", re.I) for name in ("lang", "href")}
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
COPIED = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address")
DIGESTS = ("WARC-Payload-Digest", "WARC-Block-Digest")
#: Headers that a derived record has of its own; those of the source go under names with WARC-Refers-To.
REPLACED = (*DIGESTS, "Content-Type", "Content-Length", "WARC-Truncated", "WARC-Identified-Payload-Type",
            "WARC-Segment-Number", "WARC-Segment-Origin-ID", "WARC-Segment-Total-Length")

RECORD = "warc_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, block binary"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _fields(lines: list[str]) -> dict[str, str]:
    """Header lines by name; values of a repeated name are joined by commas."""
    found: dict[str, str] = {}
    for name, _, value in (x.partition(":") for x in lines):
        name, value = name.strip(), value.strip()
        found[name] = f"{found[name]}, {value}" if name in found else value
    return found


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of one WARC record; a continued header line belongs to the one before."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")[1:]
    headers = _fields(lines)
    length = headers.get("Content-Length", "")
    return headers, block[:int(length)] if length.isdigit() else block


def _joined_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts or size else body


def _unpacked(body: bytes, coding: str) -> bytes:
    """The body before it was compressed; of one that was cut off, the part that is there."""
    if coding in ("br", "zstd"):
        parts = []
        try:
            with pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)) as stream:
                while part := stream.read(1 << 16):
                    parts.append(part)
        except OSError:
            pass
        return b"".join(parts) or body
    for window in {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}.get(coding, ()):
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        # Without a header, only the end shows that the body was compressed at all.
        if parts and (window > 0 or stream.eof):
            return b"".join(parts)
    return body


def page_source(message: bytes) -> tuple[dict[str, str], str]:
    """HTTP headers, by lower-case name, and decoded body of a response message.

    Chunks are joined and compressed bodies unpacked. Archives may store the plain body under the headers of
    the packed one, so a body that does not fit them is taken as it is.
    """
    head, gap, body = message.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        head, body = b"", message
    lines = (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])
    headers = _fields([f"{name.lower()}:{value}" for name, _, value in lines])
    for coding in reversed(",".join(headers.get(x, "") for x in ("content-encoding", "transfer-encoding")).lower().split(",")):
        body = _joined_chunks(body) if coding.strip() == "chunked" else _unpacked(body, coding.strip())
    named = CHARSET.search(head) or CHARSET.search(body[:1024])
    try:
        return headers, body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return headers, body.decode("utf-8", "replace")


def attributes(source: str, tag: str, name: str) -> Iterator[str]:
    """Values of an attribute in all tags of a kind that have it."""
    for opening in OPENING[tag].finditer(source):
        if (found := ATTRIBUTE[name].search(source, *opening.span())) and (value := VALUE.match(source, found.end())):
            yield html.unescape(value[value.lastindex])


def page_title(source: str) -> str:
    opening = OPENING["title"].search(source)
    end = opening and TITLE_END.search(source, opening.end())
    return BLANK.sub(" ", html.unescape(source[opening.end() + 1:end.start()])).strip() if end else ""


def visible_text(source: str) -> str:
    """Text that a reader sees: a line per block element, without scripts, styles, comments and markup."""
    # Bytes split at ASCII white space only, and much faster than a pattern.
    flat = b" ".join(HIDDEN.sub("", source).encode("utf-8", "replace").split()).decode()
    # Behind the last ">" no tag ends, so nothing there needs a search for one.
    marked = flat.rfind(">") + 1
    plain = html.unescape(TAG.sub("", BREAK.sub("\n", flat[:marked])) + flat[marked:]).encode("utf-8", "replace")
    lines = (b" ".join(line.split()) for line in plain.split(b"\n"))
    return b"\n".join(filter(None, lines)).decode()


def derived_records(record: bytes) -> list[dict]:
    """The metadata and the conversion record of one response record; of other records, none."""
    headers, block = parse_record(record)
    if headers.get("WARC-Type", "").lower() != "response":
        return []
    source_id = headers.get("WARC-Record-ID", "")
    http, source = page_source(block)
    fields = [("title", page_title(source)), ("language", next(attributes(source, "html", "lang"), "").lower()),
              ("content-type", http.get("content-type", "")), ("last-modified", http.get("last-modified", ""))]
    fields += [(name, value) for name, value in http.items() if name not in ("content-type", "last-modified")]
    fields += [("outlink", link) for link in attributes(source, "a", "href")]
    metadata = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in fields if value).encode()
    made = []
    for kind, media, body in (("metadata", "application/warc-fields", metadata),
                              ("conversion", "text/plain; charset=utf-8", visible_text(source).encode("utf-8", "replace"))):
        own = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id} {digest(block)}')}>",
               "WARC-Refers-To": source_id} | {name: headers[name] for name in COPIED if name in headers}
        replaced = REPLACED if kind == "metadata" else DIGESTS
        own |= {f"WARC-Refers-To-{name.removeprefix('WARC-')}": headers[name] for name in replaced if name in headers}
        if kind == "metadata":
            own |= {name: value for name, value in headers.items() if name not in own and name not in REPLACED}
        own |= {"Content-Type": media, "WARC-Block-Digest": digest(body), "Content-Length": str(len(body))}
        made.append({"warc_type": kind, "record_id": own["WARC-Record-ID"], "refers_to": source_id,
                     "target_uri": headers.get("WARC-Target-URI"), "headers": list(own.items()), "block": body})
    return made


def serialized(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response record in the binary column `record`, one row each.

    Ids are derived from the source's id and content, so a second run gives the same ids. Rows that are null
    or no response give nothing; repeated rows give repeated records. Source headers of a page that is no
    HTML are kept all the same, and its body counts as text. Other columns are ignored.
    """
    kind = pa.schema([("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                      ("target_uri", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                yield pa.RecordBatch.from_pylist(
                    [made for x in batch["record"].slice(start, 200) if x.is_valid for made in derived_records(x.as_py())], schema=kind)

    return responses.select("record").mapInArrow(rows, RECORD)
