"""Derived records of web captures: a metadata record and a plain-text conversion for each WARC response.

Both carry the identifier, address, date and payload digest of the response they refer to.  Their own
identifiers follow from the response's, so a task that runs again writes the same records.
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
from pyspark.sql import functions as F

from vaultweave.llm.frames import slices
from vaultweave.llm.markup import events

DERIVED = "type string, record_id string, refers_to string, target_uri string, date string, source_digest string, block_digest string, text string, record binary"
# Elements whose content no reader sees.
HIDDEN = frozenset("script style template noscript head title iframe noembed noframes".split())
IN_HEAD = frozenset("title meta link script style base noscript template".split())
BREAKS = frozenset("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table section article header footer nav blockquote pre hr dt dd form option".split())
PIECE = 1 << 16  # bytes unzipped at once, so that many members take no more time than one
HREF = re.compile(r"(?i)(?:^|\s)href\s*=")


def header_lines(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, every field in order (names in lower case) and what follows the blank line of a header block."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], rest


def headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """The same with one value for each name, the last."""
    first, fields, rest = header_lines(block)
    return first, dict(fields), rest


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def dechunked(body: bytes) -> bytes:
    """The body of a chunked transfer; what is left as it stands once a chunk's size can't be read."""
    parts, at = [], 0
    while True:
        size, found, _ = body[at:at + 20].partition(b"\r\n")
        try:
            n = int(size.split(b";")[0], 16)
        except ValueError:
            return b"".join(parts) + body[at:]
        if not n or not found:
            return b"".join(parts)
        at += len(size) + 2
        parts.append(body[at:at + n])
        at += n + 2


def unzipped(body: bytes) -> bytes:
    """All members of a gzip or deflate body, up to what can't be read; the body as it stands if nothing can."""
    view, at, parts, member = memoryview(body), 0, [], zlib.decompressobj(47)
    while at < len(view):
        piece = view[at:at + PIECE]
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            return b"".join(parts) or body
        at += len(piece) - len(member.unused_data)
        if member.eof:
            member = zlib.decompressobj(47)
    return b"".join(parts)


def payload(fields: dict[str, str], body: bytes) -> str:
    """The page as text, with transfer and content encodings undone."""
    if fields.get("transfer-encoding", "").lower() == "chunked":
        body = dechunked(body)
    if fields.get("content-encoding", "").lower() in ("gzip", "deflate"):
        body = unzipped(body)
    charset = re.search(r"charset=[\"']?([\w-]+)", fields.get("content-type", ""))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def read_page(page: str) -> tuple[str, str, int]:
    """A page's title, what a reader sees of it, and its number of links, in one scan.

    The text has no markup, scripts or comments, one line for each block, and single spaces.  A head without a
    closing tag ends where the first element of the body starts.
    """
    parts, title, links = [], None, 0
    opened, hidden, depth = "", "", 0  # the tag just before, the outermost hidden element, and how many of its name are open
    for kind, value, attributes in events(page):
        if kind == "text":
            if opened == "title" and title is None:
                title = value
            if not hidden:
                parts.append(value.replace("\n", " "))
            opened = ""
            continue
        opened = value if kind == "open" else ""
        links += opened == "a" and bool(HREF.search(attributes))
        if hidden == "head" and opened and opened not in IN_HEAD:
            hidden = ""
        if not hidden:
            parts.append("\n" if value in BREAKS else " ")
            if opened in HIDDEN:
                hidden, depth = opened, 1
        elif value == hidden:
            depth += 1 if opened else -1
            hidden = hidden if depth else ""
    lines = (" ".join(x.split()) for x in html.unescape("".join(parts)).split("\n"))
    return " ".join(html.unescape(title or "").split()), "\n".join(filter(None, lines)), links


def derived(kind: str, source: dict[str, str], content_type: str, body: bytes, source_digest: str) -> tuple[str, str, bytes]:
    """Identifier, block digest and whole record of one derived record."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source.get('warc-record-id', ''))}>"
    block_digest = digest(body)
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": source.get("warc-date"), "WARC-Target-URI": source.get("warc-target-uri"),
              "WARC-Refers-To": source.get("warc-record-id"), "WARC-Refers-To-Target-URI": source.get("warc-target-uri"),
              "WARC-Refers-To-Date": source.get("warc-date"), "X-Source-Payload-Digest": source_digest, "WARC-Block-Digest": block_digest,
              "Content-Type": content_type, "Content-Length": str(len(body))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return record_id, block_digest, head.encode() + body + b"\r\n\r\n"


def derive(record: bytes) -> list[tuple]:
    """The metadata and conversion rows of one response; none for other records or what is no WARC record."""
    version, source, block = headers(record)
    if not version.startswith("WARC/") or source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    block = block[:int(length)] if length.isdigit() else block
    status, fields, body = header_lines(block)
    page = payload(dict(fields), body)
    source_digest = source.get("warc-payload-digest") or digest(body)
    title, text, links = read_page(page)
    facts = [("http-status", status), *((f"http-{k}", v) for k, v in fields), ("title", title), ("links", str(links))]
    about = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in facts)
    rows = []
    for kind, content_type, body_text in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", text)):
        record_id, block_digest, whole = derived(kind, source, content_type, body_text.encode(), source_digest)
        rows.append((kind, record_id, source.get("warc-record-id"), source.get("warc-target-uri"), source.get("warc-date"), source_digest, block_digest, body_text, whole))
    return rows


def derivatives(responses: DataFrame, record_column: str = "record") -> DataFrame:
    """One metadata and one conversion row for each WARC response record (its whole bytes in ``record_column``).

    ``record`` holds each derived record's bytes; one after another they form a WARC file.  ``text`` is the
    record's content.  Null or empty records, and records of other types, give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            rows = [row for record in batch.column(0).to_pylist() if record for row in derive(record)]
            if rows:
                columns = [pa.array(c, pa.binary() if k == 8 else pa.string()) for k, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in DERIVED.split(", ")])

    return responses.select(F.col(record_column).cast("binary")).mapInArrow(run, DERIVED)
