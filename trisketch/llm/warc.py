"""Derived WARC records: metadata and plain-text conversions of web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DERIVED = (
    "source_id string, record_id string, warc_type string, refers_to string, concurrent_to string, target_uri string, "
    "content_type string, block_digest string, source_digest string, headers array<struct<name:string,value:string>>, block string, record binary"
)

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?[a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""")
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
_LANG = re.compile(r"""<html\b[^>]*?\slang\s*=\s*["']?([\w-]+)""", re.I)
#: Elements that start a new line of text.
_BLOCKS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th tr ul".split()
)


def digest(block: bytes) -> str:
    """Base-32 SHA-1 digest as WARC headers state it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block of it."""

    def gap(tag: re.Match) -> str:
        return "\n" if tag[1] and tag[1].lstrip("/").lower() in _BLOCKS else ""

    # Line feeds of the source are white space like any other; only block elements break lines.
    lines = _TAG.sub(gap, _HIDDEN.sub("", page).replace("\n", " ")).split("\n")
    return "\n".join(line for line in (" ".join(html.unescape(x).split()) for x in lines) if line)


def source_headers(http: str) -> list[tuple[str, str]]:
    """The status line and all headers of a response, in order, named as its derived records carry them."""
    lines = http.splitlines()
    status = [("X-Source-Status", line.strip()) for line in lines[:1] if line.startswith("HTTP/")]
    pairs = [line.split(":", 1) for line in lines[len(status) :] if ":" in line]
    return status + [(f"X-Source-{name.strip()}", value.strip()) for name, value in pairs]


def page_fields(page: str, base: str) -> list[tuple[str, str]]:
    """Title, language and outgoing links of an HTML page, in order of appearance."""
    fields = [("title", " ".join(html.unescape(t).split())) for t in _TITLE.findall(page)[:1]]
    fields += [("language", x) for x in _LANG.findall(page)[:1]]
    for tag in _TAG.finditer(_HIDDEN.sub("", page)):
        if tag[1] and tag[1].lower() == "a" and (link := _HREF.search(tag[2])):
            target = "".join(html.unescape(link[1] or link[2] or link[3] or "").split())
            try:
                fields.append(("outlink", urljoin(base, target)))
            except ValueError:  # not a valid address; kept as written
                fields.append(("outlink", target))
    return fields


def write_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC 1.1 record."""
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in headers)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response record.

    ``responses`` has ``record_id`` (a URI such as ``urn:uuid:...``),
    ``target_uri``, ``date`` (ISO 8601 text), ``http_headers`` (a
    status line, if known, and lines ``name: value``) and ``payload`` (the decoded HTML). Both records refer to
    the response by ``WARC-Refers-To``, and the conversion names the metadata
    as ``WARC-Concurrent-To``. Both carry the digest of the source payload and
    the source's status line and HTTP headers (``X-Source-*``), repeated ones too. The metadata block lists title,
    language and outgoing links; the conversion block is the visible text.
    Record ids depend only on the source id, the type and the source digest, so a rerun gives
    the same records.

    Nulls count as empty strings, empty pages give records with empty blocks,
    and repeated responses give repeated records. Other columns are ignored.
    Returns the fields of each record and, in ``record``, its bytes.
    """
    columns = ["record_id", "target_uri", "date", "http_headers", "payload"]

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source_id, uri, date, http, page in batch.itertuples(index=False):
                source_digest = digest(page.encode())
                ids = {t: f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {t} {source_digest}')}" for t in ("metadata", "conversion")}
                carried = source_headers(http)
                fields = "".join(f"{k}: {v}\r\n" for k, v in page_fields(page, uri))
                for kind, content, block in (("metadata", "application/warc-fields", fields), ("conversion", "text/plain; charset=utf-8", page_text(page))):
                    coded = block.encode()
                    headers = {
                        "WARC-Type": kind,
                        "WARC-Record-ID": f"<{ids[kind]}>",
                        "WARC-Refers-To": f"<{source_id}>",
                        "WARC-Target-URI": uri,
                        "WARC-Date": date,
                        "Content-Type": content,
                        "Content-Length": str(len(coded)),
                        "WARC-Block-Digest": digest(coded),
                        "X-Source-Payload-Digest": source_digest,
                    }
                    linked = ids["metadata"] if kind == "conversion" else None
                    if linked:
                        headers["WARC-Concurrent-To"] = f"<{linked}>"
                    listed = [*headers.items(), *carried]
                    rows.append(
                        (source_id, ids[kind], kind, source_id, linked, uri, content, headers["WARC-Block-Digest"], source_digest, [{"name": k, "value": v} for k, v in listed], block, write_record(listed, coded))
                    )
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in DERIVED.split(", ")])

    filled = responses.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])
    return filled.mapInPandas(derive, DERIVED)
