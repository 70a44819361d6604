"""Metadata and plain-text records derived from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.shared import annotated

RECORD = ("record_id: string, warc_type: string, refers_to: string, content_type: string, "
          "source_digest: string, block_digest: string, content_length: long, content: string")

#: Elements whose content is no text of the page, and those that stand on lines of their own.
HIDDEN = {"script", "style", "noscript", "template"}
BLOCKS = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "figcaption", "footer", "form", "h1",
          "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "table",
          "td", "th", "title", "tr", "ul"}

_PARTS = re.compile(r"<!--|-->|<[^<>]*>|[^<-]+|[<-]")
_NAME = re.compile(r"</?([A-Za-z][A-Za-z0-9]*)")
_LINK = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)


def read_page(page: str) -> tuple[str, str, list[str]]:
    """Title, visible text and link targets of an HTML page, in one pass over its tags."""
    text, title, links, within = [], [], [], ""
    for part in _PARTS.findall(page):
        if within == "<!--":
            within = "" if part.endswith("-->") else within
            continue
        name = _NAME.match(part)
        tag = name[1].lower() if name else ""
        if within in HIDDEN:
            within = "" if tag == within and part[1] == "/" else within
        elif part == "<!--":
            within = part
        elif tag:
            if tag in HIDDEN or tag == "title":
                within = "" if part[1] == "/" else tag
            if tag in BLOCKS:
                text.append("\n")
            if tag == "a" and (link := _LINK.search(part)):
                links.append(html.unescape(link[1] or link[2] or link[3] or ""))
        elif not part.startswith("<!"):
            (title if within == "title" else text).append(part)
    lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
    return " ".join(html.unescape("".join(title)).split()), "\n".join(line for line in lines if line), links


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _records(source: str, capture: str, page: str) -> list[dict]:
    title, text, links = read_page(page)
    source_digest = _digest(page.encode())
    about = json.dumps({"title": title, "links": links, "text_length": len(text)}, ensure_ascii=False)
    return [{"record_id": f"urn:uuid:{uuid.uuid5(uuid.UUID(capture), kind)}", "warc_type": kind, "refers_to": source,
             "content_type": content_type, "source_digest": source_digest, "block_digest": _digest(content.encode()),
             "content_length": len(content.encode()), "content": content}
            for kind, content_type, content in (("metadata", "application/json", about), ("conversion", "text/plain", text))]


def _derive(source: pa.Array) -> dict[str, pa.Array]:
    kind = pa.list_(pa.struct([(field.split(": ")[0], pa.int64() if field.endswith("long") else pa.string())
                               for field in RECORD.split(", ")]))
    return {"records": pa.array([_records(*row.split("\n", 2)) for row in source.to_pylist()], kind)}


def derived_records(responses: DataFrame, uri: str = "url", payload: str = "html", *, record_id: str | None = None,
                    headers: str | None = None, date: str | None = None) -> DataFrame:
    """Two records for every response: its metadata as JSON and its visible text.

    Each carries ``refers_to`` (the response's record id), ``target_uri``, the response's
    ``source_headers`` and ``source_digest`` (SHA-1 of the payload), and its own id, digest and
    length. ``record_id``, ``headers`` (a map) and ``date`` name columns of the responses; a response
    without an id gets one from its address and payload. Records of repeated captures have ids of
    their own, and a task that runs again gives the same ones.

    A null or empty payload gives records without title, links or text; a null address stays null.
    The responses' own columns come back as the struct ``response``. Pages are read tag by tag, so
    broken HTML costs no more time than any other.
    """
    address, page = F.coalesce(F.col(uri), F.lit("")), F.coalesce(F.col(payload), F.lit(""))
    name = F.md5(F.concat(address, F.lit("\n"), page))
    made = F.concat(F.lit("urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"))
    source = F.translate(F.coalesce(F.col(record_id), made), "\n", " ") if record_id else made
    kept = responses.select(F.struct(*(responses[f"`{c}`"] for c in responses.columns if c != payload)).alias("response"),
                            F.col(uri).alias("target_uri"), (F.col(headers) if headers else F.lit(None).cast("map<string,string>"))
                            .alias("source_headers"), (F.col(date).cast("timestamp") if date else F.lit(None).cast("timestamp")).alias("source_date"),
                            F.concat_ws("\n", source, F.uuid(F.lit(17)), page).alias("source"))
    found = annotated(kept, "source", f"records array<struct<{RECORD}>>", _derive)
    return found.select("row.response", "row.target_uri", "row.source_headers", "row.source_date", F.inline("records"))


def warc_text() -> Column:
    """A derived record as it stands in a WARC file.

    Its date is that of the response, or the time of writing if none is known; the response's own
    headers follow as ``Source-Header`` lines.
    """
    def line(name: str, column: str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")), F.lit(""))

    def identifier(name: str, column: str) -> Column:
        return F.concat(F.lit(f"{name}: <"), F.col(column), F.lit(">\r\n"))

    written = F.date_format(F.to_utc_timestamp(F.coalesce("source_date", F.current_timestamp()), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    given = F.array_join(F.transform(F.map_entries("source_headers"), lambda header: F.concat(
        F.lit("Source-Header: "), F.regexp_replace(F.concat_ws(": ", header["key"], header["value"]), r"[\r\n]+", " "), F.lit("\r\n"))), "")
    return F.concat(F.lit("WARC/1.0\r\n"), line("WARC-Type", "warc_type"), F.lit("WARC-Date: "), written, F.lit("\r\n"), identifier("WARC-Record-ID", "record_id"),
                    identifier("WARC-Refers-To", "refers_to"), line("WARC-Target-URI", "target_uri"),
                    line("WARC-Block-Digest", "block_digest"), F.coalesce(given, F.lit("")), line("Content-Type", "content_type"),
                    line("Content-Length", "content_length"), F.lit("\r\n"), F.col("content"), F.lit("\r\n\r\n"))
