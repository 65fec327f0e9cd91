"""Metadata and plain-text records derived from the responses of a web archive.

Each response gets a metadata record, with its title and links, and a conversion
record, with its plain text. Both refer to the response by its record id, and carry
its address, date, HTTP headers and payload digest on.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template)\b.*?(?:</\1\s*+>|$)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|br|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|title|header|footer"
                   r"|blockquote|pre|hr)\b[^<>]*+>", re.I)
TAG = re.compile(r"</?[a-zA-Z!][^<>]*+>")
TITLE = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.I)
LINK = re.compile(r"<a\s[^<>]*?href\s*=\s*[\"']?([^\"'\s<>]++)", re.I)

RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                 "date string, content_type string, source_headers string, source_digest string, "
                 "block_digest string, content string")


def plain_text(page: str) -> str:
    """The visible text of an HTML page, with a line for each block."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def digest(content: str) -> str:
    """SHA-1 in base 32, as web archives label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode()).digest()).decode()


def metadata(page: str, address: str) -> str:
    """The title and links of a page as WARC fields."""
    title = " ".join(html.unescape(m[1]).split()) if (m := TITLE.search(page)) else ""
    fields = [f"title: {title}"] if title else []
    for link in dict.fromkeys(LINK.findall(page)):
        try:
            fields.append(f"outlink: {urljoin(address, html.unescape(link))} L a/@href")
        except ValueError:  # not an address
            continue
    return "".join(f"{x}\r\n" for x in fields)


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response: ``metadata`` and ``conversion``.

    ``responses`` has record_id, target_uri, date, payload_digest and http, the
    response with its status line and headers. A response that isn't HTML or text
    gives records without content, and so does an empty or null one; a missing
    digest is computed from the body. Ids depend on the response's id only, so a
    second run names the records alike.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for x in batch.itertuples(index=False):
                head, _, body = (x.http or "").partition("\r\n\r\n")
                headers = head.partition("\r\n")[2]
                kind = re.search(r"^content-type:\s*([^\s;]*)", headers, re.I | re.M)
                is_html = not kind or "html" in kind[1].lower()
                is_text = is_html or kind[1].lower().startswith("text/")
                address = x.target_uri or ""
                for name, form, content in (
                    ("metadata", "application/warc-fields", metadata(body, address) if is_html else ""),
                    ("conversion", "text/plain",
                     plain_text(body) if is_html else body if is_text else ""),
                ):
                    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{x.record_id} {name}")
                    rows.append((f"<urn:uuid:{own}>", name, x.record_id, x.target_uri, x.date, form,
                                 headers, x.payload_digest or digest(body), digest(content), content))
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in RECORD_SCHEMA.split(", ")])

    return responses.select(*[F.col(x).cast("string") for x in (
        "record_id", "target_uri", "date", "payload_digest", "http")]).mapInPandas(run, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC files in the folder ``path``, one per task."""
    def field(name: str, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), column, F.lit("\r\n")))

    fields = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "Content-Type": "content_type",
              "WARC-Source-Payload-Digest": "source_digest", "WARC-Block-Digest": "block_digest"}
    head = F.concat_ws("", F.lit("WARC/1.1\r\n"), *[field(*x) for x in fields.items()])
    size = F.concat(F.lit("Content-Length: "), F.octet_length("content"), F.lit("\r\n\r\n"))
    records.select(F.concat(head, size, "content").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
