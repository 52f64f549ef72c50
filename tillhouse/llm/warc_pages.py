"""Decode WARC records into pages. Crawlers store responses as received: chunked, compressed and in any charset."""

import codecs
import re
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    when,
)

from tillhouse.llm.tasks import BATCH_BYTES, Columns, map_batches

_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r\n)?([0-9a-fA-F]+)(?:[; \t][^\r\n]*)?\r\n")
_META_CHARSET_PATTERN = re.compile(
    rb"""<meta[^>]+charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE
)
_META_BYTES = 1024

# Supported content encodings, mapped to zlib window bits or Arrow codec names.
_WINDOW_BITS = {"gzip": 31, "x-gzip": 31, "deflate": 15}
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
# Python codec name prefixes for web charsets, and the charsets that browsers treat as Windows-1252.
_CHARSETS = (
    "utf-8",
    "utf-16",
    "iso8859-",
    "iso2022",
    "cp",
    "koi8",
    "mac-",
    "gb",
    "big5",
    "euc_",
    "shift_jis",
    "tis-",
)
_WESTERN_CHARSETS = ("ascii", "iso8859-1")

_PASSTHROUGH_COLUMNS = ("record_id", "page_id", "url", "captured_at", "status")
_PAGES_SCHEMA = "record_id string, page_id long, url string, captured_at timestamp, status int, html string, fault string"


class _PayloadDecodeError(Exception):
    """Raised when a payload cannot be decoded as its HTTP headers declare, or exceeds the size limit."""


def decode_pages(records: DataFrame, page_bytes: int = 256 << 20) -> DataFrame:
    """Return the ids, ``url``, ``captured_at``, HTTP ``status`` and ``html`` of each response or resolved revisit.

    Other record types and records that declare a non-HTML content type are filtered out. The charset comes
    from the HTTP headers, then from a meta tag, and defaults to UTF-8; undecodable bytes become U+FFFD.
    A page has a ``fault`` instead of html if its record has a fault or was read without payloads
    (``no_payload``), if its chunking or compression is corrupt or unsupported (``encoding``), or if it decompresses
    to more than ``page_bytes`` (``too_large``). Null ids and duplicate records are preserved, other columns
    are ignored, and empty input returns no rows.
    """
    content_type = _header("content-type")
    is_page = col("record_type").isin("response", "revisit") & (
        (content_type == "") | content_type.contains("html")
    )
    captures = records.filter(is_page).select(
        "record_id",
        "page_id",
        "url",
        "captured_at",
        regexp_extract("http_head", r"\AHTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        "payload",
        concat_ws(",", _header("content-encoding"), _header("transfer-encoding")).alias(
            "codings"
        ),
        regexp_extract(content_type, r"""charset\s*=\s*["']?([\w-]+)""", 1).alias(
            "charset"
        ),
        coalesce("fault", when(isnull("payload"), "no_payload")).alias("fault"),
    )
    return map_batches(captures, partial(_decode_batches, page_bytes), _PAGES_SCHEMA)


def _header(name: str) -> Column:
    """Extract all values of an HTTP header, lowercased and comma-separated."""
    return concat_ws(
        ",", regexp_extract_all(lower("http_head"), lit(rf"\n{name}:[ \t]*([^\r\n]*)"))
    )


def _decode_batches(
    page_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        pages, faults, buffered_size = [], [], 0
        for row in range(len(batch)):
            page, fault = None, batch["fault"][row].as_py()
            if not fault:
                payload, encodings, charset = (
                    batch[name][row].as_py()
                    for name in ("payload", "codings", "charset")
                )
                try:
                    page = _decode_text(
                        _decode_body(payload, encodings, page_bytes), charset
                    )
                except _PayloadDecodeError as error:
                    fault = str(error)
            pages.append(page)
            faults.append(fault)
            buffered_size += len(page or "")
            if buffered_size >= BATCH_BYTES or row == len(batch) - 1:
                input_rows = batch.slice(row + 1 - len(pages), len(pages))
                yield {name: input_rows[name] for name in _PASSTHROUGH_COLUMNS} | {
                    "html": pages,
                    "fault": faults,
                }
                pages, faults, buffered_size = [], [], 0


def _decode_body(body: bytes, encodings: str, max_bytes: int) -> bytes:
    """Decode the content and transfer encodings in reverse order of application."""
    for encoding in reversed(encodings.replace(",", " ").split()):
        if body and encoding != "identity":
            body = (
                _dechunk(body)
                if encoding == "chunked"
                else _decompress(body, encoding, max_bytes)
            )
    return body


def _dechunk(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = min(size_line.end() + size, len(body))
        chunks.append(body[size_line.end() : offset])
    raise _PayloadDecodeError("encoding")


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    try:
        if encoding in _ARROW_CODECS:
            stream, decompressed = (
                pa.CompressedInputStream(
                    pa.BufferReader(body), _ARROW_CODECS[encoding]
                ),
                bytearray(),
            )
            while len(decompressed) <= max_bytes and (
                chunk := stream.read(BATCH_BYTES)
            ):
                decompressed += chunk
        else:
            decompressor = zlib.decompressobj(_WINDOW_BITS[encoding])
            decompressed = decompressor.decompress(body, max_bytes + 1)
            if len(decompressed) <= max_bytes and not decompressor.eof:
                raise _PayloadDecodeError("encoding")
    except (KeyError, OSError, zlib.error) as error:
        raise _PayloadDecodeError("encoding") from error
    if len(decompressed) > max_bytes:
        raise _PayloadDecodeError("too_large")
    return bytes(decompressed)


def _decode_text(body: bytes, declared_charset: str) -> str:
    for label in (
        declared_charset,
        *map(bytes.decode, _META_CHARSET_PATTERN.findall(body[:_META_BYTES])),
    ):
        try:
            charset = codecs.lookup(label).name
        except LookupError:
            continue
        if charset in _WESTERN_CHARSETS or charset.startswith(_CHARSETS):
            return body.decode(
                "cp1252" if charset in _WESTERN_CHARSETS else charset, "replace"
            )
    return body.decode("utf-8", "replace")
