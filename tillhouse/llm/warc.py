"""Write web pages to WARC archives with payload deduplication, and read archives with digest verification.

An archive is a sequence of gzip members with one record each. Tasks encode the members and Spark's built-in
file writer stores them, so any file system is supported and task retries leave no orphaned files.
Each archive is read sequentially by one task; see ``warc_format``.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from tillhouse.functions.dates import aware
from tillhouse.llm.salting import salted_lookup_join
from tillhouse.llm.tasks import BATCH_BYTES, Columns, map_batches
from tillhouse.llm.warc_format import (
    Record,
    serialize_record,
    format_digest,
    read_records,
)
from tillhouse.scratch import materialize, scratch_tables
from tillhouse.sources.files import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_DEFAULT_URI = "about:blank"
_EMPTY_MEMBER = zlib.compress(b"", wbits=16 + zlib.MAX_WBITS)
_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 500

# Maps each output column to the WARC header it is copied from.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to_id": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_RECORDS_SCHEMA = f"""archive string, offset long, {", ".join(f"{name} string" for name in _HEADERS)},
    payload_bytes long, payload binary, http_head string, fault string"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    revisit_bytes: int = 0,
    archive_bytes: int = 16 << 20,
) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` to ``*.warc.gz`` files in a new directory.

    Among pages that share a payload of at least ``revisit_bytes``, the one with the highest id is written as a
    response and the others as revisits. Ties go to the greater URL, nulls sort lowest, and duplicate rows produce
    duplicate records. Null html becomes an empty payload and a null URL becomes ``about:blank``; spaces and
    control characters in a URL are percent-encoded. An archive rolls over after the record that takes it past
    ``archive_bytes``, regardless of that record's size. Other columns are ignored. Empty input writes no archives.
    """
    spark = pages.sparkSession
    html = coalesce(col("html").cast("string"), lit(""))
    df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), html.alias("text")
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    df = df.withColumn(
        "content", when(octet_length("text") >= revisit_bytes, unhex(sha2("text", 256)))
    )
    page = struct("page_id", "url")
    with scratch_tables(spark) as store:
        page_hashes = store(df.drop("text").dropna(subset="content"))
        groups = page_hashes.groupBy("content").agg(
            F.max(page).alias("original"), count("content").alias("copies")
        )
        duplicate_groups = groups.filter("copies > 1").drop("copies")
        joined = salted_lookup_join(
            df, duplicate_groups, "content", ["page_id", "url"], store, page_hashes
        )
        is_revisit = coalesce(col("original") != page, lit(False))
        captures = joined.select(
            page.alias("page"),
            when(is_revisit, col("original")).alias("original"),
            unhex(F.sha1("text")).alias("sha1"),
            octet_length("text").alias("size"),
            when(~is_revisit, col("text")).alias("text"),
        )
        date = f"{aware(captured_at).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        members = map_batches(
            captures,
            partial(_encode_members, date, archive_bytes),
            "volume int, member binary",
        )
        lines = members.withColumn("member", col("member").cast("string"))
        lines.write.partitionBy("volume").text(
            output_dir, compression="none", lineSep="\0"
        )
    _rename_archives(Location(spark, output_dir))


def read_archives(
    spark: SparkSession, path: str, payloads: bool = True, whole_bytes: int = 64 << 20
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a path into one row per record, with its ``archive`` and ``offset``.

    ``payload`` is the block without its ``http_head``, and ``payload_digest`` omits the algorithm prefix.
    ``payload`` and ``payload_bytes`` are null for revisits and corrupt records. A corrupt record's ``fault`` is
    ``gzip``, ``cut_off``, ``header``, ``length``, ``block_digest`` or ``payload_digest``. If ``payloads`` is false,
    payloads are verified and measured but not returned. Missing headers are null. Returns no rows if there
    are no archives.

    Spark loads archives of up to ``whole_bytes`` in full. Larger ones are streamed through Arrow's file systems.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
        .load(path)
    )
    is_small = col("length") <= whole_bytes
    sources = (
        files.filter(is_small)
        .select("path", "content")
        .union(files.filter(~is_small).select("path", lit(None)))
    )
    return map_batches(
        sources, partial(_parse_archives, payloads), _RECORDS_SCHEMA
    ).withColumns(
        {
            "captured_at": col("captured_at").try_cast("timestamp"),
            "page_id": col("page_id").try_cast("long"),
            "payload_digest": substring_index("payload_digest", ":", -1),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size and HTTP head from its response, whose page id is added as ``refers_to``.

    A revisit whose response is missing, corrupt or has a different digest gets the fault ``unresolved``.
    """
    records = materialize(records)
    is_valid_revisit = (col("record_type") == "revisit") & isnull("fault")
    responses = records.filter(isnotnull("payload_bytes")).select(
        concat("record_id", "payload_digest").alias("target"),
        struct("page_id", "payload_bytes", "payload", "http_head").alias("response"),
    )
    keyed_records = records.withColumn(
        "target", when(is_valid_revisit, concat("refers_to_id", "payload_digest"))
    )
    referenced = responses.join(
        keyed_records.select("target").distinct(), "target", "semi"
    ).dropDuplicates(["target"])
    joined = salted_lookup_join(
        keyed_records, referenced, "target", ["archive", "offset"], materialize
    )
    return joined.withColumns(
        {
            "payload_bytes": coalesce("payload_bytes", "response.payload_bytes"),
            "payload": coalesce("payload", "response.payload"),
            "http_head": coalesce("response.http_head", "http_head"),
            "fault": when(
                is_valid_revisit & isnull("response"), "unresolved"
            ).otherwise(col("fault")),
            "refers_to": col("response.page_id"),
        }
    ).select(*records.columns, "refers_to")


def _encode_members(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    bytes_written = 0
    for batch in batches:
        members = [
            _to_writer_line(_encode_member(date, **capture))
            for capture in batch.to_pylist()
        ]
        volumes = []
        for member in members:
            volumes.append(bytes_written // archive_bytes)
            bytes_written += len(member) + 1
        yield {"volume": volumes, "member": members}


def _encode_member(
    date: str,
    page: dict,
    original: dict | None,
    sha1: bytes,
    size: int,
    text: str | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": format_digest(sha1),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return serialize_record(
        headers, (_HTTP_HEAD_TEMPLATE.format(size) + (text or "")).encode()
    )


def _record_id(page: dict, sha1: bytes, date: str) -> str:
    name = repr((page["page_id"], page["url"], sha1.hex(), date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or _DEFAULT_URI
    )


def _to_writer_line(member: bytes) -> bytes:
    """Strip a member's last byte, which the text writer restores by appending its NUL line separator.

    That is the most significant byte of the gzip ISIZE field. If it is nonzero, an empty member is appended
    first so that the data ends in a zero byte.
    """
    return (member + _EMPTY_MEMBER if member[-1] else member)[:-1]


def _rename_archives(output_dir: Location) -> None:
    for volume_dir in (output_dir / name for name in output_dir.names()):
        for name in volume_dir.names():
            (volume_dir / name).move_to(
                volume_dir / f"{name.partition('.')[0]}.warc.gz"
            )


def _parse_archives(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            buffer, buffered_bytes = [], 0
            for record in read_records(_chunks(path, content), payloads):
                buffer.append(record)
                buffered_bytes += (
                    _ROW_BYTES
                    + len(record.payload or b"")
                    + len(record.http_head or "")
                )
                if buffered_bytes >= BATCH_BYTES:
                    yield _columns(path, buffer)
                    buffer, buffered_bytes = [], 0
            yield _columns(path, buffer)


def _chunks(path: str, content: pa.BinaryScalar) -> Iterator[bytes]:
    if content.is_valid:
        stream = pa.BufferReader(content.as_buffer())
    else:
        filesystem, fs_path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", path), safe="/:@=")
        )
        stream = filesystem.open_input_stream(fs_path, compression=None)
    with stream:
        yield from iter(partial(stream.read, _CHUNK_BYTES), b"")


def _columns(path: str, records: list[Record]) -> Columns:
    return {
        "archive": [path] * len(records),
        **{
            name: [record.headers.get(header) for record in records]
            for name, header in _HEADERS.items()
        },
        **{
            name: [getattr(record, name) for record in records]
            for name in Record._fields
            if name != "headers"
        },
    }
