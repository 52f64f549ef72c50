"""Tests for WARC round trips, format compatibility and corruption handling. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, generate_text
from tests.support import data_folder
from tillhouse.llm import jobs, warc
from tillhouse.llm.warc_format import serialize_record, format_digest, read_records
from tillhouse.llm.warc_pages import decode_pages
from tillhouse.settings import RUN_TS

RECORD_LIKE = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
PAGES = [
    *(
        (page_id, f"http://example.test/{page_id}", html)
        for page_id, html in EDGE_CASE_ROWS
    ),
    *(
        (page_id, f"http://example.test/{page_id}", generate_text(page_id % 7, 300))
        for page_id in range(40)
    ),
    (50, None, RECORD_LIKE),
    (51, "http://example.test/é b\r\nWARC-Type: forged", RECORD_LIKE),
    (52, "http://example.test/a", "tied"),
    (52, "http://example.test/b", "tied"),
]


def written(spark, archive_dir, rows, **options):
    pages = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2), "page_id long, url string, html string"
    )
    conflicting_columns = {
        name: lit("extra")
        for name in ("text", "content", "original", "_salt", "record_type")
    }
    warc.write_archives(
        pages.withColumns(conflicting_columns), str(archive_dir), RUN_TS, **options
    )
    return str(archive_dir)


def brute_force(rows, revisit_bytes=0):
    pages_by_html = {}
    for page_id, url, html in rows:
        pages_by_html.setdefault(html or "", []).append(
            (page_id is not None, page_id, url or "")
        )
    for page_id, url, html in rows:
        payload, (_, *canonical_page) = (html or "").encode(), max(
            pages_by_html[html or ""]
        )
        is_revisit = len(payload) >= revisit_bytes and canonical_page != [
            page_id,
            url or "",
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_page[0]) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference, None, payload


def resource(block, **headers):
    return serialize_record({"WARC-Type": "resource", **headers}, block)


@pytest.mark.parametrize("revisit_bytes, whole_bytes", [(0, 1 << 20), (5, 0)])
def test_pages_round_trip_with_whole_file_and_streaming_reads(
    spark, tmp_path, revisit_bytes, whole_bytes
):
    archive_dir = written(
        spark,
        tmp_path / "my archives",
        PAGES,
        revisit_bytes=revisit_bytes,
        archive_bytes=4000,
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, whole_bytes=whole_bytes)
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "fault",
        "payload",
    )
    assert sorted_rows(records.select(*columns).collect()) == sorted_rows(
        brute_force(PAGES, revisit_bytes)
    )
    urls = dict(records.select("page_id", "url").collect())
    assert (urls[50], urls[51]) == (
        "about:blank",
        "http://example.test/é%20b%0D%0AWARC-Type:%20forged",
    )

    archives = [path.read_bytes() for path in Path(archive_dir).rglob("*.warc.gz")]
    assert len(archives) > 4 and max(map(len, archives)) < 6000
    assert sum(
        gzip.decompress(archive).count(b"WARC-Record-ID") for archive in archives
    ) == len(PAGES)


def test_page_exceeding_24_bit_length_is_not_truncated(spark, tmp_path):
    rows = [
        (1, None, "long " * 3_500_000),
        (2, None, "short"),
        (3, None, "other"),
        (4, None, "last"),
    ]
    records = warc.read_archives(
        spark, written(spark, tmp_path / "long", rows), payloads=False
    )
    valid_df = records.select("page_id", "payload_bytes", "payload_digest").filter(
        "fault is null"
    )
    assert sorted_rows(valid_df.collect()) == sorted_rows(
        row[:3] for row in brute_force(rows)
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        warc.resolve_revisits(
            warc.read_archives(spark, written(spark, tmp_path / "none", []))
        ).collect()
        == []
    )


def test_revisit_without_response_is_marked_unresolved(spark, tmp_path):
    headers = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": "<urn:uuid:0>",
        "WARC-Payload-Digest": "sha1:A",
    }
    (tmp_path / "lone.warc.gz").write_bytes(serialize_record(headers, b""))
    assert [
        row.fault
        for row in warc.resolve_revisits(
            warc.read_archives(spark, str(tmp_path))
        ).collect()
    ] == ["unresolved"]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.binary(max_size=200) | st.just(bytes(200_000)), max_size=5),
    st.integers(1, 300),
)
def test_blocks_round_trip_for_any_chunk_size(blocks, chunk_size):
    members = [resource(block) for block in blocks]
    archive = b"".join(members)
    records = list(
        read_records(
            archive[offset : offset + chunk_size]
            for offset in range(0, len(archive), chunk_size)
        )
    )
    assert [(record.payload, record.fault) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:i])) for i in range(len(members))
    ]


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


NOISE = (
    random.Random(1).randbytes(20_000)
    + b"\x1f\x8b\x08"
    + random.Random(2).randbytes(20_000)
)
CORRUPT_ARCHIVES = {
    "wrong checksum": (resource(NOISE)[:-8] + bytes(8), "gzip"),
    "no gzip": (b"plain text", "gzip"),
    "no record": (gzip.compress(b"plain text"), "header"),
    "too short": (
        replace_in_gzip_member(resource(b"12345"), b"Length: 5", b"Length: 9"),
        "length",
    ),
    "too long": (
        replace_in_gzip_member(resource(b"12345"), b"Length: 5", b"Length: 3"),
        "length",
    ),
    "no length": (
        replace_in_gzip_member(resource(b"12345"), b"Length: 5", b"Length: -5"),
        "length",
    ),
    "changed block": (
        replace_in_gzip_member(resource(b"hello"), b"hello", b"jello"),
        "block_digest",
    ),
    "other payload": (
        resource(b"hello", **{"WARC-Payload-Digest": format_digest(bytes(20))}),
        "payload_digest",
    ),
}


@pytest.mark.parametrize("case", CORRUPT_ARCHIVES)
def test_corrupt_record_does_not_affect_adjacent_records(case):
    member, fault = CORRUPT_ARCHIVES[case]
    records = read_records([resource(b"before"), member, resource(b"after")])
    assert [record[2:4] for record in records] == [
        (b"before", None),
        (None, fault),
        (b"after", None),
    ]


def test_verify_only_read_does_not_buffer_full_payload():
    block = bytes(64 << 20)
    digest_header = {"WARC-Payload-Digest": format_digest(hashlib.sha1(block).digest())}
    members = [
        resource(block, **digest_header),
        resource(block[1:] + b"x", **digest_header),
    ]
    tracemalloc.start()
    actual = [
        (record.payload_bytes, record.fault)
        for record in read_records(members, payloads=False)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        actual == [(len(block), None), (None, "payload_digest")]
        and peak_bytes < 8 << 20
    )


def test_written_pages_are_decoded_exactly(spark, tmp_path):
    records = warc.resolve_revisits(
        warc.read_archives(spark, written(spark, tmp_path / "pages", PAGES))
    )
    pages = decode_pages(records.withColumn("html", lit("extra"))).select(
        "page_id", "html", "status", "fault"
    )
    assert sorted_rows(pages.collect()) == sorted_rows(
        (page_id, html or "", 200, None) for page_id, _, html in PAGES
    )
    assert decode_pages(records.limit(0)).collect() == []


def test_decodes_http_encodings_and_charsets_in_crawled_responses(spark, tmp_path):
    def encode_chunked(body):
        return b"3;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
            body[:3],
            len(body) - 3,
            body[3:],
        )

    page = "<p>5 € a café</p>"
    meta_charset_page = "<meta charset='koi8-r'>кофе"
    body = page.encode()
    content_type = "Content-Type: text/html"
    cases = [
        (
            "Content-Encoding: GZIP\r\nTransfer-Encoding: chunked",
            encode_chunked(gzip.compress(body)),
            page,
            None,
        ),
        ("Content-Encoding: deflate", zlib.compress(body), page, None),
        ("Content-Encoding: br", pa.compress(body, "brotli", asbytes=True), page, None),
        (f"{content_type}; charset=ISO-8859-1", page.encode("cp1252"), page, None),
        (
            f"{content_type}; charset=unheard-of",
            meta_charset_page.encode("koi8-r"),
            meta_charset_page,
            None,
        ),
        (f"{content_type}; charset=hex", b"a\xff", "a�", None),
        ("Content-Encoding: gzip", b"", "", None),
        ("Content-Encoding: gzip", gzip.compress(body)[:-9], None, "encoding"),
        ("Content-Encoding: unheard-of", body, None, "encoding"),
        ("Transfer-Encoding: chunked", b"f" * 30 + b"\r\nshort", None, "encoding"),
        ("Content-Encoding: gzip", gzip.compress(bytes(1001)), None, "too_large"),
        (
            "Content-Encoding: zstd",
            pa.compress(bytes(1001), "zstd", asbytes=True),
            None,
            "too_large",
        ),
    ]
    warc_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    members = [
        serialize_record(
            warc_headers | {"Page-ID": i},
            f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload,
        )
        for i, (http_headers, payload, *_) in enumerate(
            [*cases, ("Content-Type: image/png", b"png")]
        )
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join([*members, resource(b"no page")]))
    pages = decode_pages(
        warc.read_archives(spark, str(tmp_path)), page_bytes=1000
    ).orderBy("page_id")
    assert [(row.html, row.fault) for row in pages.collect()] == [
        case[2:] for case in cases
    ]


def test_reports_truncation_at_any_offset():
    member = resource(b"cut here")
    for length in range(1, len(member)):
        assert [record.fault for record in read_records([member, member[:length]])] == [
            None,
            "cut_off",
        ]


def test_parses_records_from_third_party_writers():
    digest = hashlib.sha256(b"body").hexdigest()
    headers = f"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n\ttwo\r\nWARC-Payload-Digest: SHA-256:{digest}\r\n"
    (record,) = read_records(
        [gzip.compress(f"{headers}content-length: 4\r\n\r\nbody\r\n\r\n".encode())]
    )
    assert (record.headers["note"], record.payload, record.fault) == (
        "one two",
        b"body",
        None,
    )


def test_archive_job_matches_brute_force_on_sample_pages(spark):
    data_dir = data_folder("sf0.01")
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    expected = brute_force(
        [(page["page_id"], page["url"], page["html"]) for page in pages]
    )
    assert sorted_rows(jobs.archive_pages(spark, data_dir).collect()) == sorted_rows(
        row[:-1] for row in expected
    )
