import base64
import hashlib
import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql.functions import lit

from loanmart.llm import queries, warc
from tests.llm.support import frame, generate_text
from tests.support import read_raw_rows, get_sample_dir, to_sorted_tuples

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including values that mimic WARC record headers.
PAGES = [
    (1, "http://a.example/1", "same é"),
    (9, "http://a.example/9", "same é"),
    (4, None, "same é"),
    (None, "http://a.example/unknown", "same é"),
    (2, "http://a.example/2", None),
    (3, "http://a.example/3", ""),
    (5, "http://a.example/\r\nPage-ID: 6", "\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n\r\n"),
    (8, "http://a.example/8", generate_text(1, words=200_000)),
    *[(10, "http://a.example/10", "twice 😀")] * 2,
    *((n, f"http://b.example/{n}", generate_text(n)) for n in range(100, 300)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages = frame(spark, SCHEMA, PAGES).withColumns(
        {"record_id": lit(1), "payload": lit(2)}
    )
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    warc.write_archive(
        pages, str(archive_dir), captured_at, frame_bytes=3000, bundle_bytes=5000
    )
    return archive_dir


def test_all_pages_round_trip_as_response_or_revisit_records(spark, archive):
    records = warc.read_archive(spark, str(archive))
    revisits = {1: 9, 4: 9, None: 9, 2: 3}
    expected = [
        (page_id, len((html or "").encode()), digest(html))
        + (
            ("revisit", revisits[page_id], None)
            if page_id in revisits
            else ("response", None, html or "")
        )
        for page_id, _, html in PAGES
    ]
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "html",
    ]
    assert to_sorted_tuples(records, *columns) == sorted(
        expected, key=lambda row: row[0] or 0
    )
    urls = to_sorted_tuples(records.filter("page_id IN (1, 4, 5)"), "url")
    assert urls == [
        (None,),
        ("http://a.example/%0D%0APage-ID: 6",),
        ("http://a.example/1",),
    ]


def test_standard_zstd_decoder_reads_bundles_as_valid_warc_records(archive):
    record_headers = []
    for path in (bundles := list(archive.glob("bundles/*.warc.zst"))):
        with zstandard.open(path) as reader:
            stream = io.BytesIO(reader.readall())
        while version := stream.readline():
            lines = iter(stream.readline, b"\r\n")
            header = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)
            block = stream.read(int(header["Content-Length"]))
            assert version == b"WARC/1.1\r\n" and block.startswith(b"HTTP/1.1 200")
            assert stream.read(4) == b"\r\n\r\n"
            record_headers.append(header)
    assert len(bundles) > 8 and len(record_headers) == len(PAGES)
    assert {header["WARC-Date"] for header in record_headers} == {
        "2025-01-02T03:04:05Z"
    }
    response_ids = {
        header["WARC-Record-ID"]
        for header in record_headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in record_headers
        if header["WARC-Type"] == "revisit"
    } <= response_ids


def test_index_lookup_reads_only_the_frame_containing_the_record(spark, tmp_path):
    pages = frame(spark, SCHEMA, PAGES[-50:]).coalesce(1)
    warc.write_archive(pages, str(tmp_path), frame_bytes=3000)
    index_entries = warc.read_index(spark, str(tmp_path)).filter(
        "frame = 5 AND offset > 0"
    )
    # Simulate a corrupt first frame and an orphaned file from a failed task attempt.
    (bundle,) = tmp_path.glob("bundles/*")
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    (tmp_path / "bundles/lost.warc.zst").write_bytes(b"half")

    fetched = to_sorted_tuples(
        warc.read_archive(spark, str(tmp_path), index_entries), "page_id", "url", "html"
    )
    assert len(fetched) == index_entries.count() > 0 and set(fetched) <= set(PAGES)
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.write_archive(
        frame(spark, SCHEMA, PAGES[:6]), str(tmp_path), min_revisit_bytes=7
    )
    responses = warc.read_archive(spark, str(tmp_path)).filter(
        "record_type = 'response'"
    )
    assert to_sorted_tuples(responses, "page_id") == [(2,), (3,), (9,)]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(frame(spark, SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_round_trip_query_returns_digest_for_every_page(spark):
    pages = read_raw_rows(get_sample_dir(), "pages")
    expected = sorted((page["page_id"], digest(page["html"])) for page in pages)
    records = queries.warc_round_trip(spark, get_sample_dir())
    assert to_sorted_tuples(records, "page_id", "payload_digest") == expected
