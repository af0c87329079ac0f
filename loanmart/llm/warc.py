"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles with a record index.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet table ``index`` that maps each
record id to its bundle, frame and offset within the frame. Records are serialized and parsed with
Spark built-in functions; Python only handles framing, compression and seeking.

Tasks stream their own bundles to the shared folder through PyArrow file systems. Every task attempt
uses unique file names, and Spark commits the index rows of only one attempt. The index is the
source of truth for the archive's contents, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    left,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    to_json,
    translate,
    when,
    xxhash64,
)

from loanmart.llm.common import (
    limit_arrow_batch_bytes,
    skew_safe_left_join,
    sanitize_text,
)
from loanmart.llm.seekable import BundleReader, BundleWriter
from loanmart.runtime import materialize
from loanmart.sources.files import StoragePath

INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
_INDEX_COLUMNS = ["record_id", "bundle", "frame", "offset", "length"]
_PLACEHOLDER_URL = "about:invalid"
_LINE_END = "\r\n"
_BLANK_LINE = _LINE_END * 2
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32hex alphabet produced by ``conv``, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_INDEX_ROWS_PER_BATCH = 4096


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
) -> None:
    """Write one record per row (page_id, url, html) to a folder with no existing archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response and the others as revisits that refer to it. All records
    are dated ``captured_at``, which defaults to the current time.

    Null html is written as an empty payload. Null ids sort lowest. Line breaks in a URL are
    percent-encoded, and a null URL is written as ``about:invalid``. Duplicate rows are all written
    with the same record id, and rows that tie for the largest ``page_id`` are all responses. Other
    columns are ignored, and empty input gives an archive without bundles.
    """
    spark = pages.sparkSession
    limit_arrow_batch_bytes(spark)
    captures = _build_captures(pages)
    revisits = materialize(
        _find_revisits(materialize(captures.drop("payload")), min_revisit_bytes)
    )
    responses = captures.join(revisits, "record_id", "left_anti")

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = responses.unionByName(revisits, allowMissingColumns=True).select(
        "record_id", _format_record(warc_date).cast("binary").alias("record")
    )
    write_partition = partial(
        _write_bundles,
        folder=StoragePath(spark, f"{folder}/bundles").uri(),
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
        level=level,
    )
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those listed in ``record_ids``, fetching only the required frames.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``html`` (null for
    revisits), ``payload_bytes`` and ``payload_digest`` (base32 SHA-1; both describe the full
    payload). Revisits also have ``refers_to_record`` and ``refers_to``, the record id and page id
    of the original response. A payload digest mismatch fails the job.
    """
    limit_arrow_batch_bytes(spark)
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    # Index rows are much smaller than their records, so size the partitions by record bytes.
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(total_bytes >> 28, spark.sparkContext.defaultParallelism)
    sorted_index = index.repartitionByRange(
        num_partitions, "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    read_partition = partial(
        _read_records, folder=StoragePath(spark, f"{folder}/bundles").uri()
    )
    return _parse_records(sorted_index.mapInArrow(read_partition, "record string"))


def _build_captures(pages: DataFrame) -> DataFrame:
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(make_valid_utf8(url), lit(_PLACEHOLDER_URL)).alias("url"),
        sanitize_text("html").alias("payload"),
    ).withColumns(
        {
            "sha1": F.sha1("payload"),
            # SHA-1 collisions can be crafted, so payloads are also compared by a second hash.
            "second_hash": xxhash64("payload"),
            "payload_bytes": octet_length("payload"),
        }
    )
    record_hash = md5(to_json(struct("page_id", "url", "sha1", "second_hash")))
    record_uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return captures.withColumn("record_id", concat(lit("urn:uuid:"), record_uuid))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return captures that duplicate another page's payload, with that page as ``original``."""
    payload_keys = ["sha1", "second_hash"]
    candidates = captures.filter(col("payload_bytes") >= min_bytes)
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    duplicates = (
        candidates.groupBy(*payload_keys)
        .agg(original, count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = skew_safe_left_join(
        candidates, duplicates.drop("copies"), payload_keys, spread_by="record_id"
    )
    return joined.filter("original IS NOT NULL AND NOT original.page_id <=> page_id")


def _format_record(warc_date: str) -> Column:
    def header(name: str, *parts: Column | str) -> Column:
        """Format a header line, returning null if any part is null so that it is omitted."""
        return concat(*map(lit, (f"{name}: ", *parts)))

    original = col("original")
    is_revisit = col("original").isNotNull()
    http_headers = concat_ws(
        _LINE_END,
        lit("HTTP/1.1 200 OK"),
        header("Content-Type", "text/html; charset=utf-8"),
        header("Content-Length", col("payload_bytes")),
    )
    stored_bytes = when(is_revisit, 0).otherwise(col("payload_bytes"))
    warc_headers = concat_ws(
        _LINE_END,
        lit("WARC/1.1"),
        header("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", "<", col("record_id"), ">"),
        header("WARC-Date", warc_date),
        header("WARC-Target-URI", col("url")),
        header("WARC-Payload-Digest", "sha1:", _base32(col("sha1"))),
        header("WARC-Profile", when(is_revisit, _REVISIT_PROFILE)),
        header("WARC-Refers-To", "<", original["record_id"], ">"),
        header("WARC-Refers-To-Target-URI", original["url"]),
        header("WARC-Refers-To-Date", when(is_revisit, warc_date)),
        header("Page-ID", col("page_id")),
        header("Refers-To-Page-ID", original["page_id"]),
        header("Content-Type", "application/http; msgtype=response"),
        header(
            "Content-Length",
            octet_length(http_headers) + len(_BLANK_LINE) + stored_bytes,
        ),
    )
    return concat_ws(
        _BLANK_LINE, warc_headers, http_headers, coalesce("payload", lit("")), lit("")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_header(
        part_index: int, name: str, pattern: str = r"([^\r]*)"
    ) -> Column:
        return regexp_extract(col("parts")[part_index], rf"\n{name}: {pattern}", 1)

    def extract_record_id(name: str) -> Column:
        return nullif(extract_header(0, name, "<([^>]*)>"), lit(""))

    body = col("parts")[2]
    parsed = records.select(split("record", _BLANK_LINE, 3).alias("parts")).select(
        extract_record_id("WARC-Record-ID").alias("record_id"),
        extract_header(0, "WARC-Type").alias("record_type"),
        extract_header(0, "Page-ID").try_cast("long").alias("page_id"),
        nullif(extract_header(0, "WARC-Target-URI"), lit(_PLACEHOLDER_URL)).alias(
            "url"
        ),
        left(body, F.length(body) - len(_BLANK_LINE)).alias("html"),
        extract_header(1, "Content-Length").cast("long").alias("payload_bytes"),
        extract_header(0, "WARC-Payload-Digest", r"sha1:(\w*)").alias("payload_digest"),
        extract_record_id("WARC-Refers-To").alias("refers_to_record"),
        extract_header(0, "Refers-To-Page-ID").try_cast("long").alias("refers_to"),
    )
    is_response = col("record_type") == "response"
    is_corrupt = is_response & (_base32(col("sha1")) != col("payload_digest"))
    digest_error = raise_error(concat(lit("wrong payload digest in "), "record_id"))
    validated_cols = {
        "payload_digest": when(is_corrupt, digest_error).otherwise(
            col("payload_digest")
        ),
        "html": when(is_response, col("html")),
    }
    return (
        parsed.withColumn("sha1", F.sha1("html"))
        .withColumns(validated_cols)
        .drop("sha1")
    )


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to base32, mapping every 10 hex digits to 8 characters."""
    groups = (conv(substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    frame_bytes: int,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to bundles and yield their index rows."""

    def write_records(records: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(folder)
        for first_record in records:
            fs.create_dir(path)
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(
                f"{path}/{bundle_name}", compression=None
            ) as sink:
                writer = BundleWriter(sink, frame_bytes, level)
                for record_id, record in chain([first_record], records):
                    yield record_id, bundle_name, *writer.add(record), len(record)
                    if sink.tell() >= bundle_bytes:
                        break
                writer.finish()

    for index_rows in batched(
        write_records(_iter_rows(batches)), _INDEX_ROWS_PER_BATCH
    ):
        yield pa.record_batch(dict(zip(_INDEX_COLUMNS, zip(*index_rows))))


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the records for a partition of index rows sorted by bundle and frame."""
    fs, path = FileSystem.from_uri(folder)
    for bundle_name, bundle_rows in groupby(_iter_rows(batches), itemgetter(1)):
        with fs.open_input_file(f"{path}/{bundle_name}") as source:
            reader = BundleReader(source)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(2)):
                frame = reader.frame(frame_index)
                records = [
                    frame[offset : offset + length] for *_, offset, length in frame_rows
                ]
                yield pa.record_batch({"record": pa.array(records, pa.string())})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
