"""Reports on the ``csv_uploads`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmart.book import BookSource, open_book
from loanmart.runtime import resolve_target_dir
from loanmart.uploads.parsing import infer_column_types, scan_uploads
from loanmart.uploads.quarantine import quarantine_uploads


def csv_file_validation(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Check that each upload has its table's columns, and quarantine invalid files and records."""
    uploads = open_book(spark, data).delivery("csv_uploads")
    return quarantine_uploads(uploads, resolve_target_dir(spark, target))


def csv_scan(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the valid records of all accepted uploads, mapping fields by each file's header."""
    return scan_uploads(open_book(spark, data).delivery("csv_uploads"))


def csv_schema_inference(spark: SparkSession, data: BookSource) -> DataFrame:
    """Infer each upload's column types, showing where dirty values make a numeric column a string."""
    return infer_column_types(open_book(spark, data).delivery("csv_uploads"))
