"""Validate uploads and quarantine the files and records that must not be loaded into bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    inline,
    lit,
    size,
    struct,
    transform,
)

from loanmart.functions.csv_text import is_valid_record
from loanmart.runtime import run_concurrently, write_and_reload
from loanmart.uploads.parsing import chunk_uploads

_FILE_COLUMNS = ["upload_id", "target_table", "file_name"]


def quarantine_uploads(uploads: DataFrame, folder: str, part: str = "") -> DataFrame:
    """Validate the uploads in one pass and return each file's status and record counts.

    Under ``folder``, rejected files are written in full to ``rejected_files`` with the reason, and
    malformed lines of accepted files to ``rejected_records``. ``part`` names a partition directory
    of each table, such as ``batch_id=7``, to overwrite instead of the whole table.
    """
    validation_df = write_and_reload(
        _validate_chunks(chunk_uploads(uploads)), f"{folder}/findings/{part}"
    )
    rejected_records = validation_df.filter("accepted").select(
        *_FILE_COLUMNS, inline("bad_lines")
    )
    run_concurrently(
        uploads.sparkSession,
        lambda: write_and_reload(
            _get_rejected_files(validation_df), f"{folder}/rejected_files/{part}"
        ),
        lambda: write_and_reload(rejected_records, f"{folder}/rejected_records/{part}"),
    )
    return validation_df.groupBy("upload_id", "accepted", "missing_columns").agg(
        F.sum(col("record_count") - col("bad_count")).alias("good_records"),
        F.sum("bad_count").alias("bad_records"),
    )


def _validate_chunks(chunks: DataFrame) -> DataFrame:
    def with_record_number(line: Column, index: Column) -> Column:
        record_no = col("records_before") + index + 1
        return struct(record_no.alias("record_no"), line.alias("line"))

    malformed_lines = F.filter(
        transform("records", with_record_number),
        lambda record: ~is_valid_record(record["line"], size("header")),
    )
    return chunks.withColumn("bad_lines", malformed_lines).select(
        *_FILE_COLUMNS,
        "accepted",
        "missing_columns",
        "rejected_text",
        "bad_lines",
        size("records").alias("record_count"),
        size("bad_lines").alias("bad_count"),
    )


def _get_rejected_files(validation_df: DataFrame) -> DataFrame:
    reason = coalesce(
        concat(lit("missing columns: "), "missing_columns"), lit("unknown target table")
    )
    return validation_df.filter(col("rejected_text").isNotNull()).select(
        *_FILE_COLUMNS, reason.alias("reason"), col("rejected_text").alias("csv_text")
    )
