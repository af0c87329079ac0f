"""Entry points that run a streaming job on a data directory's available input and return its output.

Each job stores its tables and checkpoint under ``target``, which defaults to a new directory in
``spark.checkpoint.dir``. Rerunning with the same ``target`` processes only newly arrived files.
On a datamart the jobs accept any new month; on raw tables they are limited to the loan book's
month range and report the rows they skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmart.book import BookSource, LoanBook, open_book
from loanmart.runtime import resolve_target_dir
from loanmart.schemas import RAW_TABLE_SCHEMAS
from loanmart.streaming.base import read_stream
from loanmart.streaming.customers import CustomerFeatureLog
from loanmart.streaming.feed import (
    DefaultAlerts,
    FeedMonitor,
    LiveLabelStore,
    SilverLoanLog,
)
from loanmart.streaming.ledger import LiveBadRateCurve, LoanStatusTable
from loanmart.streaming.uploads import UploadIngestion


def stream_silver_loans(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Transform the ledger feed into silver loan rows, writing each message exactly once."""
    book = open_book(spark, data)
    job = SilverLoanLog(spark, resolve_target_dir(spark, target), book.months)
    return job.catch_up(_read_raw_stream(book, "ledger_feed"))


def stream_label_store(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Maintain a label store from the ledger feed as corrections insert, update or delete labels."""
    book = open_book(spark, data)
    job = LiveLabelStore(spark, resolve_target_dir(spark, target), book.months)
    return job.catch_up(_read_raw_stream(book, "ledger_feed"))


def stream_feed_monitor(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Compute daily ledger feed metrics on redeliveries, undated rows and rows for past months."""
    book = open_book(spark, data)
    job = FeedMonitor(spark, resolve_target_dir(spark, target))
    return job.catch_up(_read_raw_stream(book, "ledger_feed"))


def stream_default_alerts(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Emit alerts for defaults not yet in the ledger, enriched with the borrower's risk features."""
    book = open_book(spark, data)
    target_dir = resolve_target_dir(spark, target)
    job = DefaultAlerts(
        spark, target_dir, book.months, book.loans, book.feature_versions
    )
    return job.catch_up(_read_raw_stream(book, "ledger_feed"))


def stream_bad_rate_curve(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Keep the bad-rate curve up to date as ledger rows arrive."""
    book = open_book(spark, data)
    job = LiveBadRateCurve(spark, resolve_target_dir(spark, target), book.months)
    return job.catch_up(_read_raw_stream(book, "loan_ledger"))


def stream_loan_status(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Maintain one current status row per loan as ledger rows arrive in any order."""
    book = open_book(spark, data)
    job = LoanStatusTable(spark, resolve_target_dir(spark, target), book.months)
    return job.catch_up(_read_raw_stream(book, "loan_ledger"))


def stream_customer_features(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Publish a customer's features once both the attribute and financial records have arrived."""
    book = open_book(spark, data)
    return CustomerFeatureLog(spark, resolve_target_dir(spark, target)).catch_up(
        _read_raw_stream(book, "customer_attributes"),
        _read_raw_stream(book, "customer_financials"),
    )


def stream_upload_landing(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Ingest each uploaded CSV file into bronze once, quarantining invalid files and records."""
    book = open_book(spark, data)
    job = UploadIngestion(spark, resolve_target_dir(spark, target))
    return job.catch_up(_read_raw_stream(book, "csv_uploads"))


def _read_raw_stream(book: LoanBook, name: str) -> DataFrame:
    return read_stream(
        book.spark, f"{book.deliveries_dir}/{name}.parquet", RAW_TABLE_SCHEMAS[name]
    )
