"""Entry points that run a table-building job on a data directory and return its stored output.

Datamart jobs write to a new scratch directory under ``spark.checkpoint.dir``, which previews their
output without modifying a live datamart. The remaining tables are written under ``target``.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanmart.book import BookSource, LoanBook, open_book
from loanmart.functions.dates import is_in_dates
from loanmart.operators.customers import with_validity_intervals
from loanmart.plans import stages, training, updates
from loanmart.plans.deliveries import backfill_from_uploads, unpivot_extra_columns
from loanmart.plans.label_grid import LabelGrid
from loanmart.runtime import (
    run_concurrently,
    write_and_reload,
    resolve_target_dir,
    new_work_dir,
)
from loanmart.schemas import DATED_FEATURES
from loanmart.settings import DEFAULT_LABEL, LabelDefinition
from loanmart.sources.datamart import Datamart

STRICTER_LABEL = LabelDefinition(dpd=60, mob=9)
LATE_MESSAGE_CUTOFF = datetime(2025, 12, 1, tzinfo=UTC)
SECOND_DELIVERY_START = datetime(2025, 1, 1, tzinfo=UTC)


def silver_loans(spark: SparkSession, data: BookSource) -> DataFrame:
    """Ingest the ledger and build silver loans: typed monthly rows with days past due."""
    book, mart = _create_scratch_datamart(spark, data)
    stages.land_loans(mart, book.raw_ledger, book.dates)
    stages.build_silver_loans(mart, book.dates)
    return mart.silver_loans.read(extra_columns=True)


def silver_customers(spark: SparkSession, data: BookSource) -> DataFrame:
    """Ingest both customer extracts and build silver: attributes joined to financial features."""
    book, mart = _create_scratch_datamart(spark, data)
    _load_customers(book, mart)
    return mart.silver_customers.read(extra_columns=True)


def gold_labels(
    spark: SparkSession, data: BookSource, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Build the label store, by default flagging loans 30+ days past due at month 6 on book."""
    book, mart = _create_scratch_datamart(spark, data)
    stages.load_silver_loans(mart, book.raw_ledger, book.dates)
    stages.build_gold_labels(mart, book.dates, definition)
    return mart.gold_labels.read()


def gold_features(spark: SparkSession, data: BookSource) -> DataFrame:
    """Build the feature store: the customer ID and 25 model features per customer record."""
    book, mart = _create_scratch_datamart(spark, data)
    mart.silver_customers.replace(book.customers)
    stages.build_gold_features(mart)
    return mart.gold_features.read()


def snapshot_overwrite(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return silver loans after overwriting the monthly partitions in the restated extract."""
    book, mart = _create_scratch_datamart(spark, data)
    updates.load_snapshots(mart, book.raw_ledger, book.dates)
    restated_df = book.delivery("ledger_restated")
    updates.load_snapshots(mart, restated_df, book.dates_with(restated_df))
    return mart.silver_loans.read_or_empty()


def label_store_redefinition(
    spark: SparkSession, data: BookSource, definition: LabelDefinition = STRICTER_LABEL
) -> DataFrame:
    """Rebuild the label store in place under a new definition, leaving no stale labels."""
    book, mart = _create_scratch_datamart(spark, data)
    stages.load_silver_loans(mart, book.raw_ledger, book.dates)
    stages.build_gold_labels(mart, book.dates)
    stages.build_gold_labels(mart, book.dates, definition)
    return mart.gold_labels.read()


def ledger_feed_merge(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return silver loans after upserting the feed's late-arriving and corrected rows."""
    book, mart = _create_scratch_datamart(spark, data)
    stages.load_silver_loans(mart, book.raw_ledger, book.dates)
    feed = book.delivery("ledger_feed")
    updates.merge_ledger_feed(mart, feed, book.dates_with(feed))
    return mart.silver_loans.with_columns({"message_id": "bigint"}).read()


def label_store_late_refresh(
    spark: SparkSession, data: BookSource, cutoff: datetime = LATE_MESSAGE_CUTOFF
) -> DataFrame:
    """Refresh the label store for late-arriving messages and flag the rebuilt months."""
    book, mart = _create_scratch_datamart(spark, data)
    feed = book.delivery("ledger_feed")
    is_late = col("sent_at") >= lit(cutoff)
    dates = book.dates_with(feed)
    updates.load_silver_loans_with_feed(
        mart, book.raw_ledger, feed.filter(~is_late), dates
    )
    stages.build_gold_labels(mart, dates)
    refreshed_dates = updates.apply_ledger_feed(mart, feed.filter(is_late), dates)
    return mart.gold_labels.read().withColumn(
        "refreshed", is_in_dates("snapshot_date", refreshed_dates)
    )


def feature_store_upsert(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the dated feature table after upserting the feed's corrected financial records."""
    book, mart = _create_scratch_datamart(spark, data)
    updates.write_dated_features(mart, book.customers)
    updates.merge_financials_feed(
        mart, book.delivery("financials_feed"), book.attributes
    )
    return mart.gold_dated_features.read().select(*DATED_FEATURES)


def backfill_extra_columns(
    spark: SparkSession, data: BookSource, second_from: datetime = SECOND_DELIVERY_START
) -> DataFrame:
    """Backfill two CSV deliveries with schema drift and return silver's extra column values."""
    book, mart = _create_scratch_datamart(spark, data)
    uploads_df = book.delivery("extract_files")
    is_second_delivery = col("uploaded_at") >= lit(second_from)
    for delivery_df in (
        uploads_df.filter(~is_second_delivery),
        uploads_df.filter(is_second_delivery),
    ):
        backfill_from_uploads(mart, delivery_df, book.dates)
    return unpivot_extra_columns(mart)


def training_table_refresh(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the training table after merging both feeds, flagging added and changed loans."""
    book, mart = _create_scratch_datamart(spark, data)
    run_concurrently(
        spark,
        partial(updates.load_snapshots, mart, book.raw_ledger, book.dates),
        partial(_load_customers, book, mart),
    )
    stages.build_gold_features(mart)
    training.store_training_table(mart, book.dates, labels_current=True)

    ledger_feed = book.delivery("ledger_feed")
    financials_feed = book.delivery("financials_feed")
    dates = book.dates_with(ledger_feed)
    run_concurrently(
        spark,
        partial(updates.apply_ledger_feed, mart, ledger_feed, dates),
        partial(updates.apply_financials_feed, mart, financials_feed),
    )
    training.refresh_training_table(mart, dates, labels_current=True)
    return mart.gold_training.read()


def label_definition_grid(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Build one label table for 30, 60 and 90 days past due at months 3, 6 and 9 on book."""
    book = open_book(spark, data)
    grid = LabelGrid(spark, f"{resolve_target_dir(spark, target)}/label_grid")
    grid.rebuild(book.loans, book.dates)
    return grid.read()


def customer_feature_history(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Build versioned customer features with validity intervals for point-in-time lookups."""
    history_df = with_validity_intervals(open_book(spark, data).feature_versions)
    return write_and_reload(
        history_df, f"{resolve_target_dir(spark, target)}/feature_history"
    )


def labeled_features(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Build the loan default training set: each loan's label and its features at origination."""
    labeled_df = open_book(spark, data).labeled_features
    return write_and_reload(
        labeled_df, f"{resolve_target_dir(spark, target)}/labeled_features"
    )


def _create_scratch_datamart(
    spark: SparkSession, data: BookSource
) -> tuple[LoanBook, Datamart]:
    return open_book(spark, data), Datamart(spark, new_work_dir(spark, "datamart"))


def _load_customers(book: LoanBook, mart: Datamart) -> None:
    run_concurrently(
        book.spark,
        lambda: stages.ingest_attributes(mart, book.raw_attributes),
        lambda: stages.land_financials(mart, book.raw_financials),
    )
    stages.build_silver_customers(mart)
