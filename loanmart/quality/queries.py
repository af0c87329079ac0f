"""Data quality reports for a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanmart.book import BookSource, open_book
from loanmart.operators.snapshots import compute_date_coverage
from loanmart.quality import customers, labels, ledger
from loanmart.runtime import resolve_target_dir, repartition_if_underparallelized


def snapshot_coverage(spark: SparkSession, data: BookSource) -> DataFrame:
    """Count ledger rows for each month in the backfill range and flag months with no data."""
    book = open_book(spark, data)
    return compute_date_coverage(book.raw_ledger, book.dates)


def ledger_validation(
    spark: SparkSession, data: BookSource, target: str | None = None
) -> DataFrame:
    """Quarantine ledger rows that silver would zero-fill or mislabel, with failure reasons."""
    raw_df = repartition_if_underparallelized(open_book(spark, data).raw_ledger)
    return ledger.quarantine_ledger(
        raw_df, f"{resolve_target_dir(spark, target)}/validated_ledger"
    )


def source_reconciliation(spark: SparkSession, data: BookSource) -> DataFrame:
    """Reconcile source row counts and balances with silver, including why rows were dropped."""
    book = open_book(spark, data)
    return ledger.reconcile(book.raw_ledger, book.stored_loans, book.dates)


def ledger_gaps(spark: SparkSession, data: BookSource) -> DataFrame:
    """Find months missing from each loan's history, which can leave the loan unlabeled."""
    return ledger.find_missing_months(open_book(spark, data).loans)


def arrears_rollforward_breaks(spark: SparkSession, data: BookSource) -> DataFrame:
    """Find months in which a loan's arrears or balance are inconsistent with its payments."""
    return ledger.find_rollforward_breaks(open_book(spark, data).loan_months)


def label_store_audit(spark: SparkSession, data: BookSource) -> DataFrame:
    """Count the rows and distinct customers in the entire persisted label store."""
    return labels.compute_label_totals(open_book(spark, data).stored_labels)


def unlabeled_loans(
    spark: SparkSession, data: BookSource, as_of: date | None = None
) -> DataFrame:
    """Report loans missing from the label store, and therefore from training, with the reason.

    Rows are expected for dates before ``as_of``. It defaults to the first day of the loan book's
    last month, whose snapshot may not have arrived yet.
    """
    book = open_book(spark, data)
    first_month = book.months.start
    as_of = as_of or max(book.dates, default=first_month)
    return labels.find_unlabeled_loans(book.loans, first_month, as_of)


def label_definition_accuracy(spark: SparkSession, data: BookSource) -> DataFrame:
    """Evaluate how well each candidate label definition predicts a loan's final-month status."""
    return labels.evaluate_label_definitions(open_book(spark, data).loans)


def restatement_label_changes(spark: SparkSession, data: BookSource) -> DataFrame:
    """Find the labels that publishing the restated extract would add, remove or flip."""
    book = open_book(spark, data)
    restated_df = book.delivery("ledger_restated")
    return labels.find_label_changes(
        book.labels, restated_df, book.dates_with(restated_df)
    )


def customer_join_audit(spark: SparkSession, data: BookSource) -> DataFrame:
    """Find the (customer, date) keys that the silver join drops, leaves unmatched or fans out."""
    book = open_book(spark, data)
    return customers.find_join_issues(book.attributes, book.financials)


def financials_cleaning_audit(spark: SparkSession, data: BookSource) -> DataFrame:
    """Count the values affected by each cleaning rule in each numeric financial column."""
    return customers.count_cleaned_values(open_book(spark, data).raw_financials)


def label_feature_coverage(spark: SparkSession, data: BookSource) -> DataFrame:
    """Measure row loss, fan-out and data leakage from joining labels to undated features."""
    book = open_book(spark, data)
    return customers.count_undated_join_errors(
        book.labels, book.attributes, book.financials
    )
