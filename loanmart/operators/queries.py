"""Standalone queries that run each datamart cleaning and casting step on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmart.book import BookSource, open_book
from loanmart.operators.loans import loan_months_with_conflicts, cast_ledger
from loanmart.schemas import CUSTOMER_KEY, FINANCIAL_CODES, FINANCIAL_RATIOS, FINANCIALS


def typed_ledger(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return all ledger rows cast to their schema; malformed values become null without failing."""
    return cast_ledger(open_book(spark, data).raw_ledger)


def loan_months(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return one silver row per loan and month, flagging conflicting duplicates."""
    return loan_months_with_conflicts(open_book(spark, data).loans)


def clean_attributes(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return all customer attribute records, typed and with ages cleaned."""
    return open_book(spark, data).attributes


def clean_financials(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return all financial records, typed and with underscores, negatives and loan counts fixed."""
    return open_book(spark, data).financials.select(*FINANCIALS)


def financial_codes(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return each financial record's credit history length, ordinal encodings and one-hot flags."""
    financials = open_book(spark, data).financials
    return financials.select(*CUSTOMER_KEY, "years", "months", *FINANCIAL_CODES)


def financial_ratios(spark: SparkSession, data: BookSource) -> DataFrame:
    """Return the three affordability ratios for each financial record."""
    return open_book(spark, data).financials.select(*CUSTOMER_KEY, *FINANCIAL_RATIOS)
