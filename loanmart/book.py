"""The loan book: base tables for reports and models, backed by raw extracts or a datamart."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanmart.operators import customers, labels, loans
from loanmart.operators.snapshots import (
    collect_distinct_dates,
    filter_by_snapshot_dates,
)
from loanmart.plans import stages, updates
from loanmart.runtime import materialize, repartition_if_underparallelized, new_work_dir
from loanmart.schemas import (
    DATED_FEATURES,
    GOLD_FEATURES,
    SILVER_CUSTOMERS,
    SILVER_LOANS,
)
from loanmart.settings import FIRST_MONTH, LAST_MONTH, MonthRange, month_starts
from loanmart.sources.datamart import Datamart
from loanmart.sources.extracts import read_raw_table

log = logging.getLogger(__name__)

_LOAN_TYPE_COLUMNS = ["customer_id", "snapshot_date", "type_of_loan"]


class LoanBook:
    """A loan book computed lazily from a directory of raw extracts.

    With ``shared``, expensive tables are materialized on first use so that later queries can
    reuse them. With ``open_ended``, incremental deliveries and streams may append months after
    the end of the date range.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        dates: Sequence[date] | None = None,
        *,
        shared: bool = False,
        open_ended: bool = False,
        deliveries_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.dates = month_starts() if dates is None else list(dates)
        self.shared = shared
        self.open_ended = open_ended
        self.deliveries_dir = (deliveries_dir or data_dir).rstrip("/")

    def delivery(self, name: str) -> DataFrame:
        """Read an incremental delivery, such as ``ledger_feed``, by default from ``data_dir``."""
        return read_raw_table(self.spark, self.deliveries_dir, name)

    @property
    def months(self) -> MonthRange:
        """The range of months accepted by streaming ingestion."""
        if not self.dates:
            return MonthRange(LAST_MONTH, FIRST_MONTH)
        return MonthRange(self.dates[0], None if self.open_ended else self.dates[-1])

    def dates_with(self, delivery_df: DataFrame) -> list[date]:
        """Return the snapshot dates, extended by a ledger delivery if the book is open-ended.

        New months must be consecutive, which excludes dates mistyped as far in the future.
        """
        dates = list(self.dates)
        if self.open_ended and dates:
            for day in collect_distinct_dates(
                filter_by_snapshot_dates(delivery_df, MonthRange(dates[-1]))
            ):
                if len(month_starts(dates[-1], day)) == 2:
                    dates.append(day)
        return dates

    @cached_property
    def mart(self) -> Datamart:
        """The backing datamart, created in a new work directory and populated on demand."""
        return Datamart(self.spark, new_work_dir(self.spark, "datamart"))

    @cached_property
    def raw_ledger(self) -> DataFrame:
        return read_raw_table(self.spark, self.data_dir, "loan_ledger")

    @cached_property
    def raw_attributes(self) -> DataFrame:
        return read_raw_table(self.spark, self.data_dir, "customer_attributes")

    @cached_property
    def raw_financials(self) -> DataFrame:
        return read_raw_table(self.spark, self.data_dir, "customer_financials")

    @cached_property
    def loans(self) -> DataFrame:
        """Silver loan rows for the book's snapshot dates, including duplicates."""
        return self._to_silver(self.raw_ledger)

    @cached_property
    def loan_months(self) -> DataFrame:
        """Silver loans deduplicated to one row per loan and month."""
        return self._kept(
            loans.to_loan_months(
                self._to_silver(repartition_if_underparallelized(self.raw_ledger))
            )
        )

    @cached_property
    def labels(self) -> DataFrame:
        """Labels for the book's snapshot dates."""
        return labels.to_labels(self.loans)

    @cached_property
    def stored_loans(self) -> DataFrame:
        """``loans`` read back from the silver table, for checks that validate published data."""
        stages.load_silver_loans(self.mart, self.raw_ledger, self.dates)
        return self.mart.silver_loans.read_or_empty()

    @cached_property
    def stored_labels(self) -> DataFrame:
        """All stored label snapshots."""
        self.mart.gold_labels.replace(self.labels)
        return self.mart.gold_labels.read()

    @cached_property
    def attributes(self) -> DataFrame:
        """Cleaned attribute records."""
        return customers.to_attribute_records(self.raw_attributes)

    @cached_property
    def financials(self) -> DataFrame:
        """Cleaned financial records with encoded categories and derived ratios."""
        return customers.to_financial_records(self.raw_financials)

    @cached_property
    def loan_lists(self) -> DataFrame:
        """The customer's other loan types, as listed in each financial record."""
        return self.financials.select(*_LOAN_TYPE_COLUMNS)

    @cached_property
    def customers(self) -> DataFrame:
        """Silver customer rows."""
        joined_df = customers.join_customer_records(self.attributes, self.financials)
        return self._kept(joined_df.select(*SILVER_CUSTOMERS))

    @cached_property
    def features(self) -> DataFrame:
        """The feature store."""
        return self.customers.select(*GOLD_FEATURES)

    @cached_property
    def dated_features(self) -> DataFrame:
        """``features`` with their snapshot dates, materialized for reuse."""
        return materialize(self.customers.select(*DATED_FEATURES))

    @cached_property
    def feature_versions(self) -> DataFrame:
        """One row of features per customer and date."""
        return self._kept(customers.feature_versions(self.attributes, self.financials))

    @cached_property
    def labeled_features(self) -> DataFrame:
        """Labeled loans joined to their point-in-time features as of the loan start date."""
        return self._kept(labels.to_labeled_features(self.loans, self.feature_versions))

    def labeled_before(self, cutoff: date) -> DataFrame:
        """Return ``labeled_features`` labeled before ``cutoff``, skipping later months."""
        if self.shared:
            return self.labeled_features.filter(col("label_date") < lit(cutoff))
        pre_cutoff_df = self.loans.filter(col("snapshot_date") < lit(cutoff))
        return materialize(
            labels.to_labeled_features(pre_cutoff_df, self.feature_versions)
        )

    def _kept(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.shared else df

    def _to_silver(self, ledger_df: DataFrame) -> DataFrame:
        return loans.to_silver_loans(ledger_df, self.dates).select(*SILVER_LOANS)


class StoredLoanBook(LoanBook):
    """A loan book that reads tables from an existing datamart instead of recomputing them."""

    @cached_property
    def mart(self) -> Datamart:
        return Datamart(self.spark, self.data_dir)

    @cached_property
    def raw_ledger(self) -> DataFrame:
        return self.mart.bronze_loans.read()

    @cached_property
    def raw_attributes(self) -> DataFrame:
        return self.mart.bronze_attributes.read()

    @cached_property
    def raw_financials(self) -> DataFrame:
        return self.mart.bronze_financials.read()

    @cached_property
    def stored_loans(self) -> DataFrame:
        return self.loans

    @cached_property
    def stored_labels(self) -> DataFrame:
        return self.mart.gold_labels.read()

    @cached_property
    def loans(self) -> DataFrame:
        return self.mart.silver_loans.read(self.dates)

    @cached_property
    def loan_months(self) -> DataFrame:
        return self._kept(loans.to_loan_months(self.loans))

    @cached_property
    def labels(self) -> DataFrame:
        return self.mart.gold_labels.read(self.dates)

    @cached_property
    def customers(self) -> DataFrame:
        return self.mart.silver_customers.read()

    @cached_property
    def dated_features(self) -> DataFrame:
        return updates.read_dated_records(self.mart).select(*DATED_FEATURES)

    @cached_property
    def loan_lists(self) -> DataFrame:
        return updates.read_dated_records(self.mart).select(*_LOAN_TYPE_COLUMNS)

    @cached_property
    def features(self) -> DataFrame:
        return self.dated_features.select(*GOLD_FEATURES)

    @cached_property
    def feature_versions(self) -> DataFrame:
        return self._kept(customers.build_feature_versions(self.dated_features))


# Query input: a datamart root, a directory of raw tables, or a LoanBook opened from either.
BookSource = str | os.PathLike | LoanBook


def open_book(
    spark: SparkSession,
    source: BookSource,
    start: date | None = None,
    end: date | None = None,
    **options,
) -> LoanBook:
    """Open the loan book at ``source`` for the months from ``start`` through ``end``.

    By default, a datamart covers its first through last stored month and is open-ended, while raw
    tables use the date range in ``settings``. ``options`` are forwarded to ``LoanBook``.

    Reports compare whole months, so they all skip snapshots not dated the first of a month. Only
    the label store audit counts every stored snapshot.
    """
    if isinstance(source, LoanBook):
        return source
    source = os.fspath(source)
    if stored_dates := Datamart(spark, source).silver_loans.stored_dates():
        if mid_month_dates := [day.isoformat() for day in stored_dates if day.day != 1]:
            log.warning(
                "reports pass over the mid-month snapshots of %s",
                ", ".join(mid_month_dates),
            )
        start = start or stored_dates[0]
        dates = month_starts(start, end or max(start, stored_dates[-1]))
        return StoredLoanBook(spark, source, dates, open_ended=end is None, **options)
    return LoanBook(
        spark, source, month_starts(start or FIRST_MONTH, end or LAST_MONTH), **options
    )
