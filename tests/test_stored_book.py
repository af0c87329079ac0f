"""Test that reports and models on a built datamart read only its stored tables."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from loanmart import cli
from loanmart.book import open_book
from loanmart.catalog import QUERIES
from loanmart.models.baseline import BaselineModel, save_baseline
from loanmart.plans import stages, updates
from loanmart.settings import MonthRange
from tests.support import make_ledger_row, make_raw_df, make_raw_table, to_sorted_tuples

JULY = date(2023, 7, 1)
AUGUST = date(2023, 8, 1)
MID_AUGUST = date(2023, 8, 15)
CUSTOMER_RECORD = {"customer_id": "C1", "snapshot_date": "2023-01-01"}


def load_customers(mart, income: str) -> None:
    financials = [
        CUSTOMER_RECORD | {"annual_income": income, "type_of_loan": "Car Loan"}
    ]
    stages.ingest_attributes(
        mart, make_raw_df(mart.spark, "customer_attributes", [CUSTOMER_RECORD])
    )
    stages.land_financials(
        mart, make_raw_df(mart.spark, "customer_financials", financials)
    )
    stages.build_silver_customers(mart)


def merge_income_correction(mart, path, income: str) -> None:
    message_fields = {"message_id": 1, "sent_at": datetime(2025, 1, 1, tzinfo=UTC)}
    corrected_fields = {
        "annual_income": income,
        "type_of_loan": "Boat Loan, and Home Loan",
    }
    feed = make_raw_table(
        "financials_feed", [CUSTOMER_RECORD | message_fields | corrected_fields]
    )
    pq.write_table(feed, path)
    cli.main(
        ["merge-financials-feed", f"--datamart={mart.root}", f"--feed={path}"],
        mart.spark,
    )


@pytest.fixture
def built(spark, mart):
    rows = [
        make_ledger_row(f"L{n}", str(day), 6)
        for n, day in enumerate([JULY, AUGUST, MID_AUGUST])
    ]
    updates.load_snapshots(
        mart, make_raw_df(spark, "loan_ledger", rows), [JULY, AUGUST, MID_AUGUST]
    )
    load_customers(mart, income="1")
    return mart


def test_reports_cover_stored_months_and_exclude_mid_month_snapshots(
    spark, built, caplog
):
    assert to_sorted_tuples(QUERIES["snapshot_coverage"](spark, built.root)) == [
        (JULY, 1, False),
        (AUGUST, 1, False),
    ]
    for report_name in ("bad_rate_curve", "vintage_curves"):
        assert to_sorted_tuples(
            QUERIES[report_name](spark, built.root), "loan_rows"
        ) == [(2,)]
    assert "mid-month snapshots of 2023-08-15" in caplog.text


def test_deliveries_and_streams_can_extend_stored_month_range(spark, built):
    book = open_book(spark, built.root)
    days = ["2023-09-01", "2023-10-01", "2033-11-01"]
    delivery_df = make_raw_df(
        spark, "loan_ledger", [make_ledger_row("L1", day, 1) for day in days]
    )
    assert book.dates_with(delivery_df) == [
        JULY,
        AUGUST,
        date(2023, 9, 1),
        date(2023, 10, 1),
    ]
    assert book.months == MonthRange(JULY, end=None)
    assert open_book(spark, built.root, end=AUGUST).dates_with(delivery_df) == [
        JULY,
        AUGUST,
    ]


def test_training_table_reads_only_parquet(spark, built):
    files = open_book(spark, built.root).labeled_features.inputFiles()
    assert files and all(file.endswith(".parquet") for file in files)


def test_loan_type_correction_propagates_to_bad_rate_report(spark, built, tmp_path):
    def get_loan_counts_by_type():
        report_df = QUERIES["bad_rate_by_loan_type"](spark, built.root)
        assert all(file.endswith(".parquet") for file in report_df.inputFiles())
        return to_sorted_tuples(report_df, "loan_type", "loans")

    assert get_loan_counts_by_type() == [("car loan", 2)]
    merge_income_correction(built, tmp_path / "feed.parquet", "3")
    assert get_loan_counts_by_type() == [("boat loan", 2), ("home loan", 2)]


def test_training_table_flags_changes_since_baseline(spark, built, tmp_path):
    def refresh_training(*options):
        cli.main(["refresh-training", f"--datamart={built.root}", *options], spark)
        return to_sorted_tuples(
            built.gold_training.read(), "annual_income", "change_kind"
        )

    assert refresh_training() == [(1, "same")] * 2
    merge_income_correction(built, tmp_path / "feed.parquet", "3")
    assert refresh_training() == refresh_training() == [(3, "changed")] * 2
    assert refresh_training("--rebuild") == [(3, "same")] * 2
