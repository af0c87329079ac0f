"""Regression tests for the physical plan properties that the queries rely on to scale."""

import contextlib
import io
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from loanmart.analytics import borrowers, portfolio
from loanmart.book import LoanBook
from loanmart.operators.labels import to_labels
from loanmart.operators.loans import to_loan_months
from loanmart.plans import stages
from tests.support import get_sample_dir

# The JVM interprets methods larger than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


def explain_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def count_shuffles(df) -> int:
    return len(re.findall(r"[+:]- Exchange ", explain_plan(df)))


@pytest.fixture(scope="module")
def book(spark):
    """Return a LoanBook with AQE and auto-broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return LoanBook(session, get_sample_dir("sf0.001"))


def test_row_level_transforms_use_no_shuffles_or_python_udfs(book):
    for df in (book.labels, book.attributes, book.financials):
        assert not re.search("Exchange|Python|Arrow", explain_plan(df))


def test_row_level_transform_codegen_stays_under_jit_limit(book):
    for df in (book.loans, book.financials, book.customers, book.feature_versions):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_raw_scan_prunes_unused_columns(book):
    read_schema = re.search(
        "ReadSchema: struct<(.*)>",
        explain_plan(book.financials.select("spending_scale")),
    )
    assert read_schema[1] == "payment_behaviour:string"


def test_filters_are_pushed_down_to_file_scan(book):
    stages.load_silver_loans(book.mart, book.raw_ledger, book.dates[:8])
    silver_df = book.mart.silver_loans.read()
    assert "EqualTo(mob,6)" in explain_plan(to_labels(silver_df))
    assert "LessThan(loan_start_date,2024-01-01)" in explain_plan(
        portfolio.bad_rate_by_mob(silver_df)
    )
    single_month_df = silver_df.filter(col("snapshot_date") == lit(date(2023, 2, 1)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*2023-02-01", explain_plan(single_month_df)
    )


def test_deduplication_applies_partial_limit_before_shuffle(book):
    _, pre_shuffle_plan = explain_plan(to_loan_months(book.loans)).split("Exchange")
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_monthly_top_n_applies_partial_limit_before_shuffle(book):
    assert "row_number(), 20, Partial" in explain_plan(
        borrowers.top_customers_by_arrears(book.loan_months)
    )


def test_point_in_time_join_scans_each_table_once_and_uses_equi_join(book):
    plan = explain_plan(book.labeled_features)
    assert plan.count("FileScan") == 3
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan)
