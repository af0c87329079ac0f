from datetime import date

import pytest

from loanmart.analytics import transitions
from loanmart.operators.labels import to_labels
from loanmart.operators.loans import (
    get_loan_months_at_mob,
    loan_months_with_conflicts,
    to_loan_months,
    to_silver_loans,
)
from loanmart.quality.labels import compute_label_totals
from loanmart.quality.ledger import quarantine_ledger
from loanmart.schemas import LEDGER, SILVER_LOANS
from loanmart.settings import month_starts
from tests.support import make_ledger_row, make_raw_df, to_sorted_tuples

# (snapshot_date, due_amt, overdue_amt) -> (installments_missed, first_missed_date, dpd, label)
DELINQUENCY_CASES = {
    "up to date": (("2023-07-01", "1000", "0"), (0, None, 0, 0)),
    "nothing due": (("2023-07-01", "0", "0"), (0, None, 0, 0)),
    "exactly at the threshold": (
        ("2023-07-01", "1000", "1000"),
        (1, date(2023, 6, 1), 30, 1),
    ),
    "part of an installment": (
        ("2023-07-01", "1000", "1"),
        (1, date(2023, 6, 1), 30, 1),
    ),
    "several months": (("2023-07-01", "1000", "2500"), (3, date(2023, 4, 1), 91, 1)),
    "february": (("2023-03-01", "1000", "1000"), (1, date(2023, 2, 1), 28, 0)),
    "leap february": (("2024-03-01", "1000", "1000"), (1, date(2024, 2, 1), 29, 0)),
    "month end": (("2023-03-31", "1000", "1000"), (1, date(2023, 2, 28), 31, 1)),
    "arrears with nothing due": (("2023-07-01", "0", "500"), (0, None, None, 0)),
    "unreadable due": (("2023-07-01", "n/a", "500"), (0, None, None, 0)),
    "missing arrears": (("2023-07-01", "1000", None), (0, None, 0, 0)),
    "paid ahead": (("2023-07-01", "1000", "-1500"), (-1, None, 0, 0)),
    "both negative": (("2023-07-01", "-10", "-10"), (1, date(2023, 6, 1), 0, 0)),
    "32-bit amounts": (("2023-07-01", "0.1", "0.3"), (4, date(2023, 3, 1), 122, 1)),
    "back to year 1": (("2023-07-01", "1", "24270"), (24270, date(1, 1, 1), 738701, 1)),
    "before year 1": (("2023-07-01", "1", "24271"), (24271, None, None, 0)),
    "count beyond an int": (("2023-07-01", "1e-30", "1e30"), (0, None, None, 0)),
}


def make_silver_loans(spark, rows, dates=None):
    return to_silver_loans(
        make_raw_df(spark, "loan_ledger", rows), dates or month_starts()
    )


def make_loan_with_arrears(loan_id, arrears, **overrides):
    """Build one ledger row per month from January 2023, skipping months whose arrears are None."""
    monthly_arrears = zip(month_starts(), arrears)
    return [
        make_ledger_row(loan_id, str(day), mob, amount, **overrides)
        for mob, (day, amount) in enumerate(monthly_arrears)
        if amount is not None
    ]


def test_derives_delinquency_columns_and_label_per_row(either_mode):
    rows = [
        make_ledger_row(name, day, 6, due_amt=due, overdue_amt=overdue)
        for name, ((day, due, overdue), _) in DELINQUENCY_CASES.items()
    ]
    loans_df = make_silver_loans(
        either_mode, rows, [date.fromisoformat(row["snapshot_date"]) for row in rows]
    )
    labels = dict(to_sorted_tuples(to_labels(loans_df), "loan_id", "label"))
    delinquency_rows = to_sorted_tuples(
        loans_df, "loan_id", "installments_missed", "first_missed_date", "dpd"
    )
    actual = {name: (*values, labels[name]) for name, *values in delinquency_rows}
    assert actual == {
        name: expected for name, (_, expected) in DELINQUENCY_CASES.items()
    }
    assert loans_df.dtypes == list(SILVER_LOANS.items())


def test_deduplication_keeps_row_with_highest_arrears(spark):
    rows = [make_ledger_row("copies", "2023-07-01", 6)] * 3 + [
        make_ledger_row("conflict", "2023-07-01", 6, 100, customer_id="C9"),
        make_ledger_row("conflict", "2023-07-01", 6, 200, customer_id=None),
        make_ledger_row("conflict", "2023-07-01", 6, 200, customer_id="C2"),
        make_ledger_row(None, "2023-07-01", 6),
    ]
    loans_df = make_silver_loans(spark, rows)
    deduped_df = loan_months_with_conflicts(loans_df)
    assert to_sorted_tuples(
        deduped_df, "loan_id", "customer_id", "source_rows", "has_conflict"
    ) == [
        ("conflict", "C2", 3, True),
        ("copies", "C1", 3, False),
    ]
    assert to_sorted_tuples(deduped_df, *SILVER_LOANS) == to_sorted_tuples(
        to_loan_months(loans_df)
    )


def test_mob_filter_applies_after_deduplication(spark):
    candidates = [
        ("loses", 6, 0),
        ("loses", 5, 100),
        ("wins", 6, 100),
        ("wins", 5, 0),
        ("never", 5, 0),
    ]
    loans_df = make_silver_loans(
        spark,
        [
            make_ledger_row(loan_id, "2023-07-01", *rest)
            for loan_id, *rest in candidates
        ],
    )
    assert to_sorted_tuples(get_loan_months_at_mob(loans_df, 6), "loan_id") == [
        ("wins",)
    ]


def test_default_probability_for_symmetric_random_walk_cycles_and_dead_ends(
    either_mode,
):
    symmetric_arrears = [100 * depth for depth in (1, 2, 3, 4, 5, 6, 5, 4, 3, 2, 1, 0)]
    rows = [
        *make_loan_with_arrears("fair", symmetric_arrears, tenure="12"),
        *make_loan_with_arrears("cycle", [100, 200, 100, 100], tenure="6"),
        *make_loan_with_arrears("into the cycle", [500, 200], tenure="6"),
        *make_loan_with_arrears("dead end", [500, 400], tenure="6"),
        *make_loan_with_arrears("default", [500, 900], tenure="6"),
    ]
    probabilities_df = transitions.default_probability_by_depth(
        to_loan_months(make_silver_loans(either_mode, rows))
    )
    assert to_sorted_tuples(probabilities_df, "tenure", "depth", "default_chance") == [
        (6, 1, 0),
        (6, 2, 0),
        (6, 5, pytest.approx(1 / 3)),
        *((12, depth, pytest.approx(depth / 6)) for depth in range(1, 6)),
    ]


def test_label_totals_count_null_customer_as_one_distinct_value(spark):
    rows = [
        make_ledger_row("L1", "2023-07-01", 6, customer_id=c)
        for c in ("C1", "C1", None)
    ]
    assert to_sorted_tuples(
        compute_label_totals(to_labels(make_silver_loans(spark, rows)))
    ) == [(3, 2)]


def test_union_of_passed_and_quarantined_rows_equals_input(spark, tmp_path):
    valid_row = make_ledger_row("L1", "2023-07-15", 6)
    invalid_row = make_ledger_row("", "2023-07-01", 5, 10, due_amt="0", balance="n/a")
    ledger_df = make_raw_df(spark, "loan_ledger", [valid_row, valid_row, invalid_row])
    quarantined_df = quarantine_ledger(ledger_df, str(tmp_path))
    assert to_sorted_tuples(quarantined_df, "loan_id", "reasons") == [
        ("", "missing_id,bad_number,mob_mismatch,overdue_without_due")
    ]
    assert spark.read.parquet(f"{tmp_path}/verdict=passed").count() == 2
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path)), *LEDGER
    ) == to_sorted_tuples(ledger_df)
