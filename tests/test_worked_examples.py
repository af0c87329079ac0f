"""Test each report on a small dataset against hand-calculated results."""

import math
from datetime import UTC, date, datetime

import pytest

from loanmart.catalog import QUERIES
from tests.support import make_ledger_row, to_sorted_tuples, write_data_dir

APRIL, MAY, JUNE, JULY, AUGUST = (date(2023, month, 1) for month in range(4, 9))


def make_loan_rows(
    loan_id: str, customer: str | None, start_date: date | None, *snapshots: tuple
) -> list[dict]:
    """Build rows for a loan of 1,000 with 100 due monthly; each snapshot is (day, mob, paid, overdue, balance)."""
    loan_fields = {
        "customer_id": customer,
        "loan_start_date": start_date and str(start_date),
    }
    return [
        make_ledger_row(
            loan_id,
            str(day),
            mob,
            overdue,
            paid_amt=str(paid),
            balance=str(balance),
            **loan_fields,
        )
        for day, mob, paid, overdue, balance in snapshots
    ]


# Loan A is 31 days past due in June and 61 in July, then cures. Loan B prepays and has no June row.
# Loan C has the same borrower as A, originates in July and is 31 days past due in August.
LEDGER_ROWS = [
    *make_loan_rows("A", "C1", APRIL, (MAY, 1, 100, 0, 900), (JUNE, 2, 0, 100, 900)),
    *make_loan_rows("A", "C1", APRIL, (JULY, 3, 0, 200, 900), (AUGUST, 4, 300, 0, 600)),
    *make_loan_rows("B", "C2", APRIL, (MAY, 1, 100, 0, 900), (JULY, 3, 150, -50, 650)),
    *make_loan_rows("C", "C1", JULY, (AUGUST, 1, 0, 100, 1000)),
]


def record(customer: str | None, day: str | None = "2023-01-01", **cells) -> dict:
    string_fields = {
        name: None if value is None else str(value) for name, value in cells.items()
    }
    return {"customer_id": customer, "snapshot_date": day} | string_fields


def make_labeled_loans(*labels: int) -> list[dict]:
    """Build one loan per label, assigned to customers C0, C1 and so on."""
    return [
        make_ledger_row(f"L{n}", str(JULY), 6, 200 * label, customer_id=f"C{n}")
        for n, label in enumerate(labels)
    ]


def make_age_records(*ages: int | None, day: str = "2023-01-01") -> list[dict]:
    return [record(f"C{n}", day, age=age) for n, age in enumerate(ages)]


def make_message(message_id: int, row: dict, day: int = 1, hour: int = 0) -> dict:
    return row | {
        "message_id": message_id,
        "sent_at": datetime(2023, 8, day, hour, tzinfo=UTC),
    }


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in rows
    ]


@pytest.fixture
def report(spark, tmp_path_factory):
    def run_report(name: str, options: dict | None = None, **tables):
        tables = tables or {"loan_ledger": LEDGER_ROWS}
        data_dir = write_data_dir(tmp_path_factory.mktemp(name), **tables)
        return QUERIES[name](spark, data_dir, **options or {})

    return run_report


def test_bad_rate_curve_is_sorted_by_months_on_book(report):
    rows = [
        make_ledger_row("L", str(JULY), mob, 100 * (mob % 2))
        for mob in range(30, -1, -1)
    ]
    curve = report("bad_rate_curve", loan_ledger=rows).collect()
    assert curve == [(mob, 1, mob % 2, mob % 2) for mob in range(31)]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(1, 3, 1, 1 / 3), (2, 1, 1, 1), (3, 2, 1, 0.5), (4, 1, 0, 0)]),
        ({"dpd": 61}, [(1, 3, 0, 0), (2, 1, 0, 0), (3, 2, 1, 0.5), (4, 1, 0, 0)]),
        (
            {"started_before": JULY},
            [(1, 2, 0, 0), (2, 1, 1, 1), (3, 2, 1, 0.5), (4, 1, 0, 0)],
        ),
    ],
)
def test_bad_rate_curve_applies_dpd_threshold_and_start_date_cutoff(
    report, options, expected
):
    assert report("bad_rate_curve", options).collect() == expected


def test_final_installment(report):
    rows = [
        make_ledger_row("bad", "2023-11-01", 10, 100),
        make_ledger_row("good", "2023-11-01", 10, tenure="24"),
        make_ledger_row("ninth", "2023-10-01", 9, 100),
        make_ledger_row("recent", "2024-11-01", 10, 100, loan_start_date="2024-01-01"),
    ]
    result_df = report("final_installment", loan_ledger=rows)
    assert to_sorted_tuples(result_df, "loan_id", "dpd", "dpd_flag") == [
        ("bad", 31, 1),
        ("good", 0, 0),
    ]


def test_vintage_curves(report):
    assert to_sorted_tuples(report("vintage_curves")) == [
        (APRIL, 1, 2, 0, 0, 0),
        (APRIL, 2, 1, 1, 1, 0.9),
        (APRIL, 3, 2, 1, 0.5, 0.45),
        (APRIL, 4, 1, 0, 0, 0),
        (JULY, 1, 1, 1, 1, 1),
    ]


def test_portfolio_aging(report):
    assert to_sorted_tuples(
        report("portfolio_aging").filter(f"snapshot_date >= '{JULY}'")
    ) == approx_rows(
        (JULY, "60-89", 1, 900, 200, 100, 0, 0, 900 / 1550),
        (JULY, "all", 2, 1550, 150, 200, 150, 0.75, 1),
        (JULY, "current", 1, 650, -50, 100, 150, 1.5, 650 / 1550),
        (AUGUST, "30-59", 1, 1000, 100, 100, 0, 0, 0.625),
        (AUGUST, "all", 2, 1600, 100, 200, 300, 1.5, 1),
        (AUGUST, "current", 1, 600, 0, 100, 300, 3, 0.375),
    )


def test_default_survival_curve(report):
    assert to_sorted_tuples(report("default_survival_curve")) == approx_rows(
        (2023, 1, 3, 1, 0, 2 / 3), (2023, 2, 2, 1, 0, 1 / 3), (2023, 3, 1, 0, 1, 1 / 3)
    )


PERFORMING_LOAN = make_loan_rows(
    "D", "C3", APRIL, (MAY, 1, 100, 0, 800), (JUNE, 2, 100, 0, 700)
)


def test_roll_rates(report):
    assert to_sorted_tuples(
        report("roll_rates", loan_ledger=LEDGER_ROWS + PERFORMING_LOAN)
    ) == [
        (JUNE, "current", "30-59", 1, 900, 0.5),
        (JUNE, "current", "current", 1, 800, 0.5),
        (JULY, "30-59", "60-89", 1, 900, 1),
        (AUGUST, "60-89", "current", 1, 900, 1),
    ]


def test_delinquency_forecast(report):
    forecast = to_sorted_tuples(
        report("delinquency_forecast", loan_ledger=LEDGER_ROWS + PERFORMING_LOAN)
    )
    assert len(forecast) == 42
    assert [row for row in forecast if row[0] <= 2 and row[2]] == [
        *[(0, "30-59", 1), (0, "current", 1)],
        *[(1, "30-59", 0.5), (1, "60-89", 1), (1, "current", 0.5)],
        *[(2, "30-59", 0.25), (2, "60-89", 0.5), (2, "current", 1.25)],
    ]


def test_customer_exposure(report):
    assert to_sorted_tuples(report("customer_exposure")) == [
        ("C1", MAY, 1, 0, 900, 0, 0, None),
        ("C1", JUNE, 1, 1, 900, 100, 31, 0),
        ("C1", JULY, 1, 1, 900, 200, 61, 0),
        ("C1", AUGUST, 2, 1, 1600, 100, 31, 700),
        ("C2", MAY, 1, 0, 900, 0, 0, None),
        ("C2", JULY, 1, 0, 650, 0, 0, None),
    ]


def test_top_overdue_customers(report):
    customer_ids = [*(f"C{n:02}" for n in range(22)), "C21", "C21", "C21", None]
    rows = [
        make_ledger_row(f"L{n}", str(MAY), 1, 10, customer_id=c)
        for n, c in enumerate(customer_ids)
    ]
    top_row, *tied_rows = to_sorted_tuples(
        report("top_overdue_customers", loan_ledger=rows)
    )
    assert top_row == (MAY, 1, "C21", 4, 40, 0.16)
    assert tied_rows == [(MAY, n + 2, f"C{n:02}", 1, 10, 0.04) for n in range(19)]


def test_borrower_history_at_origination(report):
    assert to_sorted_tuples(report("borrower_history_at_origination")) == [
        ("A", "C1", APRIL, 0, 0, None, None),
        ("B", "C2", APRIL, 0, 0, None, None),
        ("C", "C1", JULY, 1, 1, JUNE, 31),
    ]


def test_arrears_rollforward_breaks(report):
    inconsistent_rows = make_loan_rows(
        "E", "C3", APRIL, (MAY, 1, 100, 0, 900), (JUNE, 2, 40, 60.5, 859)
    )
    breaks_df = report(
        "arrears_rollforward_breaks", loan_ledger=LEDGER_ROWS + inconsistent_rows
    )
    assert to_sorted_tuples(breaks_df) == [("E", JUNE, 60.5, 60, 859, 860)]


def test_source_reconciliation(report):
    days = ["2023-05-01", "2023-05-01", "2023-05-15", "2022-12-15", "pending"]
    rows = [make_ledger_row("L", day, 1) for day in days]
    assert to_sorted_tuples(report("source_reconciliation", loan_ledger=rows)) == [
        ("loaded", MAY, 2, 1000, 2, 1000),
        ("no_date", None, 1, 500, 0, 0),
        ("not_month_first", MAY, 1, 500, 0, 0),
        ("out_of_range", date(2022, 12, 1), 1, 500, 0, 0),
    ]


@pytest.mark.parametrize("stray", [[], [make_ledger_row("labeled", "2025-12-01", 35)]])
def test_unlabeled_loan_reason_is_independent_of_other_loans(report, stray):
    rows = [
        make_ledger_row("labeled", str(JULY), 6),
        make_ledger_row("short", str(APRIL), 3, tenure="3"),
        *make_loan_rows(
            "repaid", "C1", APRIL, (MAY, 1, 100, 0, 900), (JUNE, 2, 900, 0, 0)
        ),
        make_ledger_row(
            "settled", str(APRIL), 3, due_amt="800", paid_amt="800", balance="0"
        ),
        *make_loan_rows(
            "vanished", "C1", APRIL, (MAY, 1, 100, 0, 900), (JUNE, 2, 100, 0, "n/a")
        ),
        *make_loan_rows(
            "gap", "C1", date(2022, 7, 1), (date(2023, 2, 1), 7, 100, 0, 300)
        ),
        *make_loan_rows(
            "old", "C1", date(2022, 6, 1), (date(2023, 1, 1), 7, 100, 0, 300)
        ),
        *make_loan_rows(
            "young", "C1", date(2025, 7, 1), (date(2025, 9, 1), 2, 100, 0, 800)
        ),
        *make_loan_rows("undated", "C1", None, (MAY, 1, 100, 0, 900)),
    ]
    assert to_sorted_tuples(
        report("unlabeled_loans", loan_ledger=rows + stray), "loan_id", "reason"
    ) == [
        ("gap", "month_missing"),
        ("old", "seen_too_late"),
        ("repaid", "ended_early"),
        ("settled", "ended_early"),
        ("short", "ended_early"),
        ("undated", "start_unknown"),
        ("vanished", "month_missing"),
        ("young", "too_young"),
    ]


def test_loan_is_too_young_until_label_month_has_begun(report):
    unlabeled_df = report("unlabeled_loans", {"as_of": date(2024, 1, 1)})
    assert to_sorted_tuples(unlabeled_df, "loan_id", "label_month", "reason") == [
        ("A", date(2023, 10, 1), "month_missing"),
        ("B", date(2023, 10, 1), "month_missing"),
        ("C", date(2024, 1, 1), "too_young"),
    ]


def test_label_definition_accuracy(report):
    arrears_by_loan = {
        "both": (100, 100),
        "cured": (100, 0),
        "late": (0, 100),
        "later": (0, 100),
    }
    rows = [make_ledger_row("unfinished", str(JULY), 6, 100)]
    for loan_id, (early, final) in arrears_by_loan.items():
        rows += [
            make_ledger_row(loan_id, str(JULY), 6, early),
            make_ledger_row(loan_id, "2023-11-01", 10, final),
        ]
    assert to_sorted_tuples(report("label_definition_accuracy", loan_ledger=rows))[
        :2
    ] == approx_rows(
        ("30dpd_6mob", 4, 2, 3, 1, 0.5, 1 / 3), ("60dpd_6mob", 4, 0, 3, 0, None, 0)
    )


def test_linked_customers(report):
    # Synthetic national ID numbers.
    ssn_a, ssn_b = "111-11-111111", "222-22-222222"
    customer_ssns = [
        ("C0", ssn_a),
        ("C1", ssn_a),
        ("C1", ssn_b),
        ("C2", ssn_b),
        ("C3", f" {ssn_a}"),
        (None, ssn_a),
    ]
    attributes = [record(customer, ssn=ssn) for customer, ssn in customer_ssns]
    tables = {
        "loan_ledger": make_labeled_loans(1, 0, 1, 0),
        "customer_attributes": attributes,
    }
    assert to_sorted_tuples(report("linked_customers", **tables)) == [
        ("C0", "C0", 3, 2),
        ("C1", "C0", 3, 2),
        ("C2", "C0", 3, 2),
        ("C3", "C3", 1, 0),
    ]


def test_bad_rate_by_segment(report):
    segments_df = report(
        "bad_rate_by_segment",
        loan_ledger=make_labeled_loans(1, 0),
        customer_attributes=make_age_records(29, 30),
        customer_financials=[
            record(customer, credit_mix="Good") for customer in ("C0", "C1")
        ],
    )
    expected_by_age = [("18-29", 1, 1, 1), ("30-44", 1, 0, 0), ("all", 2, 1, 0.5)]
    assert to_sorted_tuples(segments_df) == [
        (age_band, credit_mix, spending, *metrics)
        for age_band, *metrics in expected_by_age
        for credit_mix in ("all", "good")
        for spending in ("all", "unknown")
    ]


def test_bad_rate_by_loan_type(report):
    loan_type_lists = ["Car Loan, car loan, and Boat Loan", "CAR LOAN,"]
    rates_df = report(
        "bad_rate_by_loan_type",
        loan_ledger=make_labeled_loans(1, 0, 0),
        customer_attributes=make_age_records(30, 30),
        customer_financials=[
            record(f"C{n}", type_of_loan=text) for n, text in enumerate(loan_type_lists)
        ],
    )
    assert to_sorted_tuples(rates_df) == [
        (None, 1, 0, 0),
        ("boat loan", 1, 1, 1),
        ("car loan", 2, 1, 0.5),
    ]


def test_feature_weight_of_evidence(report):
    tables = {
        "loan_ledger": make_labeled_loans(1, 1, 0, 0),
        "customer_attributes": make_age_records(20, 20, 50, None),
    }
    information_value = 2 * 0.5 * math.log(3) + math.log(5)
    bins_df = report("feature_weight_of_evidence", **tables).filter("feature = 'age'")
    assert to_sorted_tuples(bins_df) == approx_rows(
        ("age", -1, None, None, 1, 0, math.log(3), information_value),
        ("age", 0, 20, 20, 0, 2, math.log(1 / 5), information_value),
        ("age", 1, 50, 50, 1, 0, math.log(3), information_value),
    )


def test_feature_profile(report):
    profile_df = report(
        "feature_profile", customer_attributes=make_age_records(0, 20, 40, 40, None)
    )
    assert to_sorted_tuples(
        profile_df.filter("feature IN ('age', 'annual_income')")
    ) == approx_rows(
        ("age", 1, 4, 1, 3, 0, 40, 25, math.sqrt(1100 / 3), 20),
        ("annual_income", 5, 0, 0, 0, None, None, None, None, None),
    )


def test_feature_outliers(report):
    age_records = make_age_records(23, 24, 30, 31, 31, 31, 32, 38, 39)
    outliers_df = report("feature_outliers", customer_attributes=age_records).drop(
        "snapshot_date"
    )
    assert to_sorted_tuples(outliers_df) == [
        ("C0", "age", 23, 24, 38),
        ("C8", "age", 39, 24, 38),
    ]


def test_feature_drift(report):
    age_records = (
        make_age_records(20, 40)
        + make_age_records(20, 20, 20, 40, day="2024-02-15")
        + make_age_records(99, day="2022-12-01")
    )
    drift_df = report("feature_drift", customer_attributes=age_records).filter(
        "feature = 'age'"
    )
    psi = 0.25 * math.log(0.75 / 0.5) - 0.25 * math.log(0.25 / 0.5)
    assert to_sorted_tuples(drift_df) == approx_rows(("age", date(2024, 1, 1), 4, psi))


def test_customer_join_audit(report):
    audit_df = report(
        "customer_join_audit",
        customer_attributes=map(record, ["fine", "alone", "twice", "twice", None]),
        customer_financials=map(
            record, ["fine", "orphan", "twice", "twice", "twice", None, None]
        ),
    )
    assert to_sorted_tuples(audit_df.drop("snapshot_date")) == [
        (None, 1, 2, 1, "null_key"),
        ("alone", 1, 0, 1, "no_financials"),
        ("orphan", 0, 1, 0, "no_attributes"),
        ("twice", 2, 3, 6, "repeated"),
    ]


def test_financials_cleaning_audit(report):
    records = [
        record("C0", num_of_loan="3_", type_of_loan="Car Loan", num_bank_accounts="-1"),
        record("C1", num_of_loan="1", type_of_loan="Car Loan", num_bank_accounts="2_"),
        record("C2", num_of_loan="many", num_bank_accounts=""),
    ]
    audit_df = report("financials_cleaning_audit", customer_financials=records)
    assert to_sorted_tuples(
        audit_df.filter("column_name IN ('num_of_loan', 'num_bank_accounts')")
    ) == [
        ("num_bank_accounts", 1, 1, 1, 2, 1, 0),
        ("num_of_loan", 0, 1, 1, 0, 0, 1),
    ]


def test_label_feature_coverage(report):
    records = [record("C0", day) for day in ("2023-01-01", "2023-07-02", None)]
    records.append(record("C1", str(JULY)))
    tables = {
        "loan_ledger": make_labeled_loans(0, 0, 0),
        "customer_attributes": records,
    }
    assert to_sorted_tuples(report("label_feature_coverage", **tables)) == [
        (JULY, 3, 1, 1, 1, 4)
    ]


def test_stream_feed_monitor(report):
    feed = [
        *[make_message(1, make_ledger_row("A", str(JULY), 1), hour=23)] * 2,
        make_message(2, make_ledger_row("A", str(AUGUST), 2)),
        make_message(3, make_ledger_row("A", "pending", 3), day=2),
    ]
    assert to_sorted_tuples(report("stream_feed_monitor", ledger_feed=feed)) == [
        (AUGUST, 3, 2, 0, 1, 31),
        (date(2023, 8, 2), 1, 1, 1, 0, None),
    ]


def test_stream_default_alerts(report):
    feed = [
        *[make_message(1, make_ledger_row("A", str(MAY), 1, 100))] * 2,
        make_message(2, make_ledger_row("A", str(JUNE), 2, 100)),
        make_message(3, make_ledger_row("B", str(JUNE), 2, 200, customer_id="C2")),
        make_message(4, make_ledger_row("B", str(JULY), 3, 0, customer_id="C2")),
    ]
    mix_by_date = {"2023-01-01": "Good", "2023-05-02": "Bad"}
    amounts = {"annual_income": 99, "outstanding_debt": 50}
    alerts_df = report(
        "stream_default_alerts",
        loan_ledger=LEDGER_ROWS,
        ledger_feed=feed,
        customer_attributes=[record("C1", day) for day in mix_by_date],
        customer_financials=[
            record("C1", day, credit_mix=mix_by_date[day], **amounts)
            for day in mix_by_date
        ],
    )
    assert to_sorted_tuples(alerts_df) == [
        (1, "A", "C1", MAY, 30, 100, 3, 0.5),
        (3, "B", "C2", JUNE, 61, 200, None, None),
    ]


def test_stream_loan_status(report):
    assert to_sorted_tuples(report("stream_loan_status")) == [
        ("A", "C1", AUGUST, 4, 0, 600, 4, 2, JUNE),
        ("B", "C2", JULY, 3, 0, 650, 2, 0, None),
        ("C", "C1", AUGUST, 1, 31, 1000, 1, 1, AUGUST),
    ]
