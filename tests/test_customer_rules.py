import math
from datetime import date

from loanmart.operators import customers
from loanmart.operators.labels import to_labeled_features
from loanmart.operators.loans import to_silver_loans
from loanmart.schemas import SILVER_CUSTOMERS
from loanmart.settings import month_starts
from tests.support import make_ledger_row, make_raw_df, to_sorted_tuples

# Pairs of (raw input values, expected output values) for a financial record.
FINANCIAL_CASES = [
    ({"amount_invested_monthly": "__900__"}, {"amount_invested_monthly": 900}),
    ({"amount_invested_monthly": "-5_"}, {"amount_invested_monthly": -5}),
    ({"amount_invested_monthly": "_"}, {"amount_invested_monthly": None}),
    ({"monthly_balance": "__-7__"}, {"monthly_balance": 0}),
    ({"num_credit_inquiries": "3.7"}, {"num_credit_inquiries": 3}),
    ({"num_bank_accounts": "-1"}, {"num_bank_accounts": 0}),
    ({"num_credit_card": "-1"}, {"num_credit_card": -1}),
    ({"num_of_delayed_payment": "-2_"}, {"num_of_delayed_payment": 0}),
    ({"changed_credit_limit": "_"}, {"changed_credit_limit": 0}),
    ({"changed_credit_limit": "5_"}, {"changed_credit_limit": 50}),
    ({"changed_credit_limit": "-1"}, {"changed_credit_limit": 0}),
    ({"changed_credit_limit": "-0.5"}, {"changed_credit_limit": -0.5}),
    ({"num_of_loan": "0_", "type_of_loan": "A, B"}, {"num_of_loan": 0}),
    ({"num_of_loan": "0.4", "type_of_loan": "A"}, {"num_of_loan": 0}),
    ({"num_of_loan": "-100", "type_of_loan": "A, A, and B"}, {"num_of_loan": 3}),
    ({"type_of_loan": "A,"}, {"num_of_loan": 2}),
    ({"num_of_loan": "2", "type_of_loan": ""}, {"num_of_loan": None}),
    ({"credit_history_age": "22 Years and 1 Months"}, {"credit_history_months": 265}),
    (
        {"credit_history_age": "5 Years"},
        {"years": 5, "months": 0, "credit_history_months": 0},
    ),
    (
        {"credit_history_age": "1 Year and 2 Months"},
        {"months": 2, "credit_history_months": 0},
    ),
    ({"credit_history_age": "200000000 Years 1 Months"}, {"credit_history_months": 0}),
    ({"payment_behaviour": "High_spent_Medium_value_payments"}, {"spending_scale": 2}),
    ({"payment_behaviour": "low_spent_Large_value_payments"}, {"spending_scale": 0}),
    (
        {"payment_behaviour": "low_spent_Large_value_payments"},
        {"value_payments_scale": 3},
    ),
    ({"credit_mix": "Good"}, {"credit_mix_scale": 3}),
    ({"credit_mix": "good"}, {"credit_mix_scale": 0}),
    ({"payment_of_min_amount": "No"}, {"is_payment_min_amount_no": 1}),
    ({"payment_of_min_amount": "Yes "}, {"is_payment_min_amount_yes": 0}),
    ({"outstanding_debt": "50_", "annual_income": "99"}, {"debt_to_income_ratio": 0.5}),
    ({"outstanding_debt": "0.1", "annual_income": "0"}, {"debt_to_income_ratio": 0.1}),
    ({"outstanding_debt": "50", "annual_income": "-1"}, {"debt_to_income_ratio": 0}),
    ({"outstanding_debt": "50"}, {"debt_to_income_ratio": 0}),
    ({"monthly_inhand_salary": "3000"}, {"income_to_emi_ratio": 3000}),
    (
        {"total_emi_per_month": "50", "monthly_balance": "199"},
        {"emi_to_balance_ratio": 0.25},
    ),
    (
        {},
        {
            "annual_income": None,
            "interest_rate": 0,
            "num_of_loan": None,
            "spending_scale": 0,
        },
    ),
]


def make_attribute_records(spark, *rows):
    raw_rows = [dict(zip(["customer_id", "snapshot_date", "age"], row)) for row in rows]
    return customers.to_attribute_records(
        make_raw_df(spark, "customer_attributes", raw_rows)
    )


def make_financial_records(spark, *rows):
    raw_rows = [
        dict(zip(["customer_id", "snapshot_date", "annual_income"], row))
        for row in rows
    ]
    return customers.to_financial_records(
        make_raw_df(spark, "customer_financials", raw_rows)
    )


def test_cleans_and_derives_financial_columns(either_mode):
    rows = [
        raw_values | {"customer_id": str(i)}
        for i, (raw_values, _) in enumerate(FINANCIAL_CASES)
    ]
    records_df = customers.to_financial_records(
        make_raw_df(either_mode, "customer_financials", rows)
    )
    for record in records_df.collect():
        raw_values, expected = FINANCIAL_CASES[int(record.customer_id)]
        assert {name: record[name] for name in expected} == expected, raw_values
    assert set(records_df.dtypes) <= set(SILVER_CUSTOMERS.items())


def test_ratio_is_never_negative_zero(spark):
    raw_df = make_raw_df(spark, "customer_financials", [{"monthly_balance": "-5"}])
    assert (
        math.copysign(
            1, customers.to_financial_records(raw_df).first().emi_to_balance_ratio
        )
        == 1
    )


def test_strips_underscores_and_hyphens_from_age(either_mode):
    expected_ages = {
        "23_": 23,
        "-500": 500,
        "30-35": 3035,
        "41.0": 41,
        "_": None,
        "adult": None,
    }
    records_df = make_attribute_records(
        either_mode, *((age, None, age) for age in expected_ages)
    )
    assert dict(to_sorted_tuples(records_df, "customer_id", "age")) == expected_ages


def test_join_matches_keys_exactly_and_fans_out_on_duplicates(spark):
    day, other_day = "2024-01-01", "2024-02-01"
    attributes_df = make_attribute_records(spark, ("C1", day), ("C2", day), (None, day))
    financials_df = make_financial_records(
        spark,
        ("C1", day, "1"),
        ("C1", day, "2"),
        ("C2", other_day, "3"),
        ("c2", day),
        (None, day, "5"),
    )
    joined_df = customers.join_customer_records(attributes_df, financials_df)
    assert to_sorted_tuples(
        joined_df, "customer_id", "annual_income", "spending_scale"
    ) == [
        (None, None, None),
        ("C1", 1, 0),
        ("C1", 2, 0),
        ("C2", None, None),
    ]


def test_point_in_time_join_excludes_records_after_loan_start(spark):
    days = ["2022-06-15", "2023-01-01", "2023-01-02"]
    versions_df = customers.feature_versions(
        make_attribute_records(
            spark, *(("C1", day, str(age)) for age, day in enumerate(days, 30))
        ),
        make_financial_records(spark, ("C1", days[0], "100")),
    )
    start_dates = {
        "early": "2022-01-01",
        "between": "2022-12-31",
        "same day": "2023-01-01",
        "no": None,
    }
    rows = [
        make_ledger_row(loan_id, "2023-07-01", 6, loan_start_date=day)
        for loan_id, day in start_dates.items()
    ]
    loans_df = to_silver_loans(make_raw_df(spark, "loan_ledger", rows), month_starts())
    labeled_df = to_labeled_features(loans_df, versions_df)
    assert to_sorted_tuples(
        labeled_df, "loan_id", "feature_date", "age", "annual_income"
    ) == [
        ("between", date(2022, 6, 15), 30, 100),
        ("early", None, None, None),
        ("no", None, None, None),
        ("same day", date(2023, 1, 1), 31, None),
    ]
