"""Clean the two customer extracts, derive features from them and join them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from loanmart.functions import encoding
from loanmart.functions.cleaning import (
    NumberRule,
    clean_age,
    repair_loan_count,
    zero_fill,
)
from loanmart.operators.casting import enforce_schema, parsed_column
from loanmart.operators.dedupe import greatest_per_key
from loanmart.operators.skew import JoinStats, skew_join
from loanmart.runtime import built_once
from loanmart.schemas import (
    ATTRIBUTES,
    CUSTOMER_KEY,
    FEATURES,
    FINANCIAL_NUMERIC_COLUMNS,
    FINANCIALS,
)

# Cleaning rule for each numeric financial column.
FINANCIAL_RULES = {
    "annual_income": NumberRule(underscores_become=""),
    "monthly_inhand_salary": NumberRule(zero_filled=True),
    "num_bank_accounts": NumberRule(zero_filled=True, clamped=True),
    "num_credit_card": NumberRule(zero_filled=True),
    "interest_rate": NumberRule(zero_filled=True),
    "num_of_loan": NumberRule(underscores_become=""),
    "delay_from_due_date": NumberRule(zero_filled=True, clamped=True),
    "num_of_delayed_payment": NumberRule(underscores_become="", clamped=True),
    "changed_credit_limit": NumberRule(underscores_become="0", clamped=True),
    "num_credit_inquiries": NumberRule(zero_filled=True),
    "outstanding_debt": NumberRule(underscores_become=""),
    "credit_utilization_ratio": NumberRule(zero_filled=True),
    "total_emi_per_month": NumberRule(zero_filled=True),
    "amount_invested_monthly": NumberRule(underscores_become=""),
    "monthly_balance": NumberRule(zero_filled=True),
}

# Levels of the ordinal categories, in ascending order.
SPENDING_LEVELS = ("Low", "High")
PAYMENT_VALUE_LEVELS = ("Small", "Medium", "Large")
CREDIT_MIX_LEVELS = ("Bad", "Standard", "Good")

# The affordability ratios, as (numerator, denominator).
RATIO_INPUTS = {
    "debt_to_income_ratio": ("outstanding_debt", "annual_income"),
    "income_to_emi_ratio": ("monthly_inhand_salary", "total_emi_per_month"),
    "emi_to_balance_ratio": ("total_emi_per_month", "monthly_balance"),
}

FINANCIAL_FEATURES = [name for name in FEATURES if name not in ATTRIBUTES]


def to_attribute_records(attributes: DataFrame) -> DataFrame:
    """Clean the age column and cast raw attribute rows to their schema."""
    return enforce_schema(
        attributes.withColumn("age", clean_age(col("age"))), ATTRIBUTES
    )


def to_financial_records(financials: DataFrame) -> DataFrame:
    """Clean and cast raw financial rows, and add their encoded features and ratios.

    This is a narrow transformation, and Spark prunes the columns that the caller does not select.
    """
    return financials.withColumns(_parsed_columns()).withColumns(_derived_columns())


def join_customer_records(
    attributes: DataFrame, financials: DataFrame, join_stats: JoinStats | None = None
) -> DataFrame:
    """Left join attribute records to financial records on customer and date.

    Every attribute record is kept. Duplicate keys fan out and null keys never match.
    """
    return skew_join(attributes, financials, CUSTOMER_KEY, "left", sizes=join_stats)


def filter_valid_customer_keys(df: DataFrame) -> DataFrame:
    """Keep records with a non-null customer ID and snapshot date."""
    return df.filter(col("customer_id").isNotNull() & col("snapshot_date").isNotNull())


def feature_versions(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Return one feature row per customer and date (``valid_from``), keeping the greatest row.

    The greatest joined row combines the maximum age with the greatest financial record, so each
    side is deduplicated before the join to avoid fan-out.
    """
    ages = (
        filter_valid_customer_keys(attributes)
        .groupBy(*CUSTOMER_KEY)
        .agg(F.max("age").alias("age"))
    )
    financial_features = financials.select(*CUSTOMER_KEY, *FINANCIAL_FEATURES)
    deduped_financials = greatest_per_key(
        financial_features, CUSTOMER_KEY, FINANCIAL_FEATURES
    )
    versions = ages.join(deduped_financials, CUSTOMER_KEY, "left")
    return versions.withColumnRenamed("snapshot_date", "valid_from")


def build_feature_versions(joined_features: DataFrame) -> DataFrame:
    """Build the same result as ``feature_versions`` from already joined records."""
    deduped = greatest_per_key(
        filter_valid_customer_keys(joined_features), CUSTOMER_KEY, list(FEATURES)
    )
    return deduped.withColumnRenamed("snapshot_date", "valid_from")


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Add the SCD Type 2 columns ``valid_to`` (exclusive) and ``is_current`` to each version."""
    valid_to = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    return versions.withColumn("valid_to", valid_to).select(
        "customer_id",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *FEATURES,
    )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each customer."""
    return greatest_per_key(versions, ["customer_id"], ["valid_from"])


@built_once
def _parsed_columns() -> dict[str, Column]:
    """Build the expressions that read a financial record's raw string columns."""
    columns = {
        name: (
            FINANCIAL_RULES[name].read(col(name), dtype)
            if name in FINANCIAL_RULES
            else parsed_column(name, dtype)
        )
        for name, dtype in FINANCIALS.items()
    }
    columns["years"] = encoding.extract_unit_count(col("credit_history_age"), "Years")
    columns["months"] = encoding.extract_unit_count(col("credit_history_age"), "Months")
    return columns | _ratio_columns()


@built_once
def _derived_columns() -> dict[str, Column]:
    """Build the expressions that clean and encode the output of ``_parsed_columns``."""
    columns = {
        name: FINANCIAL_RULES[name].repair(col(name), dtype)
        for name, dtype in FINANCIAL_NUMERIC_COLUMNS.items()
    }
    columns["num_of_loan"] = repair_loan_count(
        columns["num_of_loan"], col("type_of_loan")
    )
    return columns | _encoded_columns()


def _ratio_columns() -> dict[str, Column]:
    """Build the ratios from raw strings in double precision, as stored amounts are only 32-bit."""

    def parse_amount(name: str) -> Column:
        rule = FINANCIAL_RULES[name]
        return rule.repair(rule.read(col(name), "double"), "double")

    return {
        ratio: encoding.smoothed_ratio(
            parse_amount(numerator), parse_amount(denominator)
        )
        for ratio, (numerator, denominator) in RATIO_INPUTS.items()
    }


def _encoded_columns() -> dict[str, Column]:
    years, months = col("years"), col("months")
    behaviour = col("payment_behaviour")
    pays_minimum = col("payment_of_min_amount")
    return {
        "years": zero_fill(years, "int"),
        "months": zero_fill(months, "int"),
        "credit_history_months": encoding.total_months(years, months),
        "spending_scale": encoding.ordinal_encode_before_suffix(
            behaviour, SPENDING_LEVELS, "_spent"
        ),
        "value_payments_scale": encoding.ordinal_encode_before_suffix(
            behaviour, PAYMENT_VALUE_LEVELS, "_value_payments"
        ),
        "credit_mix_scale": encoding.ordinal_encode(
            col("credit_mix"), CREDIT_MIX_LEVELS
        ),
        "is_payment_min_amount_yes": encoding.one_hot(pays_minimum, "Yes"),
        "is_payment_min_amount_no": encoding.one_hot(pays_minimum, "No"),
    }
