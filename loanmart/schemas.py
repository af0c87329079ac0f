"""Table schemas, defined as ordered ``{column name: Spark SQL type}`` mappings."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_string_schema(schema: Schema) -> dict[str, str]:
    """Return the schema with every column typed as a string, as in a raw extract."""
    return dict.fromkeys(schema, "string")


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


# The three source extracts, with their silver-layer column types.
LEDGER = {
    "loan_id": "string",
    "customer_id": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
}
ATTRIBUTES = {
    "customer_id": "string",
    "name": "string",
    "age": "int",
    "ssn": "string",
    "occupation": "string",
    "snapshot_date": "date",
}
FINANCIALS = {
    "customer_id": "string",
    "annual_income": "float",
    "monthly_inhand_salary": "float",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "float",
    "num_of_loan": "int",
    "type_of_loan": "string",
    "delay_from_due_date": "int",
    "num_of_delayed_payment": "int",
    "changed_credit_limit": "float",
    "num_credit_inquiries": "int",
    "credit_mix": "string",
    "outstanding_debt": "float",
    "credit_utilization_ratio": "float",
    "credit_history_age": "string",
    "payment_of_min_amount": "string",
    "total_emi_per_month": "float",
    "amount_invested_monthly": "float",
    "payment_behaviour": "string",
    "monthly_balance": "float",
    "snapshot_date": "date",
}
EXTRACTS = {
    "loan_ledger": LEDGER,
    "customer_attributes": ATTRIBUTES,
    "customer_financials": FINANCIALS,
}

# Incremental sources: a feed message wraps one raw record; an upload contains a whole CSV file.
MESSAGE_METADATA = {"message_id": "bigint", "sent_at": "timestamp"}
UPLOADS = {
    "upload_id": "bigint",
    "uploaded_at": "timestamp",
    "target_table": "string",
    "file_name": "string",
    "csv_text": "string",
}
RAW_TABLE_SCHEMAS = {
    **{name: to_string_schema(schema) for name, schema in EXTRACTS.items()},
    "ledger_restated": to_string_schema(LEDGER),
    "ledger_feed": MESSAGE_METADATA | to_string_schema(LEDGER),
    "financials_feed": MESSAGE_METADATA | to_string_schema(FINANCIALS),
    "csv_uploads": UPLOADS,
    "extract_files": UPLOADS,
}

LOAN_MONTH_KEY = ["loan_id", "snapshot_date"]
CUSTOMER_KEY = ["customer_id", "snapshot_date"]

FINANCIAL_NUMERIC_COLUMNS = {
    name: dtype for name, dtype in FINANCIALS.items() if dtype in ("int", "float")
}
FINANCIAL_CODES = {
    "credit_history_months": "int",
    "spending_scale": "int",
    "value_payments_scale": "int",
    "credit_mix_scale": "int",
    "is_payment_min_amount_yes": "int",
    "is_payment_min_amount_no": "int",
}
FINANCIAL_RATIOS = {
    "debt_to_income_ratio": "double",
    "income_to_emi_ratio": "double",
    "emi_to_balance_ratio": "double",
}
FEATURES = (
    {"age": "int"} | FINANCIAL_NUMERIC_COLUMNS | FINANCIAL_CODES | FINANCIAL_RATIOS
)

BRONZE_LOANS = to_string_schema(LEDGER) | {"snapshot_date": "date"}
SILVER_LOANS = LEDGER | {
    "mob": "int",
    "installments_missed": "int",
    "first_missed_date": "date",
    "dpd": "int",
}
SILVER_CUSTOMERS = (
    {"customer_id": "string", "snapshot_date": "date"}
    | ATTRIBUTES
    | FINANCIALS
    | {"years": "int", "months": "int"}
    | FINANCIAL_CODES
    | FINANCIAL_RATIOS
)
GOLD_LABELS = {
    "loan_id": "string",
    "customer_id": "string",
    "label": "int",
    "label_def": "string",
    "snapshot_date": "date",
}
GOLD_FEATURES = {"customer_id": "string"} | FEATURES
DATED_FEATURES = {"customer_id": "string", "snapshot_date": "date"} | FEATURES
# The report columns that a correction to a financial record can affect.
DATED_RECORDS = DATED_FEATURES | {"type_of_loan": "string"}
LABELED_FEATURES = {
    "loan_id": "string",
    "customer_id": "string",
    "loan_start_date": "date",
    "label_date": "date",
    "label": "int",
    "feature_date": "date",
} | FEATURES
