"""Datamart pipeline stages, each of which writes one table.

The loan stages process a list of dates in a single job, so a monthly run and a multi-year
backfill use the same call. Every stage is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanmart.operators import customers
from loanmart.operators.labels import to_labels
from loanmart.operators.loans import to_silver_loans
from loanmart.operators.skew import compute_join_stats
from loanmart.operators.snapshots import filter_by_snapshot_dates
from loanmart.runtime import repartition_if_underparallelized
from loanmart.schemas import CUSTOMER_KEY, GOLD_FEATURES, SILVER_CUSTOMERS
from loanmart.settings import DEFAULT_LABEL, LabelDefinition
from loanmart.sources.datamart import Datamart
from loanmart.sources.extracts import align_columns
from loanmart.sources.tables import Table, WriteReport
from loanmart.sources.upsert import recover_pending_upsert


def land_loans(mart: Datamart, ledger: DataFrame, dates: Sequence[date]) -> WriteReport:
    """Ingest the raw ledger rows for ``dates`` into bronze, skipping dates with no rows.

    The raw data is not shuffled: each input split writes one file per date it contains.
    """
    return mart.bronze_loans.replace_snapshots(
        filter_by_snapshot_dates(ledger, dates), dates, clustered=True
    )


def ingest_attributes(mart: Datamart, attributes_df: DataFrame) -> WriteReport:
    """Ingest the full attributes extract into bronze, unmodified."""
    return mart.bronze_attributes.replace(attributes_df)


def land_financials(mart: Datamart, financials_df: DataFrame) -> WriteReport:
    """Ingest the full financials extract into bronze, unmodified."""
    return mart.bronze_financials.replace(financials_df)


def build_silver_loans(mart: Datamart, dates: Sequence[date]) -> WriteReport:
    """Cast the bronze snapshots for ``dates`` to silver types and add delinquency metrics."""
    bronze_df = mart.bronze_loans.read(dates, extra_columns=True)
    return write_silver_loans(
        mart, to_silver_loans(bronze_df, dates), dates, clustered=True
    )


def load_silver_loans(
    mart: Datamart, ledger: DataFrame, dates: Sequence[date]
) -> WriteReport:
    """Build silver loans directly from an extract that is archived outside bronze."""
    return write_silver_loans(
        mart, to_silver_loans(repartition_if_underparallelized(ledger), dates), dates
    )


def write_silver_loans(
    mart: Datamart,
    loans_df: DataFrame,
    dates: Sequence[date],
    *,
    clustered: bool = False,
) -> WriteReport:
    """Overwrite the silver snapshot partitions present in ``loans_df``."""
    # Recover any interrupted upsert first, so it cannot be replayed over these newer rows later.
    recover_pending_upsert(mart.silver_loans)
    return mart.silver_loans.replace_snapshots(loans_df, dates, clustered=clustered)


def build_silver_customers(mart: Datamart) -> WriteReport:
    """Clean both bronze customer tables and join the financials onto the attributes."""
    attributes_df = _read_with_prefixed_extras(mart.bronze_attributes, SILVER_CUSTOMERS)
    reserved_columns = [*SILVER_CUSTOMERS, *attributes_df.columns]
    financials_df = _read_with_prefixed_extras(mart.bronze_financials, reserved_columns)
    join_inputs = customers.to_attribute_records(
        attributes_df
    ), customers.to_financial_records(financials_df)
    join_stats = compute_join_stats(*join_inputs, CUSTOMER_KEY)
    joined_df = customers.join_customer_records(*join_inputs, join_stats)
    return mart.silver_customers.replace(
        align_columns(joined_df, SILVER_CUSTOMERS, "the customer join"),
        input_rows={
            "bronze_attributes": join_stats.left_rows,
            "bronze_financials": join_stats.right_rows,
        },
    )


def build_gold_labels(
    mart: Datamart, dates: Sequence[date], definition: LabelDefinition = DEFAULT_LABEL
) -> WriteReport:
    """Build labels from the silver snapshots for ``dates``.

    A date with silver rows but no loans at the label's month on book gets an empty partition, so
    stale labels from earlier data or another definition are removed.
    """
    labels_df = to_labels(mart.silver_loans.read(dates), definition)
    silver_dates = mart.silver_loans.stored_dates(dates)
    report = mart.gold_labels.replace_snapshots(
        labels_df, dates, even_if_empty=silver_dates, clustered=True
    )
    mart.note_label_definition(definition)
    return report


def build_gold_features(mart: Datamart) -> WriteReport:
    """Publish the customer ID and model features, excluding PII and raw columns."""
    return mart.gold_features.replace(
        mart.silver_customers.read().select(*GOLD_FEATURES)
    )


def _read_with_prefixed_extras(
    table: Table, reserved_columns: Iterable[str]
) -> DataFrame:
    """Read a table with its extra columns, prefixing any that collide with ``reserved_columns``."""
    df = table.read(extra_columns=True)
    reserved_columns = {name.lower() for name in reserved_columns}
    collisions = [
        name
        for name in df.columns
        if name not in table.schema and name.lower() in reserved_columns
    ]
    return df.withColumnsRenamed({name: f"{table.name}_{name}" for name in collisions})
