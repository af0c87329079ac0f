"""Incremental datamart updates: new months, restated months and row-level corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, trunc

from loanmart.operators import customers
from loanmart.operators.casting import parsed_column
from loanmart.operators.dedupe import (
    MESSAGE_ORDER,
    greatest_per_key,
    get_newer_messages,
    upsert_by_key,
)
from loanmart.operators.loans import to_silver_loans
from loanmart.operators.snapshots import collect_distinct_dates
from loanmart.plans import stages
from loanmart.runtime import materialize, repartition_if_underparallelized
from loanmart.schemas import (
    CUSTOMER_KEY,
    DATED_RECORDS,
    LOAN_MONTH_KEY,
    MESSAGE_METADATA,
    SILVER_LOANS,
)
from loanmart.settings import DEFAULT_LABEL, LabelDefinition, MonthRange
from loanmart.sources.datamart import Datamart
from loanmart.sources.tables import WriteReport
from loanmart.sources.upsert import recover_pending_upsert, upsert


def load_snapshots(
    mart: Datamart,
    ledger: DataFrame,
    dates: Sequence[date],
    definition: LabelDefinition = DEFAULT_LABEL,
) -> list[WriteReport]:
    """Load a ledger extract's snapshots for ``dates`` into bronze, silver and the gold labels.

    Pass one date for the monthly job, or a range to apply a restatement. Each date present in the
    extract is fully overwritten in all three layers. Missing dates are listed in the bronze write
    report, and their partitions are neither read nor written.
    """
    bronze_report = stages.land_loans(mart, ledger, dates)
    ingested_dates = list(bronze_report.rows_by_date)
    if not ingested_dates:
        return [bronze_report]
    silver_report = stages.build_silver_loans(mart, ingested_dates)
    return [
        bronze_report,
        silver_report,
        stages.build_gold_labels(mart, ingested_dates, definition),
    ]


def parse_ledger_feed(feed: DataFrame, dates: Sequence[date] | MonthRange) -> DataFrame:
    """Parse feed messages into silver rows, keeping those with a loan ID and a date in ``dates``."""
    messages_df = to_silver_loans(feed, dates).filter(col("loan_id").isNotNull())
    return messages_df.select(*SILVER_LOANS, *MESSAGE_METADATA)


def load_silver_loans_with_feed(
    mart: Datamart, ledger: DataFrame, feed: DataFrame, dates: Sequence[date]
) -> WriteReport:
    """Build silver from an extract and the feed to date in one write, avoiding a separate merge."""
    messages_df = parse_ledger_feed(feed, dates)
    latest_df = materialize(
        greatest_per_key(messages_df, LOAN_MONTH_KEY, MESSAGE_ORDER)
    )
    loans_df = upsert_by_key(to_silver_loans(ledger, dates), latest_df, LOAN_MONTH_KEY)
    return stages.write_silver_loans(mart, loans_df, dates)


def merge_ledger_feed(
    mart: Datamart, feed: DataFrame, dates: Sequence[date]
) -> list[date]:
    """Upsert late-arriving and corrected ledger rows into silver and return the affected dates.

    The latest message is applied for each loan and month. Silver stores its metadata, so replayed
    and out-of-order messages are safe. Only partitions with changed rows are rewritten.
    """
    silver_table = mart.silver_loans.with_columns(MESSAGE_METADATA)
    messages_df = parse_ledger_feed(feed, dates)
    affected_dates = collect_distinct_dates(messages_df)
    recover_pending_upsert(silver_table)
    # Parquet cannot push down a filter on a column the files lack, so avoid a needless full scan.
    has_message_id = mart.silver_loans.has_column("message_id", affected_dates)
    existing_df = (
        silver_table.read(affected_dates) if has_message_id else silver_table.empty()
    )
    changes_df = materialize(
        get_newer_messages(messages_df, existing_df, LOAN_MONTH_KEY)
    )
    upsert(mart.silver_loans, changes_df, LOAN_MONTH_KEY)
    return affected_dates


def apply_ledger_feed(
    mart: Datamart,
    feed: DataFrame,
    dates: Sequence[date],
    definition: LabelDefinition = DEFAULT_LABEL,
) -> list[date]:
    """Run ``merge_ledger_feed``, rebuild the labels for the affected dates and return those dates.

    Dates whose messages changed nothing are also rebuilt: an earlier run may have merged them and
    been interrupted before rebuilding the labels.
    """
    affected_dates = merge_ledger_feed(mart, feed, dates)
    stages.build_gold_labels(mart, affected_dates, definition)
    return affected_dates


def write_dated_features(mart: Datamart, customers_df: DataFrame) -> WriteReport:
    """Write the dated features, partitioned by month to limit how much a correction rewrites."""
    null_metadata = {
        name: lit(None).cast(dtype) for name, dtype in MESSAGE_METADATA.items()
    }
    features_df = _to_dated_features(customers_df.withColumns(null_metadata))
    report = mart.gold_dated_features.replace(features_df)
    mart.note_dated_features_current()
    return report


def read_dated_records(mart: Datamart) -> DataFrame:
    """Read the dated features and loan lists, including any merged corrections."""
    use_dated_features = mart.has_current_dated_features()
    table = mart.gold_dated_features if use_dated_features else mart.silver_customers
    return table.read().select(*DATED_RECORDS)


def merge_financials_feed(
    mart: Datamart, feed: DataFrame, attributes_df: DataFrame
) -> WriteReport:
    """Upsert corrected and new financial records into the dated feature table.

    The latest message for each customer and date is rejoined to the cleaned ``attributes_df``, so
    the result matches a full rebuild regardless of how messages were batched or replayed.
    """
    table = mart.gold_dated_features
    feed_dates_df = feed.select(
        parsed_column("snapshot_date", "date").alias("snapshot_date")
    )
    months = collect_distinct_dates(
        _with_snapshot_month(feed_dates_df), "snapshot_month"
    )
    messages_df = customers.filter_valid_customer_keys(
        customers.to_financial_records(repartition_if_underparallelized(feed))
    )
    recover_pending_upsert(table)
    latest_df = materialize(
        get_newer_messages(messages_df, table.read(months), CUSTOMER_KEY)
    )
    joined_df = attributes_df.select(*CUSTOMER_KEY, "age").join(latest_df, CUSTOMER_KEY)
    changes_df = materialize(_to_dated_features(joined_df))
    changed_keys_df = materialize(
        changes_df.select(*CUSTOMER_KEY, "snapshot_month").distinct()
    )
    return upsert(table, changes_df, CUSTOMER_KEY, replaced=changed_keys_df)


def apply_financials_feed(
    mart: Datamart, feed: DataFrame, rebuild: bool = False
) -> WriteReport:
    """Run ``merge_financials_feed``, first rebuilding from silver if stale or ``rebuild`` is set."""
    if rebuild or not mart.has_current_dated_features():
        write_dated_features(mart, mart.silver_customers.read())
    attributes_df = customers.to_attribute_records(mart.bronze_attributes.read())
    return merge_financials_feed(mart, feed, attributes_df)


def _with_snapshot_month(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_month", trunc("snapshot_date", "month"))


def _to_dated_features(df: DataFrame) -> DataFrame:
    return _with_snapshot_month(df.select(*DATED_RECORDS, *MESSAGE_METADATA))
