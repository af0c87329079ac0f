"""Maintain the training table for loan default models and track changes against a baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from loanmart.operators.customers import build_feature_versions
from loanmart.operators.labels import to_labeled_features
from loanmart.operators.prefilter import split_by_bloom_filter
from loanmart.plans.updates import read_dated_records
from loanmart.schemas import DATED_FEATURES, LABELED_FEATURES, LOAN_MONTH_KEY
from loanmart.settings import DEFAULT_LABEL
from loanmart.sources.datamart import Datamart
from loanmart.sources.tables import WriteReport


def store_training_table(
    mart: Datamart, dates: Sequence[date], *, labels_current: bool = False
) -> WriteReport:
    """Build the training table and save it as the baseline for later refreshes.

    Set ``labels_current`` if the labels for all ``dates`` were built from the current silver data
    under one definition. They then supply the relevant loan-month keys, saving a scan of silver.
    """
    mart.gold_training_baseline.replace(
        _build_labeled_features(mart, dates, labels_current)
    )
    baseline_df = mart.gold_training_baseline.read()
    return mart.gold_training.replace(
        baseline_df.withColumn("change_kind", lit("same"))
    )


def refresh_training_table(
    mart: Datamart, dates: Sequence[date], *, labels_current: bool = False
) -> WriteReport:
    """Rebuild the training table from the stored loans and features, including merged feed updates.

    ``change_kind`` marks each loan as ``added``, ``changed`` (in any column) or ``same`` relative
    to the baseline. The baseline is fixed, so the result does not depend on the number of
    intermediate refreshes. See ``store_training_table`` for ``labels_current``.
    """
    row_struct = struct(*LABELED_FEATURES)
    baseline_df = mart.gold_training_baseline.read().select(
        "loan_id", row_struct.alias("before")
    )
    before = col("before")
    change_kind = (
        when(before.isNull(), "added")
        .when(before == row_struct, "same")
        .otherwise("changed")
    )
    joined_df = _build_labeled_features(mart, dates, labels_current).join(
        baseline_df, "loan_id", "left"
    )
    return mart.gold_training.replace(
        joined_df.select(*LABELED_FEATURES, change_kind.alias("change_kind"))
    )


def _build_labeled_features(
    mart: Datamart, dates: Sequence[date], labels_current: bool
) -> DataFrame:
    definition = mart.label_definition() or DEFAULT_LABEL
    silver_df = mart.silver_loans.read(dates)
    # Only rows at the label's month on book are needed, plus duplicates of their loan-month key.
    if labels_current:
        labeled_df = mart.gold_labels.read(dates)
    else:
        labeled_df = silver_df.filter(col("mob") == definition.mob)
    loans_df, _ = split_by_bloom_filter(silver_df, labeled_df, LOAN_MONTH_KEY)
    versions_df = build_feature_versions(
        read_dated_records(mart).select(*DATED_FEATURES)
    )
    return to_labeled_features(loans_df, versions_df, definition)
