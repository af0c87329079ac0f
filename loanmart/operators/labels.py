"""Loan default labels and their point-in-time join to customer features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from loanmart.functions.delinquency import default_flag
from loanmart.operators.asof import as_of_join
from loanmart.operators.dedupe import first_per_key
from loanmart.operators.loans import get_loan_months_at_mob
from loanmart.schemas import GOLD_LABELS
from loanmart.settings import DEFAULT_LABEL, LabelDefinition


def to_labels(
    loans: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Return one label per silver row at the definition's month on book.

    A label reflects that month only: a previously delinquent loan that has cured is not a default.
    """
    labeled = loans.filter(col("mob") == definition.mob).withColumns(
        {"label": default_flag(definition.dpd), "label_def": lit(definition.name)}
    )
    return labeled.select(*GOLD_LABELS)


def to_label_grid(
    loans: DataFrame, definitions: Sequence[LabelDefinition]
) -> DataFrame:
    """Compute labels for multiple definitions in a single pass over the loans."""
    label_structs = [
        struct(
            lit(definition.mob).alias("label_mob"),
            default_flag(definition.dpd).alias("label"),
            lit(definition.name).alias("label_def"),
        )
        for definition in dict.fromkeys(definitions)
    ]
    return (
        loans.filter(
            col("mob").isin(sorted({definition.mob for definition in definitions}))
        )
        .select("*", inline(array(*label_structs)))
        .filter(col("mob") == col("label_mob"))
        .select(*GOLD_LABELS)
    )


def get_first_row_at_mob(loan_months: DataFrame, mob: int) -> DataFrame:
    """Return each loan's earliest row at the given month on book."""
    return first_per_key(
        loan_months.filter(col("mob") == mob), ["loan_id"], ["snapshot_date"]
    )


def with_features_as_of(df: DataFrame, versions: DataFrame, date_col: str) -> DataFrame:
    """Add the customer features valid as of ``date_col``, along with their ``feature_date``."""
    joined = as_of_join(df, versions, "customer_id", date_col, "valid_from")
    return joined.withColumnRenamed("valid_from", "feature_date")


def to_labeled_features(
    loans: DataFrame, versions: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Return one row per labeled loan, with features as of its start date to avoid leakage."""
    labels = get_first_row_at_mob(
        get_loan_months_at_mob(loans, definition.mob), definition.mob
    ).select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        col("snapshot_date").alias("label_date"),
        default_flag(definition.dpd).alias("label"),
    )
    return with_features_as_of(labels, versions, "loan_start_date")
