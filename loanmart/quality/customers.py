"""Data quality checks for the customer extracts and the joins that use them.

Join cardinality is computed from per-key row counts, without running the row-level joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from loanmart.functions.cleaning import is_clamped, repair_loan_count
from loanmart.functions.parsing import parse_text
from loanmart.operators.customers import FINANCIAL_RULES
from loanmart.schemas import CUSTOMER_KEY, FINANCIAL_NUMERIC_COLUMNS


def count_join_keys(attributes_df: DataFrame, financials_df: DataFrame) -> DataFrame:
    """Count the silver join's input and output rows per customer and date, and flag any ``issue``."""
    keys_df = attributes_df.select(
        *CUSTOMER_KEY, lit(True).alias("is_attribute")
    ).union(financials_df.select(*CUSTOMER_KEY, lit(False)))
    counts_df = keys_df.groupBy(*CUSTOMER_KEY).agg(
        count_if("is_attribute").alias("attribute_rows"),
        count_if(~col("is_attribute")).alias("financial_rows"),
    )
    left_count = col("attribute_rows")
    right_count = col("financial_rows")
    has_null_key = col("customer_id").isNull() | col("snapshot_date").isNull()
    issue = (
        when(has_null_key, "null_key")
        .when(right_count == 0, "no_financials")
        .when(left_count == 0, "no_attributes")
        .when((left_count > 1) | (right_count > 1), "repeated")
    )
    joined_rows = when(has_null_key | (right_count == 0), left_count).otherwise(
        left_count * right_count
    )
    return counts_df.withColumns({"joined_rows": joined_rows, "issue": issue})


def find_join_issues(attributes_df: DataFrame, financials_df: DataFrame) -> DataFrame:
    """Return the keys that the silver join drops, leaves without financials or fans out."""
    return count_join_keys(attributes_df, financials_df).filter(
        col("issue").isNotNull()
    )


def count_undated_join_errors(
    labels_df: DataFrame, attributes_df: DataFrame, financials_df: DataFrame
) -> DataFrame:
    """Count the errors per label date from joining to the feature store on customer ID alone."""
    customer_stats_df = (
        count_join_keys(attributes_df, financials_df)
        .filter(col("attribute_rows") > 0)
        .groupBy("customer_id")
        .agg(
            F.sum("joined_rows").alias("records"),
            F.max("snapshot_date").alias("last_record"),
        )
    )
    record_count = coalesce("records", lit(0))

    def count_labels_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        labels_df.groupBy(*CUSTOMER_KEY)
        .count()
        .join(customer_stats_df, "customer_id", "left")
        .groupBy("snapshot_date")
        .agg(
            F.sum("count").alias("label_rows"),
            count_labels_if(record_count == 0).alias("without_record"),
            count_labels_if(record_count > 1).alias("with_several"),
            count_labels_if(col("last_record") > col("snapshot_date")).alias(
                "with_future_record"
            ),
            F.sum(col("count") * record_count).alias("joined_rows"),
        )
    )


def count_cleaned_values(financials_df: DataFrame) -> DataFrame:
    """Count the values affected by each cleaning rule, per numeric column of the raw financials."""
    parsed_columns = {
        f"{name}_value": FINANCIAL_RULES[name].read(col(name), dtype)
        for name, dtype in FINANCIAL_NUMERIC_COLUMNS.items()
    }
    counts_df = financials_df.withColumns(parsed_columns).agg(
        array(*map(_cleaning_counts_struct, FINANCIAL_NUMERIC_COLUMNS))
    )
    return counts_df.toDF("columns").select(inline("columns"))


def _cleaning_counts_struct(name: str) -> Column:
    rule = FINANCIAL_RULES[name]
    raw_value = col(name)
    parsed_value = col(f"{name}_value")
    is_missing = parse_text(raw_value).isNull()
    conditions = {
        "missing_cells": is_missing,
        "underscore_cells": raw_value.contains("_"),
        "unreadable_cells": ~is_missing & parsed_value.isNull(),
        "zero_filled_cells": parsed_value.isNull() if rule.zero_filled else None,
        "clamped_cells": is_clamped(parsed_value) if rule.clamped else None,
        "recounted_cells": None,
    }
    if name == "num_of_loan":
        repaired_count = repair_loan_count(
            parsed_value, parse_text(col("type_of_loan"))
        )
        conditions["recounted_cells"] = ~repaired_count.eqNullSafe(parsed_value)
    count_exprs = (
        (lit(0).cast("long") if condition is None else count_if(condition)).alias(
            metric
        )
        for metric, condition in conditions.items()
    )
    return struct(lit(name).alias("column_name"), *count_exprs)
