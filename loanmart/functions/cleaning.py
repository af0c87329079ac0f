"""Cleaning rules for known data quality issues in the extracts' numeric columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, replace, translate, when

from loanmart.functions.parsing import parse, parse_int


def zero_fill(value: Column, data_type: str) -> Column:
    """Replace null with a 0 of ``data_type``; an untyped 0 would widen a float to a double."""
    return coalesce(value, lit(0).cast(data_type))


def is_clamped(value: Column) -> Column:
    """Check whether ``clamp_negatives`` would change the value."""
    return value <= -1


def clamp_negatives(value: Column, data_type: str) -> Column:
    """Replace values <= -1 with 0. Nulls and values between -1 and 0 are unchanged."""
    return when(is_clamped(value), lit(0).cast(data_type)).otherwise(value)


def clean_age(cell: Column) -> Column:
    """Parse an age after removing underscores and hyphens. The range is not validated."""
    return parse_int(translate(cell, "_-", ""))


def list_length(items: Column) -> Column:
    """Count the items in a comma-separated list, including duplicates; null for null input."""
    return regexp_count(items, lit(",")) + 1


def repair_loan_count(reported_count: Column, loan_types: Column) -> Column:
    """Keep a reported count of 0; otherwise derive the count from ``loan_types``."""
    return when(reported_count == 0, 0).otherwise(list_length(loan_types))


@dataclass(frozen=True)
class NumberRule:
    """Parsing and cleaning options for one numeric column."""

    underscores_become: str | None = None
    zero_filled: bool = False
    clamped: bool = False

    def read(self, cell: Column, data_type: str) -> Column:
        """Parse the cell after replacing underscores, if configured; null if parsing fails."""
        if self.underscores_become is not None:
            cell = replace(cell, lit("_"), lit(self.underscores_become))
        return parse(cell, data_type)

    def repair(self, value: Column, data_type: str) -> Column:
        """Apply the configured clamping and null filling to a value returned by ``read``."""
        if self.clamped:
            value = clamp_negatives(value, data_type)
        return zero_fill(value, data_type) if self.zero_filled else value
