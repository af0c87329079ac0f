"""Encode categories, durations and ratios as numeric features."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    get,
    lit,
    regexp_extract,
    regexp_substr,
    try_divide,
    when,
)


def ordinal_encode(category: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based index of an exact match in ``levels``, or 0. Levels must be comma-free."""
    return coalesce(find_in_set(category, lit(",".join(levels))), lit(0))


def ordinal_encode_before_suffix(
    text: Column, levels: Sequence[str], suffix: str
) -> Column:
    """Ordinal-encode the first level in the text that is immediately followed by ``suffix``."""
    pattern = f"({'|'.join(map(re.escape, levels))}){re.escape(suffix)}"
    return ordinal_encode(regexp_extract(text, pattern, 1), levels)


def ordinal_decode(code: Column, levels: Sequence[str]) -> Column:
    """Map a code from ``ordinal_encode`` back to its lowercase level, or ``unknown``."""
    names = lit([level.lower() for level in levels])
    return coalesce(get(names, code - 1), lit("unknown"))


def one_hot(category: Column, level: str) -> Column:
    """Return 1 for an exact match and 0 otherwise, including for null."""
    return category.eqNullSafe(level).cast("int")


def extract_unit_count(text: Column, unit: str) -> Column:
    """Extract the first integer followed by a space and ``unit``; null if absent or on overflow."""
    return regexp_substr(text, lit(rf"(?<!\d)\d++(?= {re.escape(unit)})")).try_cast(
        "int"
    )


def total_months(years: Column, months: Column) -> Column:
    """Convert years and months to total months; 0 if either is null or on int overflow."""
    return coalesce((years.cast("bigint") * 12 + months).try_cast("int"), lit(0))


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + 1)``, or 0 where that is undefined."""
    ratio = try_divide(numerator, denominator + 1)
    # This condition normalizes both null and -0.0 to 0.0.
    return when((ratio > 0) | (ratio < 0), ratio).otherwise(0.0)
