"""Parse raw string columns into typed values. Invalid input returns null and never raises.

Spark's casts are too lenient for ledger data (they accept ``NaN``, ``5d``, ``0x1p3`` and
``2024-3``), so each cast is guarded by a format check. Surrounding ASCII whitespace is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, when

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Rejecting these characters before a cast is equivalent to _NUMBER_PATTERN, but much cheaper.
_NON_NUMERIC_CHAR_PATTERN = r"[^0123456789.eE+\- \t\n\x0B\f\r]"
_DATE_PATTERN = r"\A\s*(?!0000)\d{4}-\d\d-\d\d\s*\z"


def parse_text(cell: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return when(cell != "", cell)


def is_number(cell: Column) -> Column:
    """Check for ASCII digits with an optional sign, decimal point and exponent, of any size."""
    return cell.rlike(_NUMBER_PATTERN)


def parse_double(cell: Column) -> Column:
    """Parse a finite double."""
    return _finite_or_null(_try_cast_number(cell, "double"))


def parse_float(cell: Column) -> Column:
    """Parse to the nearest 32-bit float; null on overflow."""
    return _finite_or_null(_try_cast_number(cell, "float"))


def parse_int(cell: Column) -> Column:
    """Parse a 32-bit integer, truncating toward zero, so ``7.0`` and ``7.9`` both give 7."""
    # The cast to double can only round up to the next integer if the fraction starts with a 9.
    # Without an exponent, the fractional digits do not affect the result and are safe to replace.
    has_exponent = cell.contains("e") | cell.contains("E")
    normalized = when(has_exponent, cell).otherwise(replace(cell, lit(".9"), lit(".0")))
    int_value = when(
        ~cell.rlike(_NON_NUMERIC_CHAR_PATTERN), normalized.try_cast("double")
    ).try_cast("int")
    # x & x is a no-op that triggers subexpression elimination; see ``_finite_or_null``.
    return int_value.bitwiseAND(int_value)


def parse_date(cell: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-mm-dd`` format."""
    return when(cell.rlike(_DATE_PATTERN), cell.try_cast("date"))


def parse(cell: Column, data_type: str) -> Column:
    """Parse a cell as ``string``, ``double``, ``float``, ``int`` or ``date``."""
    return _PARSERS[data_type](cell)


def _try_cast_number(cell: Column, data_type: str) -> Column:
    return when(~cell.rlike(_NON_NUMERIC_CHAR_PATTERN), cell.try_cast(data_type))


def _finite_or_null(value: Column) -> Column:
    # x - x is 0 only for finite x. Referencing x twice triggers subexpression elimination: Spark
    # parses it once in a separate method, keeping wide-row code small enough to JIT-compile.
    return when(value - value == 0, value)


_PARSERS = {
    "string": parse_text,
    "double": parse_double,
    "float": parse_float,
    "int": parse_int,
    "date": parse_date,
}
