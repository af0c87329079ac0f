"""Parse CSV files stored in a string column, one file per row.

Spark's ``from_csv`` requires a single schema for all rows and tolerates malformed quoting. Each
upload has its own header and needs strict validation, so lines are split with regexes instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from loanmart.functions.parsing import is_number, parse_date

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers prevent backtracking and stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Matches leading or trailing spaces and quotes around a header name.
_HEADER_PADDING_PATTERN = r'(?<![^,])[ "]++|(?<![ "])[ "]++(?![^,])'


def split_lines(csv_text: Column) -> Column:
    """Strip any BOM and split a file into non-empty lines on LF or CRLF, even inside quotes."""
    text = when(csv_text.startswith("\ufeff"), substr(csv_text, lit(2))).otherwise(
        csv_text
    )
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def header_names(line: Column) -> Column:
    """Split a header line into lowercase column names, trimming spaces and quotes."""
    return split(regexp_replace(lower(line), _HEADER_PADDING_PATTERN, ""), ",")


def is_valid_record(line: Column, num_fields: Column) -> Column:
    """Check whether a line is properly quoted and has exactly ``num_fields`` fields."""
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    field_count = regexp_count(concat(line, lit(",")), lit(f"{_FIELD_PATTERN},"))
    return (
        when(~line.contains('"'), comma_count + 1)
        .when(has_valid_quoting, field_count)
        .eqNullSafe(num_fields)
    )


def split_record(line: Column) -> Column:
    """Split a valid record into unquoted fields."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def type_compatibility_checks(text: Column) -> dict[str, Column]:
    """Map each non-string type, narrowest first, to a check that the text parses as that type."""
    bigint_value = when(text.rlike(r"\A\s*+[+-]?\d++\s*+\z"), text.try_cast("bigint"))
    return {
        "int": coalesce(bigint_value.between(-(2**31), 2**31 - 1), lit(False)),
        "bigint": bigint_value.isNotNull(),
        "double": is_number(text),
        "date": parse_date(text).isNotNull(),
    }


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
