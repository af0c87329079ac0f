"""Calendar arithmetic on date columns."""

from __future__ import annotations

import string
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    month,
    unix_seconds,
    year,
)

from loanmart.schemas import quoted

_SECONDS_PER_DAY = 86_400


def month_index(date_col: Column | str) -> Column:
    """Return the number of calendar months since January of year 1, ignoring the day."""
    return year(date_col) * 12 + month(date_col) - 13


def is_month_after(later: Column | str, earlier: Column | str) -> Column:
    """Check whether month start ``later`` is exactly one calendar month after ``earlier``."""
    return datediff(later, add_months(earlier, 1)) == 0


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in ``dates``. Supports partition pruning."""
    literals = _date_literals(dates)
    return expr(f"{quoted(column)} IN ({literals})") if literals else lit(False)


def text_matches_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a string column would parse to one of ``dates``.

    Only one date format is valid, so the strings are compared directly instead of being parsed.
    A value is trimmed and compared again only if it has no exact match.
    """
    quoted_col = quoted(column)
    literals = ", ".join(f"'{day.isoformat()}'" for day in dates)
    trimmed = f"btrim({quoted_col}, '{string.whitespace}')"
    return (
        expr(f"{quoted_col} IN ({literals}) OR {trimmed} IN ({literals})")
        if literals
        else lit(False)
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of dates, which may be empty."""
    return expr(f"array({_date_literals(dates)})").cast("array<date>")


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
