"""Array literals and arithmetic on short arrays of doubles.

Higher-order array functions keep the query plan small. Unrolling the same sums term by term
generates methods too large for the JVM to compile, which run many times slower.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, lit, split, zip_with

from loanmart.schemas import quoted


def as_array(columns: Iterable[str]) -> Column:
    """Combine the named numeric columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def literal_array(values: Iterable[float | None]) -> Column:
    """Build an array literal of doubles."""
    literals = (
        "double(NULL)" if x is None else f"double('{float(x)!r}')" for x in values
    )
    return expr(f"array({', '.join(literals)})")


def name_array(names: Iterable[str]) -> Column:
    """Build a constant string array. The names must not contain commas."""
    return split(lit(",".join(names)), ",")


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def elementwise_product(a: Column | str, b: Column | str) -> Column:
    """Multiply two arrays element-wise."""
    return zip_with(a, b, lambda x, y: x * y)


def squared_distance(a: Column | str, b: Column | str) -> Column:
    return array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y)))
