"""Cast raw string columns to their schema types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanmart.functions.parsing import parse
from loanmart.runtime import built_once
from loanmart.schemas import Schema


@built_once
def parsed_column(name: str, kind: str) -> Column:
    """Return an expression that parses a string column as the given type."""
    return parse(col(name), kind)


def enforce_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns in ``schema`` to their types; malformed and empty values become null.

    Columns outside the schema are unchanged, as are non-string columns already of the right type.
    """
    current_types = dict(df.dtypes)
    casts = {
        name: parsed_column(name, dtype)
        for name, dtype in schema.items()
        if dtype == "string" or current_types.get(name) != dtype
    }
    return df.withColumns(casts) if casts else df
