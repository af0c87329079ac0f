import math
import re
from datetime import date

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loanmart.functions.parsing import is_number, parse
from loanmart.operators.casting import enforce_schema
from loanmart.settings import month_starts

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
WHITESPACE = " \t\n\x0b\x0c\r"


def read(spark, raw_values, expression):
    df = spark.createDataFrame(pa.table({"cell": pa.array(raw_values, pa.string())}))
    return dict(map(tuple, df.select("cell", expression).collect()))


def assert_parses(spark, data_type, expected):
    assert read(spark, list(expected), parse(col("cell"), data_type)) == expected


def test_parse_int_truncates_fractions_and_rejects_overflow(either_mode):
    valid = {
        "7": 7,
        "7.0": 7,
        "3.7": 3,
        "-3.7": -3,
        "1e2": 100,
        " 12\t": 12,
        "+4": 4,
        ".5": 0,
    }
    boundary_cases = {"2147483647.9": 2**31 - 1, "-2147483648.9": -(2**31)}
    invalid = [
        "2147483648",
        "-2147483649",
        "1e999",
        "NaN",
        "7d",
        "0x10",
        "１２",
        "",
        " ",
        None,
    ]
    assert_parses(either_mode, "int", valid | boundary_cases | dict.fromkeys(invalid))


def test_parse_int_never_rounds_up_long_fractions(either_mode):
    nines = "9" * 25
    valid = {f"5.{nines}": 5, f" -5.{nines} ": -5, f".{nines}": 0, f"0.5{nines}e-3": 0}
    boundary_cases = {
        "2147483647.99999999": 2**31 - 1,
        f"2147483648.{nines}": None,
        f"1.2.{nines}": None,
    }
    assert_parses(either_mode, "int", valid | boundary_cases)


def test_parse_float_rounds_to_nearest_float32(either_mode):
    valid = {"35000E-2": 350.0, "5.": 5.0, "0.1": float(np.float32(0.1)), "1e-60": 0.0}
    # Double rounding: parsing as float64 first would give a float32 midpoint, which rounds to 1.
    valid["1.00000005960464477539062500001"] = 1 + 2**-23
    invalid = [
        "1e39",
        "Infinity",
        "-inf",
        "NaN",
        "1,250.00",
        "$40",
        "2f",
        "0x1p3",
        "\x017",
    ]
    assert_parses(either_mode, "float", valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_iso_dates(either_mode):
    valid = {"2024-02-29": date(2024, 2, 29), "\t2023-01-01 ": date(2023, 1, 1)}
    invalid = [
        "2023-02-29",
        "2024-3-1",
        "2024-03",
        "2024-03-01 00:00",
        "0000-01-01",
        "pending",
    ]
    assert_parses(either_mode, "date", valid | dict.fromkeys(invalid))


def test_parse_string_preserves_whitespace_and_converts_empty_to_null(either_mode):
    assert_parses(
        either_mode, "string", {" c1 ": " c1 ", " ": " ", "": None, None: None}
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    cells=st.lists(
        st.text("0123456789.eE+- \t\x00\x1fdfxpN１", max_size=6), min_size=150
    )
)
def test_number_parsing_matches_reference_regex(spark, cells):
    matches = {cell: NUMBER_PATTERN.fullmatch(cell.strip(WHITESPACE)) for cell in cells}
    values = {cell: match and float(match[0]) for cell, match in matches.items()}
    expected = {
        cell: None if x is None or math.isinf(x) else x for cell, x in values.items()
    }
    assert_parses(spark, "double", expected)
    assert read(spark, cells, is_number(col("cell"))) == {
        c: bool(m) for c, m in matches.items()
    }


def test_enforce_schema_keeps_extra_columns_and_is_idempotent(spark):
    raw_df = spark.sql("SELECT 'x' AS note, '7.0' AS n, '2024-01-01' AS day")
    schema = {"n": "int", "day": "date"}
    typed_df = enforce_schema(enforce_schema(raw_df, schema), schema)
    assert typed_df.first() == ("x", 7, date(2024, 1, 1))


def test_month_starts_truncates_to_month_and_includes_end():
    months = month_starts(date(2023, 11, 15), date(2024, 1, 1))
    assert months == [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)]
    assert month_starts(date(2023, 3, 20), date(2023, 3, 2)) == [date(2023, 3, 1)]
    assert month_starts(date(2023, 3, 1), date(2023, 2, 28)) == []
    assert len(month_starts()) == 36
