"""Filter, list and count rows by snapshot date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, explode, lit

from loanmart.functions.dates import date_array, is_in_dates, text_matches_dates
from loanmart.operators.casting import enforce_schema
from loanmart.settings import MonthRange


def date_spine(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Return a DataFrame with one ``snapshot_date`` row per date."""
    return spark.range(1, numPartitions=1).select(
        explode(date_array(dates)).alias("snapshot_date")
    )


def is_month_start_in_range(date_col: Column, month_range: MonthRange) -> Column:
    """Check whether a date is the first day of a month in the range."""
    condition = (dayofmonth(date_col) == 1) & (
        date_col >= lit(month_range.start.replace(day=1))
    )
    return (
        condition
        if month_range.end is None
        else condition & (date_col <= lit(month_range.end))
    )


def filter_by_snapshot_dates(
    df: DataFrame, dates: Sequence[date] | MonthRange
) -> DataFrame:
    """Keep rows whose ``snapshot_date``, as a string or date, exactly matches one of ``dates``."""
    if isinstance(dates, MonthRange):
        typed = enforce_schema(df, {"snapshot_date": "date"})
        return typed.filter(is_month_start_in_range(col("snapshot_date"), dates))
    if dict(df.dtypes)["snapshot_date"] == "date":
        return df.filter(is_in_dates("snapshot_date", dates))
    filtered = df.filter(text_matches_dates("snapshot_date", dates))
    return filtered.withColumn("snapshot_date", col("snapshot_date").try_cast("date"))


def collect_distinct_dates(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Return a column's sorted distinct non-null dates. Low cardinality makes this safe to collect."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def compute_date_coverage(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the ``row_count`` for each date, with ``is_missing`` set where it is 0."""
    actual = (
        filter_by_snapshot_dates(df, dates)
        .groupBy("snapshot_date")
        .agg(count("*").alias("rows"))
    )
    expected = date_spine(df.sparkSession, dates).withColumn("rows", lit(0))
    return (
        actual.unionByName(expected)
        .groupBy("snapshot_date")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("is_missing", col("row_count") == 0)
    )
