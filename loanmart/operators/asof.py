"""Point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, col, last, struct

from loanmart.operators.skew import hash_salt


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_date_col: str,
    version_date_col: str,
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each event to the latest version of its key on or before the event date.

    Events with no matching version, or with a null key or date, are kept with null version
    columns. ``versions`` must be unique by key and date, and share only the key with ``events``.

    A range join would compare all of a key's events with all of its versions in one task.
    Instead, the distinct lookup keys are unioned with the versions into a timeline bounded by the
    number of dates, and the versions are forward-filled. The result is joined back on key, date
    and a salt, which distributes a hot key's events across tasks.
    """
    join_keys = [key, event_date_col, "_lane"]
    version_cols = [name for name in versions.columns if name != key]
    # Hash every column so that both branches need the same input columns, which lets Spark
    # compute the events' last shuffle once and reuse it.
    salted_events = events.withColumn("_lane", hash_salt(*events.columns))

    dated_versions = versions.filter(col(version_date_col).isNotNull()).select(
        key,
        col(version_date_col).alias(event_date_col),
        struct(*version_cols).alias("_version"),
    )
    timeline = dated_versions.unionByName(
        salted_events.select(*join_keys).distinct(), allowMissingColumns=True
    )
    # Versions have a null salt, so null ordering decides whether same-day versions match.
    same_day_order = (
        asc_nulls_last("_lane") if strictly_before else asc_nulls_first("_lane")
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(event_date_col, same_day_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "_version", last("_version", ignorenulls=True).over(fill_window)
    )
    return salted_events.join(filled, join_keys, "left").select(
        *events.columns, "_version.*"
    )
