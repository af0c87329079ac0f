"""Upsert rows into a date-partitioned Parquet table, rewriting only the affected partitions.

Plain Parquet has no transactions, so a failure during a partition overwrite can lose existing
rows. The new data is therefore written first to a staging directory that readers ignore.
``recover_pending_upsert`` publishes any data left staged by an interrupted run.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanmart.operators.dedupe import upsert_by_key
from loanmart.operators.prefilter import split_by_bloom_filter
from loanmart.operators.snapshots import collect_distinct_dates
from loanmart.runtime import write_and_reload
from loanmart.sources.files import StoragePath
from loanmart.sources.tables import SnapshotTable, WriteReport, get_parquet_options


def upsert(
    table: SnapshotTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    replaced: DataFrame | None = None,
) -> WriteReport:
    """Insert ``updates_df``, replacing all existing rows with matching keys.

    ``replaced`` holds the keys and dates to remove and defaults to ``updates_df``. Pass it when a
    key is deleted or moves to another date; it must include every date in ``updates_df``.
    Both DataFrames are evaluated more than once and must not read from the target table.
    """
    recover_pending_upsert(table)
    replaced = updates_df if replaced is None else replaced
    dates = collect_distinct_dates(replaced, table.date_column)
    if not table.stored_dates(dates):
        return table.replace_snapshots(updates_df, dates)

    existing_df = table.read(dates, extra_columns=True)
    # Most rows are unchanged and already clustered by date, so they can skip the shuffle.
    candidates_df, unchanged_df = split_by_bloom_filter(existing_df, replaced, keys)
    upserted_df = table.cluster(
        upsert_by_key(candidates_df, updates_df, keys, replaced)
    )
    merged_df = upserted_df.unionByName(unchanged_df, allowMissingColumns=True)
    staged_df = write_and_reload(
        merged_df, _staged_rows_path(table), **get_parquet_options(table.spark)
    )
    _staged_dates_path(table).write_line(json.dumps([day.isoformat() for day in dates]))
    report = _publish(table, staged_df, dates)
    # Truncate the staging data to free storage.
    write_and_reload(table.empty(), _staged_rows_path(table))
    return report


def recover_pending_upsert(table: SnapshotTable) -> None:
    """Complete an upsert interrupted while publishing. Call this before any read-modify-write."""
    try:
        pending_dates = json.loads(_staged_dates_path(table).first_line() or "[]")
    except json.JSONDecodeError:
        # The date list can only be partially written before publishing starts or after it ends.
        return
    if pending_dates:
        staged_df = table.spark.read.parquet(_staged_rows_path(table))
        _publish(table, staged_df, [date.fromisoformat(day) for day in pending_dates])


def _publish(
    table: SnapshotTable, staged_df: DataFrame, dates: list[date]
) -> WriteReport:
    report = table.replace_snapshots(
        staged_df, dates, even_if_empty=dates, clustered=True
    )
    _staged_dates_path(table).write_line("[]")
    return report


def _staged_rows_path(table: SnapshotTable) -> str:
    return f"{table.path}/_upsert/rows"


def _staged_dates_path(table: SnapshotTable) -> StoragePath:
    return StoragePath(table.spark, f"{table.path}/_upsert/dates.json")
