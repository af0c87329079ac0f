"""Backfill the full datamart for a range of months, resuming from an interrupted run."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit

from loanmart.operators.snapshots import compute_date_coverage, date_spine
from loanmart.plans import stages
from loanmart.runtime import run_concurrently
from loanmart.schemas import ATTRIBUTES, FINANCIALS, LEDGER
from loanmart.settings import (
    DEFAULT_LABEL,
    FIRST_MONTH,
    LAST_MONTH,
    LabelDefinition,
    month_starts,
)
from loanmart.sources.datamart import Datamart
from loanmart.sources.extracts import read_extract, union_by_name
from loanmart.sources.files import StoragePath
from loanmart.sources.tables import SnapshotTable, Table, WriteReport

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractPaths:
    """Paths of the three source extracts."""

    ledger: str
    attributes: str
    financials: str


class BackfillJournal:
    """Checkpoint file that tracks the output directories completed by an unfinished backfill.

    A directory is complete only if it was recorded after its write committed, by a run with the
    same arguments and sources, and its signature has not changed since. A partition that was
    partially written, or later overwritten by another job, is therefore always rebuilt.
    """

    def __init__(self, mart: Datamart, run_key: str):
        self._spark = mart.spark
        self._file = StoragePath(mart.spark, f"{mart.root}/_backfill/journal.json")
        self._run = run_key
        self._lock = threading.Lock()
        try:
            runs = json.loads(self._file.first_line() or "{}")
        except json.JSONDecodeError:
            runs = {"unreadable": {}}
        self._complete = runs.get(run_key, {})
        self.follows_stopped_run = bool(runs)

    def is_complete(self, path: str) -> bool:
        return path in self._complete and self._complete[path] == self._signature(path)

    def record(self, paths: Sequence[str]) -> None:
        signatures = {path: self._signature(path) for path in paths}
        with self._lock:
            self._complete.update(signatures)
            self._file.write_line(json.dumps({self._run: self._complete}))

    def close(self) -> None:
        """Clear the journal so that the next run starts from scratch."""
        self._complete = {}
        self._file.write_line("{}")

    def _signature(self, path: str) -> str | None:
        return StoragePath(self._spark, path).signature()


class Backfill:
    """Build all seven tables from the three extracts, scanning each extract once.

    The sources and their columns are validated before anything is written. Silver loans and labels
    are committed in batches of ``months_per_step`` months (a single batch by default); smaller
    batches lose less work on interruption. Partitions for months with no ledger rows are left
    untouched.
    """

    def __init__(
        self,
        mart: Datamart,
        sources: ExtractPaths,
        start: date = FIRST_MONTH,
        end: date = LAST_MONTH,
        definition: LabelDefinition = DEFAULT_LABEL,
        months_per_step: int | None = None,
    ):
        if months_per_step is not None and months_per_step < 1:
            raise ValueError("months_per_step must be at least 1")
        self.mart = mart
        self.dates = month_starts(start, end)
        self.definition = definition
        self.months_per_step = months_per_step
        self.reports: list[WriteReport] = []
        self._ledger = read_extract(mart.spark, sources.ledger, LEDGER)
        self._attributes = read_extract(mart.spark, sources.attributes, ATTRIBUTES)
        self._financials = read_extract(mart.spark, sources.financials, FINANCIALS)
        signatures = {
            path: StoragePath(mart.spark, path).signature() for path in astuple(sources)
        }
        self._journal = BackfillJournal(
            mart, f"{start} to {end}, {definition.name}, from {signatures}"
        )

    def run(self) -> DataFrame:
        """Run ``build`` and return ``count_stored_rows`` for the date range."""
        self.build()
        return count_stored_rows(self.mart, self.dates)

    def build(self) -> None:
        """Write all incomplete outputs, running the loan and customer stages concurrently."""
        run_concurrently(
            self.mart.spark, self._run_loan_stages, self._run_customer_stages
        )
        self._journal.close()

    def land_loans(self) -> None:
        def ingest(dates: Sequence[date]) -> WriteReport:
            # Register the run first, so an interruption right after the write is still detected.
            self._journal.record([])
            report = stages.land_loans(self.mart, self._ledger, dates)
            self._keep_built(report.dates_without_rows)
            return report

        self._build_snapshots(self.mart.bronze_loans, ingest, self.dates)

    def land_customers(self) -> None:
        mart = self.mart
        self._build(
            mart.bronze_attributes,
            lambda: stages.ingest_attributes(mart, self._attributes),
        )
        self._build(
            mart.bronze_financials,
            lambda: stages.land_financials(mart, self._financials),
        )

    def build_silver_loans(self, dates: Sequence[date]) -> None:
        stage = partial(stages.build_silver_loans, self.mart)
        self._build_snapshots(self.mart.silver_loans, stage, dates)

    def build_gold_labels(self, dates: Sequence[date]) -> None:
        stage = partial(stages.build_gold_labels, self.mart, definition=self.definition)
        self._build_snapshots(self.mart.gold_labels, stage, dates)

    def _keep_built(self, dates: Sequence[date]) -> None:
        """Mark the silver and label partitions for ``dates`` complete, unless they may be stale."""
        if self._journal.follows_stopped_run:
            return
        tables = [self.mart.silver_loans]
        if self.mart.label_definition() == self.definition:
            tables.append(self.mart.gold_labels)
        for table in tables:
            self._journal.record(
                [table.snapshot_path(day) for day in table.stored_dates(dates)]
            )

    def _run_loan_stages(self) -> None:
        self.land_loans()
        batch_size = self.months_per_step or len(self.dates) or 1
        for stage in (self.build_silver_loans, self.build_gold_labels):
            for offset in range(0, len(self.dates), batch_size):
                stage(self.dates[offset : offset + batch_size])

    def _run_customer_stages(self) -> None:
        self.land_customers()
        self._build(
            self.mart.silver_customers, lambda: stages.build_silver_customers(self.mart)
        )
        self._build(
            self.mart.gold_features, lambda: stages.build_gold_features(self.mart)
        )

    def _build(self, table: Table, stage: Callable[[], WriteReport]) -> None:
        if self._journal.is_complete(table.path):
            log.info("%s: kept from the stopped run", table.name)
            return
        self.reports.append(stage())
        self._journal.record([table.path])

    def _build_snapshots(
        self,
        table: SnapshotTable,
        stage: Callable[[Sequence[date]], WriteReport],
        dates: Sequence[date],
    ) -> None:
        pending_dates = [
            day
            for day in dates
            if not self._journal.is_complete(table.snapshot_path(day))
        ]
        if skipped_count := len(dates) - len(pending_dates):
            log.info("%s: %d months kept from earlier runs", table.name, skipped_count)
        if pending_dates:
            self.reports.append(stage(pending_dates))
            self._journal.record([table.snapshot_path(day) for day in pending_dates])


def count_stored_rows(mart: Datamart, dates: Sequence[date]) -> DataFrame:
    """Return row counts per date for loan tables (including zeros) and totals for customer tables."""
    loan_counts = [
        (table, compute_date_coverage(table.for_counting().read(dates), dates))
        for table in mart.loan_tables
    ]
    # A count from Parquet footers is null when there are no rows. Use greatest, because Spark
    # would optimize away a coalesce around a count.
    row_count = greatest(count("*"), lit(0)).alias("row_count")
    customer_counts = [
        (table, table.for_counting().read().agg(row_count))
        for table in mart.customer_tables
    ]
    count_dfs = (
        df.withColumn("table_name", lit(table.name))
        for table, df in loan_counts + customer_counts
    )
    counts_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    return counts_df.select("table_name", "snapshot_date", "row_count")


def compute_monthly_totals(mart: Datamart, dates: Sequence[date]) -> DataFrame:
    """Return each loan layer's row count and the bad label count per date, to reconcile a run."""
    silver_df = mart.silver_loans.for_counting().read(dates)
    layer_dfs = [
        mart.bronze_loans.read(dates).selectExpr("snapshot_date", "1 AS bronze_rows"),
        silver_df.groupBy("snapshot_date").agg(count("*").alias("silver_rows")),
        mart.gold_labels.read(dates).selectExpr(
            "snapshot_date", "1 AS label_rows", "label AS bad_labels"
        ),
    ]
    combined_df = union_by_name([date_spine(mart.spark, dates), *layer_dfs])
    sum_exprs = (F.sum(name).alias(name) for name in combined_df.columns[1:])
    return combined_df.groupBy("snapshot_date").agg(*sum_exprs).fillna(0)
