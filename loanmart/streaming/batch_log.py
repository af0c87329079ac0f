"""A log-structured table whose append cost scales with the micro-batch size, not the table size.

Each batch is written as a separate run. Runs are compacted in tiers, like carries in a base-8
counter: every 8th batch is merged with the seven preceding runs, every 64th also with the seven
runs of the next level, and so on. A row is therefore rewritten once per eightfold growth of the
table, and readers open only a few directories.

A run only overwrites a directory whose rows were compacted into another run by an earlier,
committed batch. A replayed batch therefore still finds all the data its first attempt read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from loanmart.operators.dedupe import greatest_per_key
from loanmart.schemas import to_ddl
from loanmart.sources.files import StoragePath
from loanmart.sources.keyed import BUCKET_COLUMN, cluster_by_key, lookup_by_keys
from loanmart.sources.tables import Table

_RUNS_PER_MERGE = 8


@dataclass(frozen=True)
class BatchLog:
    """A log of micro-batches with lookup by ``keys``. With ``latest_only``, appends are upserts."""

    table: Table
    keys: Sequence[str]
    latest_only: bool

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch. Every batch must be appended, in order; the latest may be replayed."""
        runs_before = self._runs(batch_id)
        runs_after = self._runs(batch_id + 1)
        rows = rows.select(
            *self.table.schema, lit(batch_id).cast("long").alias("batch_id")
        )
        if runs_to_merge := runs_before - runs_after:
            rows = self._resolved(
                rows.unionByName(self._scan(runs_to_merge).drop(BUCKET_COLUMN))
            )
        (run_path,) = runs_after - runs_before
        cluster_by_key(rows, self.keys).write.parquet(run_path, mode="overwrite")
        self._seal(run_path).write_line(str(batch_id + 1))

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        dir_names = StoragePath(self.table.spark, self.table.path).child_names()
        batch_counts = (
            self._seal(f"{self.table.path}/{name}").first_line() for name in dir_names
        )
        run_paths = self._runs(max(map(int, filter(None, batch_counts)), default=0))
        rows = self._scan(run_paths)
        return (self._resolved(rows) if len(run_paths) > 1 else rows).select(
            *self.table.schema
        )

    def earlier_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows from previous batches that match the keys in ``batch``."""
        if not (run_paths := self._runs(batch_id)):
            return self.table.empty()
        rows = lookup_by_keys(self._scan(run_paths), batch, self.keys)
        return self._resolved(rows).select(*self.table.schema)

    def _runs(self, num_batches: int) -> set[str]:
        """Return the paths of the runs that hold the first ``num_batches`` batches."""
        run_paths, level = set(), 0
        while num_batches:
            num_batches, num_runs = divmod(num_batches, _RUNS_PER_MERGE)
            run_paths |= {
                f"{self.table.path}/run-{level}-{slot}" for slot in range(num_runs)
            }
            level += 1
        return run_paths

    def _scan(self, run_paths: set[str]) -> DataFrame:
        run_table = self.table.with_columns(
            {"batch_id": "bigint", BUCKET_COLUMN: "int"}
        )
        reader = run_table.spark.read.schema(to_ddl(run_table.schema))
        return reader.parquet(*sorted(run_paths)) if run_paths else run_table.empty()

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return (
            greatest_per_key(rows, self.keys, ["batch_id"])
            if self.latest_only
            else rows
        )

    def _seal(self, run_path: str) -> StoragePath:
        """Return the run's commit marker, which is written last and holds the total batch count."""
        return StoragePath(self.table.spark, f"{run_path}/_sealed/batches.json")
