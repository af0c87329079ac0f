"""Tables stored as directories of CSV or Parquet files with a declared schema."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loanmart.runtime import apply_defaults, run_concurrently
from loanmart.schemas import Schema, to_ddl, quoted
from loanmart.sources.extracts import (
    CSV_OPTIONS,
    align_columns,
    create_csv_reader,
    union_by_name,
)
from loanmart.sources.files import StoragePath

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Keeping one writer open per date partition avoids a sort and spill in each task. The setting is
# left on the session because unsetting it would fail a write already planned by another thread.
_PARTITIONED_WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


@dataclass(frozen=True)
class WriteReport:
    """Metrics for one write. Row counts are collected during the write to avoid a second scan."""

    table: str
    row_count: int
    rows_by_date: dict[date, int] = field(default_factory=dict)
    dates_without_rows: list[date] = field(default_factory=list)
    input_rows: dict[str, int] = field(default_factory=dict)

    def __str__(self) -> str:
        lines = [f"{self.table}: {self.row_count} rows"]
        lines += [
            f"  from {name}: {count} rows" for name, count in self.input_rows.items()
        ]
        lines += [f"  {day}: {count} rows" for day, count in self.rows_by_date.items()]
        lines += [f"  {day}: no rows, skipped" for day in self.dates_without_rows]
        return "\n".join(lines)


@dataclass(frozen=True)
class Table:
    """A table that is always read and overwritten in full."""

    spark: SparkSession
    name: str
    path: str
    schema: Schema
    format: str = "parquet"

    def exists(self) -> bool:
        return StoragePath(self.spark, self.path).exists()

    def read(self, *, extra_columns: bool = False) -> DataFrame:
        """Read the declared columns, followed by any undeclared ones if ``extra_columns``."""
        if self.format == "csv":
            if not self.exists():
                raise FileNotFoundError(f"no {self.name} table at {self.path}")
            df = self._read_csv([self.path])
        else:
            df = self._read_parquet([self.path], extra_columns)
        return df if extra_columns else df.select(*self.schema)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.exists() else self.empty()

    def replace(
        self, df: DataFrame, input_rows: Mapping[str, int] | None = None
    ) -> WriteReport:
        """Overwrite the entire table with ``df``, even if it is empty.

        ``input_rows`` holds the row counts of the source tables and is included in the report.
        """
        observation = Observation()
        self._writer(df.observe(observation, F.count("*").alias("n"))).save(self.path)
        return _log_write_report(
            WriteReport(
                self.name, observation.get["n"], input_rows=dict(input_rows or {})
            )
        )

    def with_columns(self, optional_columns: Schema) -> Self:
        """Return this Parquet table with an extended schema; missing columns are read as null."""
        return replace(self, schema={**self.schema, **optional_columns})

    def for_counting(self) -> Self:
        """Return this table with aggregate pushdown enabled, so counts use Parquet footers."""
        if self.format != "parquet":
            return self
        # This requires the DataSource V2 reader. A new session keeps the caller's config unchanged.
        session = self.spark.newSession()
        session.conf.set("spark.sql.sources.useV1SourceList", "")
        session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        return replace(self, spark=session)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        columns = (
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in self.schema.items()
        )
        return self.spark.range(0).selectExpr(*columns).limit(0)

    def _read_parquet(self, paths: Sequence[str], extra_columns: bool) -> DataFrame:
        reader = self.spark.read.options(basePath=self.path, mergeSchema=extra_columns)
        if not extra_columns:
            reader = reader.schema(to_ddl(self.schema))
        return align_columns(reader.parquet(*paths), self.schema, self.path)

    def _read_csv(self, paths: Sequence[str]) -> DataFrame:
        # Files from the same write share a header, but extra columns can differ between writes.
        paths_by_header = defaultdict(list)
        for path in paths:
            paths_by_header[StoragePath(self.spark, path).first_line()].append(path)
        dfs = [
            create_csv_reader(self.spark, header)
            .option("basePath", self.path)
            .load(group_paths)
            for header, group_paths in paths_by_header.items()
            if header is not None
        ]
        aligned_dfs = [align_columns(df, self.schema, self.path) for df in dfs]
        return union_by_name(aligned_dfs or [self.empty()])

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return _create_overwrite_writer(df, self.format)


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A date-partitioned table whose partitions can be read and overwritten individually."""

    date_column: str = "snapshot_date"

    def snapshot_path(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day.isoformat()}"

    def stored_dates(self, dates: Iterable[date] | None = None) -> list[date]:
        """Return the existing partition dates in sorted order, restricted to ``dates`` if given."""
        prefix = f"{self.date_column}="
        names = StoragePath(self.spark, self.path).child_names()
        values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        existing = {
            date.fromisoformat(value) for value in values if value != _NULL_PARTITION
        }
        return sorted(existing if dates is None else existing.intersection(dates))

    def read(
        self, dates: Iterable[date] | None = None, *, extra_columns: bool = False
    ) -> DataFrame:
        """Read all partitions, or only those for ``dates`` without listing files in the others.

        A full read raises an error if the table does not exist. Missing dates are ignored.
        """
        if dates is None and not self.exists():
            raise FileNotFoundError(f"no {self.name} table at {self.path}")
        if dates is None and self.format == "parquet":
            return self._read_parquet(
                [self.path], extra_columns and bool(self.stored_dates())
            )
        paths = [self.snapshot_path(day) for day in self.stored_dates(dates)]
        if not paths:
            return self.empty()
        if self.format == "parquet":
            return self._read_parquet(paths, extra_columns)
        df = self._read_csv(paths)
        return df if extra_columns else df.select(*self.schema)

    def has_column(self, name: str, dates: Iterable[date]) -> bool:
        """Check whether any file in these partitions has the column, without scanning rows."""
        return name.lower() in map(
            str.lower, self.read(dates, extra_columns=True).columns
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by date for evenly sized files, splitting large partitions across tasks."""
        return df.hint("rebalance", self.date_column)

    def replace(
        self, df: DataFrame, input_rows: Mapping[str, int] | None = None
    ) -> WriteReport:
        return super().replace(self.cluster(df), input_rows)

    def replace_snapshots(
        self,
        df: DataFrame,
        dates: Sequence[date],
        *,
        even_if_empty: Iterable[date] = (),
        clustered: bool = False,
    ) -> WriteReport:
        """Overwrite the partitions present in ``df`` in one job, leaving all others unchanged.

        Every date in ``df`` must be in ``dates``. A date with no rows keeps its existing partition
        and is reported as skipped, unless it is in ``even_if_empty``, in which case it is written
        as an empty partition.

        Set ``clustered`` to skip the shuffle in ``cluster``, e.g. when ``df`` was read from
        another date-partitioned table.
        """
        counts = dict.fromkeys(dates, 0)
        if counts:
            if not clustered:
                df = self.cluster(df)
            observation = Observation()
            # approx_top_k is exact here because the sketch has a counter for every date.
            count_expr = expr(
                f"approx_top_k({self.date_column}, {len(counts)}, {2 * len(counts)})"
            )
            self._writer(
                df.observe(observation, count_expr.alias("tally")), "dynamic"
            ).save(self.path)
            counts.update(map(tuple, observation.get["tally"]))
        empty_dates = {day for day in even_if_empty if not counts.get(day)}
        self.clear_snapshots(empty_dates)
        written = {
            day: count for day, count in counts.items() if count or day in empty_dates
        }
        skipped = [day for day in counts if day not in written]
        return _log_write_report(
            WriteReport(self.name, sum(written.values()), written, skipped)
        )

    def clear_snapshots(self, dates: Iterable[date]) -> None:
        """Write empty partitions for these dates, which dynamic partition overwrite cannot do."""

        def clear_partition(day: date) -> None:
            empty_df = self.empty().drop(self.date_column)
            _create_overwrite_writer(empty_df, self.format).save(
                self.snapshot_path(day)
            )

        run_concurrently(self.spark, *(partial(clear_partition, day) for day in dates))

    def _writer(self, df: DataFrame, overwrite_mode: str = "static") -> DataFrameWriter:
        apply_defaults(df.sparkSession, _PARTITIONED_WRITE_DEFAULTS)
        writer = super()._writer(df).partitionBy(self.date_column)
        return writer.option("partitionOverwriteMode", overwrite_mode)

    def _read_csv(self, paths: Sequence[str]) -> DataFrame:
        df = super()._read_csv(paths)
        return df.withColumn(self.date_column, col(self.date_column).cast("date"))


def get_parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return Parquet write options, using Zstandard unless the session configures a codec."""
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    }


def _create_overwrite_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    options = (
        CSV_OPTIONS if file_format == "csv" else get_parquet_options(df.sparkSession)
    )
    return df.write.format(file_format).options(**options).mode("overwrite")


def _log_write_report(report: WriteReport) -> WriteReport:
    log.info("%s", report)
    return report
