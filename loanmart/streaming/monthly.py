"""Base class for ledger jobs that process month-start snapshots and report all skipped rows."""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, dayofmonth
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from loanmart.operators.casting import parsed_column
from loanmart.operators.snapshots import is_month_start_in_range
from loanmart.schemas import to_ddl
from loanmart.settings import MonthRange
from loanmart.sources.files import StoragePath
from loanmart.streaming.base import StreamJob

log = logging.getLogger(__name__)

_SKIPPED_ROWS_SCHEMA = dict.fromkeys(
    ["batch_id", "undated", "mid_month", "outside_range"], "bigint"
)
_REPORT_TIMEOUT_SECONDS = 60


class MonthlyStreamJob(StreamJob):
    """A job that processes the month-start snapshots within ``months`` from one raw ledger stream.

    The checkpoint advances past skipped rows permanently, so a long-running job should use an
    open-ended range. A micro-batch that skips rows logs a warning and is recorded in ``left_out``.
    """

    def __init__(self, spark: SparkSession, target: str, months: MonthRange):
        super().__init__(spark, target)
        self.months = months
        self._reported = threading.Event()

    def start(self, ledger: DataFrame, every: str | None = None) -> StreamingQuery:
        snapshot_date = parsed_column("snapshot_date", "date")
        is_month_start = dayofmonth(snapshot_date) == 1
        name = f"{type(self).__name__}_{uuid.uuid4().hex}"
        observed_df = ledger.observe(
            name,
            count_if(snapshot_date.isNull()).alias("undated"),
            count_if(~is_month_start).alias("mid_month"),
            count_if(
                is_month_start & ~is_month_start_in_range(snapshot_date, self.months)
            ).alias("outside_range"),
        )
        self._reported = threading.Event()
        listener = _MetricsListener(
            ledger.sparkSession, name, self._report, self._reported
        )
        ledger.sparkSession.streams.addListener(listener)
        try:
            return self._launch(self._writer(observed_df).queryName(name), every)
        except Exception:
            listener.detach()
            raise

    def catch_up(self, ledger: DataFrame) -> DataFrame:
        output_df = super().catch_up(ledger)
        self._reported.wait(_REPORT_TIMEOUT_SECONDS)
        return output_df

    def left_out(self) -> DataFrame:
        """Return skipped row counts by reason for each micro-batch that skipped rows."""
        table = self._table("left_out", _SKIPPED_ROWS_SCHEMA)
        reader = self.spark.read.schema(to_ddl(_SKIPPED_ROWS_SCHEMA))
        return reader.json(table.path) if table.exists() else table.empty()

    def _report(self, batch_id: int, skipped_counts: dict[str, int]) -> None:
        if any(skipped_counts.values()):
            log.warning(
                "%s: batch %d left out rows: %s", self.target, batch_id, skipped_counts
            )
            report_path = StoragePath(
                self.spark, f"{self.target}/left_out/{batch_id}.json"
            )
            report_path.write_line(json.dumps({"batch_id": batch_id} | skipped_counts))


class _MetricsListener(StreamingQueryListener):
    """Forwards observed metrics ``name`` to a callback until the query of that name terminates."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        on_metrics: Callable[[int, dict[str, int]], None],
        terminated: threading.Event,
    ):
        self._streams = spark.streams
        self._name = name
        self._report = on_metrics
        self._ended = terminated
        self._run_id = None

    def detach(self) -> None:
        self._streams.removeListener(self)
        self._ended.set()

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if metrics := event.progress.observedMetrics.get(self._name):
            self._report(event.progress.batchId, metrics.asDict())

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self.detach()
