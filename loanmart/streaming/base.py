"""Shared building blocks for streaming jobs: sources, exactly-once sinks and query startup.

No job sets a watermark, because a lender cannot drop late rows or double-count rows that are
redelivered much later. State is therefore kept on disk, in RocksDB or in persisted tables, and
never on the executor heap.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanmart.operators.skew import partition_salt
from loanmart.runtime import apply_defaults
from loanmart.schemas import Schema, to_ddl
from loanmart.sources.files import StoragePath, escape_glob
from loanmart.sources.tables import Table

# Caps the micro-batch size, which limits how much work is redone after a failure.
MAX_BYTES_PER_BATCH = 256 * 2**30

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"nothing to stream at {path}")
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source only accepts a single file as a glob, so the name is passed as one.
    escaped_name = escape_glob(name)
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # With the default maxFileAge, a file copied in with a week-old timestamp would be ignored.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{escaped_name}}}"
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row seen across all micro-batches.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one
    task. To avoid that skew, rows are first deduplicated with a salt based on the input partition.
    """
    salted = stream.select("*", partition_salt())
    return (
        salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(list(keys))
    )


def append_batch_idempotently(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a table. A replayed batch overwrites its own partition."""
    batch_df.write.parquet(f"{path}/batch_id={batch_id}", mode="overwrite")


def overwrite_each_batch(aggregate_df: DataFrame, table: Table) -> DataStreamWriter:
    """Return a writer that overwrites ``table`` with a small aggregate after every micro-batch."""

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df)

    return aggregate_df.writeStream.outputMode("complete").foreachBatch(overwrite_table)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``target``.

    When restarted with the same directory, a job resumes without losing or duplicating input.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output the job has written so far."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and sink."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or ``availableNow`` by default."""
        return self._launch(self._writer(*streams), every)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return ``read()``."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _launch(self, writer: DataStreamWriter, every: str | None) -> StreamingQuery:
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.target}/checkpoint"
        )
        with _use_state_store_defaults(self.spark):
            return writer.start()

    def _each_batch(
        self,
        stream: DataFrame,
        output_mode: str,
        publish: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Return a writer that materializes each micro-batch and passes it to ``publish``.

        Materializing runs the stateful operators only once, however often the batch is read, and
        re-enables adaptive query execution, which Spark disables inside stateful queries.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            path = f"{self.target}/current_batch"
            batch_df.write.parquet(path, mode="overwrite")
            publish(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)

        return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)

    def _table(self, name: str, schema: Schema) -> Table:
        return Table(self.spark, name, f"{self.target}/{name}", schema)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts."""
    with _QUERY_START_LOCK:
        applied_keys = apply_defaults(spark, _STATE_STORE_DEFAULTS)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
