"""Streaming ingestion of uploaded CSV files into the bronze layer."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from loanmart.operators.casting import parsed_column
from loanmart.runtime import run_concurrently
from loanmart.schemas import EXTRACTS, to_string_schema
from loanmart.streaming.base import (
    StreamJob,
    append_batch_idempotently,
    deduplicate_stream,
)
from loanmart.uploads.parsing import scan_uploads
from loanmart.uploads.quarantine import quarantine_uploads

_LINEAGE_SCHEMA = {"upload_id": "bigint", "record_no": "int"}


class UploadIngestion(StreamJob):
    """Appends each distinct file's valid records to its bronze table and quarantines the rest.

    Uploads are deduplicated by target table, file name and content. State holds only their digests.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.quarantine = f"{self.target}/quarantine"
        self.bronze = {
            name: self._table(
                f"bronze/{name}", _LINEAGE_SCHEMA | to_string_schema(schema)
            )
            for name, schema in EXTRACTS.items()
        }

    def read(self) -> DataFrame:
        """Return counts of ingested records and source files by table and snapshot date."""
        bronze_dfs = (
            table.read_or_empty().select(
                lit(name).alias("target_table"),
                parsed_column("snapshot_date", "date").alias("snapshot_date"),
                "upload_id",
            )
            for name, table in self.bronze.items()
        )
        return (
            reduce(DataFrame.union, bronze_dfs)
            .groupBy("target_table", "snapshot_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("upload_id").alias("file_count"),
            )
        )

    def _writer(self, uploads: DataFrame) -> DataStreamWriter:
        dedup_key = struct(
            "target_table", "file_name", sha2("csv_text", 256).alias("text")
        )
        hashed_df = uploads.withColumn("digest", unhex(sha2(to_json(dedup_key), 256)))
        return self._each_batch(
            deduplicate_stream(hashed_df, ["digest"]), "append", self._publish
        )

    def _publish(self, uploads: DataFrame, batch_id: int) -> None:
        def write_bronze(name: str) -> None:
            records = scan_uploads(
                uploads.filter(col("target_table") == name), list(EXTRACTS[name])
            )
            append_batch_idempotently(
                records.drop("target_table"), self.bronze[name].path, batch_id
            )

        run_concurrently(
            self.spark,
            partial(
                quarantine_uploads, uploads, self.quarantine, f"batch_id={batch_id}"
            ),
            *(partial(write_bronze, name) for name in self.bronze),
        )
