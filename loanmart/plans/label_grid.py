"""A label store for multiple loan default definitions, partitioned by definition and date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, concat_ws

from loanmart.operators.labels import to_label_grid
from loanmart.operators.snapshots import filter_by_snapshot_dates
from loanmart.schemas import GOLD_LABELS
from loanmart.settings import CANDIDATE_LABELS, LabelDefinition
from loanmart.sources.tables import SnapshotTable, Table

_PARTITION_COLUMNS = ["label_def", "snapshot_date"]
_STORED_SCHEMA = {
    name: dtype for name, dtype in GOLD_LABELS.items() if name != "label_def"
}


@dataclass(frozen=True)
class LabelGrid:
    """Label table partitioned as ``<path>/label_def=<definition>/snapshot_date=<date>``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return Table(self.spark, "label_grid", self.path, GOLD_LABELS).read()

    def rebuild(
        self,
        loans_df: DataFrame,
        dates: Sequence[date],
        definitions: Sequence[LabelDefinition] = CANDIDATE_LABELS,
    ) -> None:
        """Overwrite the partitions for ``definitions`` and ``dates`` in one scan of silver loans.

        All other partitions are left untouched.
        """
        observation = Observation()
        (
            to_label_grid(filter_by_snapshot_dates(loans_df, dates), definitions)
            .hint("rebalance", *_PARTITION_COLUMNS)
            .observe(
                observation,
                collect_set(concat_ws(" ", *_PARTITION_COLUMNS)).alias("folders"),
            )
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=_PARTITION_COLUMNS)
        )
        written_partitions = set(observation.get["folders"])
        for name in (definition.name for definition in definitions):
            table = SnapshotTable(
                self.spark, name, f"{self.path}/label_def={name}", _STORED_SCHEMA
            )
            table.clear_snapshots(
                day
                for day in table.stored_dates(dates)
                if f"{name} {day}" not in written_partitions
            )
