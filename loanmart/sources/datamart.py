"""Directory layout of the datamart."""

from __future__ import annotations

from pyspark.sql import SparkSession

from loanmart import schemas
from loanmart.settings import LabelDefinition
from loanmart.sources.files import StoragePath
from loanmart.sources.tables import SnapshotTable, Table


class Datamart:
    """The tables stored under one root directory, at ``<root>/<layer>/<table>``.

    Bronze stores the raw extracts as CSV, silver holds typed and cleaned rows, and gold holds
    model inputs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

        def table(cls, name, schema, **options):
            return cls(
                spark,
                name,
                f"{self.root}/{name.replace('_', '/', 1)}",
                schema,
                **options,
            )

        self.bronze_loans = table(
            SnapshotTable, "bronze_loans", schemas.BRONZE_LOANS, format="csv"
        )
        self.bronze_attributes = table(
            Table,
            "bronze_attributes",
            schemas.to_string_schema(schemas.ATTRIBUTES),
            format="csv",
        )
        self.bronze_financials = table(
            Table,
            "bronze_financials",
            schemas.to_string_schema(schemas.FINANCIALS),
            format="csv",
        )
        self.silver_loans = table(SnapshotTable, "silver_loans", schemas.SILVER_LOANS)
        self.silver_customers = table(
            Table, "silver_customers", schemas.SILVER_CUSTOMERS
        )
        self.gold_labels = table(SnapshotTable, "gold_labels", schemas.GOLD_LABELS)
        self.gold_features = table(Table, "gold_features", schemas.GOLD_FEATURES)
        # Not part of a backfill: dated features, updated incrementally from a feed.
        self.gold_dated_features = table(
            SnapshotTable,
            "gold_dated_features",
            schemas.DATED_RECORDS
            | schemas.MESSAGE_METADATA
            | {"snapshot_month": "date"},
            date_column="snapshot_month",
        )
        # Also not part of a backfill: the current training set and its initial baseline.
        training_schema = schemas.LABELED_FEATURES
        self.gold_training = table(
            Table, "gold_training", training_schema | {"change_kind": "string"}
        )
        self.gold_training_baseline = table(
            Table, "gold_training_baseline", training_schema
        )

    @property
    def loan_tables(self) -> list[SnapshotTable]:
        return [self.bronze_loans, self.silver_loans, self.gold_labels]

    @property
    def customer_tables(self) -> list[Table]:
        return [
            self.bronze_attributes,
            self.bronze_financials,
            self.silver_customers,
            self.gold_features,
        ]

    def label_definition(self) -> LabelDefinition | None:
        """Return the definition used by the last label build, even if it produced no labels."""
        name = self._note(self.gold_labels, "definition").first_line()
        return LabelDefinition.from_name(name) if name else None

    def note_label_definition(self, definition: LabelDefinition) -> None:
        self._note(self.gold_labels, "definition").write_line(definition.name)

    def has_current_dated_features(self) -> bool:
        """Check that the dated features exist and were seeded from the current silver customers."""
        source_version = self._note(self.gold_dated_features, "source").first_line()
        return source_version == self._customers_version()

    def note_dated_features_current(self) -> None:
        self._note(self.gold_dated_features, "source").write_line(
            self._customers_version()
        )

    def _customers_version(self) -> str:
        return StoragePath(self.spark, self.silver_customers.path).signature() or "none"

    def _note(self, table: Table, name: str) -> StoragePath:
        """Return the path of a table's single-line metadata file, which Spark readers ignore."""
        return StoragePath(self.spark, f"{table.path}/_notes/{name}.txt")
