"""Streaming jobs for the ledger feed, which delivers messages at least once and in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from loanmart.functions.dates import utc_date
from loanmart.functions.delinquency import default_flag, is_bad
from loanmart.operators.casting import parsed_column
from loanmart.operators.dedupe import MESSAGE_ORDER
from loanmart.operators.labels import with_features_as_of
from loanmart.operators.loans import to_silver_loans
from loanmart.plans.updates import parse_ledger_feed
from loanmart.runtime import materialize, run_concurrently
from loanmart.schemas import FEATURES, GOLD_LABELS, LOAN_MONTH_KEY, SILVER_LOANS
from loanmart.settings import BAD_DPD, DEFAULT_LABEL, LabelDefinition, MonthRange
from loanmart.sources.keyed import cluster_by_key, lookup_by_keys
from loanmart.streaming.base import (
    StreamJob,
    append_batch_idempotently,
    deduplicate_stream,
    overwrite_each_batch,
)
from loanmart.streaming.batch_log import BatchLog
from loanmart.streaming.monthly import MonthlyStreamJob

_MESSAGE_ID_SCHEMA = {"message_id": "bigint"}
_MESSAGES_PER_FILE = 2_000_000


class SilverLoanLog(MonthlyStreamJob):
    """Appends each message exactly once to a silver table partitioned by snapshot date."""

    def __init__(self, spark: SparkSession, target: str, months: MonthRange):
        super().__init__(spark, target, months)
        self.table = self._table("silver_loans", _MESSAGE_ID_SCHEMA | SILVER_LOANS)

    def read(self) -> DataFrame:
        return self.table.read_or_empty()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        silver_df = to_silver_loans(feed, self.months).select(*self.table.schema)
        # IDs are unique after deduplication, so ID ranges split a large date into bounded files.
        id_bucket = expr(f"message_id DIV {_MESSAGES_PER_FILE}")
        deduplicated_df = deduplicate_stream(silver_df, ["message_id"]).repartition(
            "snapshot_date", id_bucket
        )
        writer = deduplicated_df.writeStream.format("parquet").partitionBy(
            "snapshot_date"
        )
        return writer.option("path", self.table.path)


class LiveLabelStore(MonthlyStreamJob):
    """Inserts, updates and deletes labels as the latest message per loan and month changes.

    The state keeps the latest message even if it yields no label, so a superseded message that
    arrives late cannot restore a deleted label. Each micro-batch writes only its own changes,
    with a delete stored as a tombstone row with a null label.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        months: MonthRange,
        definition: LabelDefinition = DEFAULT_LABEL,
    ):
        super().__init__(spark, target, months)
        self.definition = definition
        table = self._table("labels", GOLD_LABELS | _MESSAGE_ID_SCHEMA)
        self.changes = BatchLog(table, LOAN_MONTH_KEY, latest_only=True)

    def read(self) -> DataFrame:
        return self.changes.read().filter(col("label").isNotNull())

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        latest = F.max(struct(*MESSAGE_ORDER, "customer_id", "mob", "dpd")).alias(
            "latest"
        )
        ever_labeled = bool_or(col("mob") == self.definition.mob).alias("ever_labeled")
        latest_messages = (
            parse_ledger_feed(feed, self.months)
            .groupBy(*LOAN_MONTH_KEY)
            .agg(latest, ever_labeled)
            .filter("ever_labeled")
            .select(*LOAN_MONTH_KEY, "latest.*")
        )
        return self._each_batch(latest_messages, "update", self._publish)

    def _publish(self, latest_messages: DataFrame, batch_id: int) -> None:
        label = when(
            col("mob") == self.definition.mob, default_flag(self.definition.dpd)
        )
        labeled_df = latest_messages.withColumns(
            {"label": label, "label_def": lit(self.definition.name)}
        )
        self.changes.append(labeled_df, batch_id)


class FeedMonitor(StreamJob):
    """Tracks redeliveries, undated messages and late messages, with one row per UTC send date."""

    SCHEMA = {
        "sent_date": "date",
        "deliveries": "bigint",
        "messages": "bigint",
        "undated_messages": "bigint",
        "late_messages": "bigint",
        "max_lag_days": "int",
    }

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = self._table("feed_days", self.SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read_or_empty()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        deliveries = feed.select(
            "message_id",
            utc_date("sent_at").alias("sent_date"),
            parsed_column("snapshot_date", "date").alias("snapshot_date"),
        )
        # Each delivery adds a row with only sent_date; each distinct message also adds a full row.
        combined_df = deduplicate_stream(deliveries, ["message_id"]).unionByName(
            deliveries.select("sent_date"), allowMissingColumns=True
        )
        is_message = col("message_id").isNotNull()
        snapshot_date = col("snapshot_date")
        daily_metrics = combined_df.groupBy("sent_date").agg(
            count_if(~is_message).alias("deliveries"),
            count_if(is_message).alias("messages"),
            count_if(is_message & snapshot_date.isNull()).alias("undated_messages"),
            count_if(snapshot_date < trunc("sent_date", "month")).alias(
                "late_messages"
            ),
            F.max(datediff("sent_date", snapshot_date)).alias("max_lag_days"),
        )
        return overwrite_each_batch(daily_metrics, self.table)


class DefaultAlerts(MonthlyStreamJob):
    """Appends an alert for each message that reports a default not yet in the stored ledger."""

    RISK_FEATURES = ["credit_mix_scale", "debt_to_income_ratio"]
    REPORTED = ["loan_id", "customer_id", "snapshot_date", "dpd", "overdue_amt"]

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        months: MonthRange,
        stored_loans: DataFrame,
        feature_versions: DataFrame,
        dpd: int = BAD_DPD,
    ):
        super().__init__(spark, target, months)
        self.stored_loans = stored_loans
        self.feature_versions = feature_versions
        self.dpd = dpd
        column_types = _MESSAGE_ID_SCHEMA | SILVER_LOANS | FEATURES
        columns = ["message_id", *self.REPORTED, *self.RISK_FEATURES]
        self.table = self._table(
            "alerts", {name: column_types[name] for name in columns}
        )

    def read(self) -> DataFrame:
        return self.table.read_or_empty()

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        # Reduce the static lookup tables and cluster them by join key once per query start.
        versions = self.feature_versions.select(
            "customer_id", "valid_from", *self.RISK_FEATURES
        )
        lookup_tables = run_concurrently(
            self.spark,
            lambda: materialize(cluster_by_key(self._first_defaults(), ["loan_id"])),
            lambda: materialize(cluster_by_key(versions, ["customer_id"])),
        )
        defaults = parse_ledger_feed(feed, self.months).filter(is_bad(self.dpd))
        reported_defaults = deduplicate_stream(
            defaults.select("message_id", *self.REPORTED), ["message_id"]
        )
        return self._each_batch(
            reported_defaults, "append", partial(self._publish, *lookup_tables)
        )

    def _first_defaults(self) -> DataFrame:
        first_default_date = F.min(when(is_bad(self.dpd), col("snapshot_date"))).alias(
            "known_since"
        )
        return (
            self.stored_loans.filter(col("overdue_amt") > 0)
            .groupBy("loan_id")
            .agg(first_default_date)
        )

    def _publish(
        self,
        first_defaults: DataFrame,
        versions: DataFrame,
        reported_defaults: DataFrame,
        batch_id: int,
    ) -> None:
        first_defaults = lookup_by_keys(first_defaults, reported_defaults, ["loan_id"])
        versions = lookup_by_keys(versions, reported_defaults, ["customer_id"])
        is_known = coalesce(col("known_since") <= col("snapshot_date"), lit(False))
        new_defaults = reported_defaults.join(first_defaults, "loan_id", "left").filter(
            ~is_known
        )
        alerts = with_features_as_of(new_defaults, versions, "snapshot_date")
        append_batch_idempotently(
            alerts.select(*self.table.schema), self.table.path, batch_id
        )
