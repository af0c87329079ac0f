"""Streaming join of customer attribute and financial records into feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from loanmart.operators import customers
from loanmart.operators.skew import skew_join
from loanmart.runtime import write_and_reload
from loanmart.schemas import CUSTOMER_KEY, DATED_FEATURES
from loanmart.streaming.base import StreamJob, append_batch_idempotently
from loanmart.streaming.batch_log import BatchLog


class CustomerFeatureLog(StreamJob):
    """Appends a feature row for each attribute and financial record pair, by customer and date.

    A record's match can arrive arbitrarily late, and more matches may follow. Spark's stream-stream
    join would keep both tables in state indefinitely and process a hot key in a single task.
    Instead, incoming records are logged to Parquet by key, and each micro-batch looks up only the
    logged records for its own keys. Names and national ID numbers are never stored.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.table = self._table("customer_features", DATED_FEATURES)
        arrivals_table = self._table(
            "arrivals", DATED_FEATURES | {"is_attribute": "boolean"}
        )
        self.arrivals = BatchLog(arrivals_table, CUSTOMER_KEY, latest_only=False)

    def read(self) -> DataFrame:
        return self.table.read_or_empty()

    def _writer(self, attributes: DataFrame, financials: DataFrame) -> DataStreamWriter:
        ages = _select_age(customers.to_attribute_records(attributes))
        financial_features = _select_financial_features(
            customers.to_financial_records(financials)
        )
        records = ages.withColumn("is_attribute", lit(True)).unionByName(
            financial_features.withColumn("is_attribute", lit(False)),
            allowMissingColumns=True,
        )
        return self._each_batch(
            customers.filter_valid_customer_keys(records), "append", self._publish
        )

    def _publish(self, new_df: DataFrame, batch_id: int) -> None:
        earlier_df = write_and_reload(
            self.arrivals.earlier_rows(new_df, batch_id),
            f"{self.target}/current_matches",
        )
        # A single join covers both cases: new attributes with all financials, and earlier
        # attributes with new financials.
        attributes = _with_pairing("new", new_df).unionByName(
            _with_pairing("earlier", earlier_df)
        )
        financials = _with_pairing("new", new_df.unionByName(earlier_df)).unionByName(
            _with_pairing("earlier", new_df)
        )
        joined_df = skew_join(
            _select_age(attributes.filter("is_attribute"), "pairing"),
            _select_financial_features(
                financials.filter("NOT is_attribute"), "pairing"
            ),
            [*CUSTOMER_KEY, "pairing"],
        )
        append_batch_idempotently(joined_df.drop("pairing"), self.table.path, batch_id)
        self.arrivals.append(new_df, batch_id)


def _select_age(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.select(*CUSTOMER_KEY, "age", *extra_columns)


def _select_financial_features(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.select(*CUSTOMER_KEY, *customers.FINANCIAL_FEATURES, *extra_columns)


def _with_pairing(pairing: str, records: DataFrame) -> DataFrame:
    return records.withColumn("pairing", lit(pairing))
