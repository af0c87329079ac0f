"""Streaming jobs for raw ledger rows, which may arrive out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_if,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from loanmart.analytics.portfolio import bad_rate_by_mob
from loanmart.functions.delinquency import is_bad
from loanmart.operators.loans import DEDUP_ORDER, to_loan_months, to_silver_loans
from loanmart.schemas import SILVER_LOANS, to_ddl
from loanmart.settings import BAD_DPD, COMPLETED_BEFORE, MonthRange
from loanmart.streaming.base import overwrite_each_batch
from loanmart.streaming.batch_log import BatchLog
from loanmart.streaming.monthly import MonthlyStreamJob


class LiveBadRateCurve(MonthlyStreamJob):
    """Overwrites the bad-rate curve table after every micro-batch."""

    SCHEMA = {
        "mob": "int",
        "loan_rows": "bigint",
        "bad_rows": "bigint",
        "bad_rate": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        months: MonthRange,
        dpd: int = BAD_DPD,
        started_before: date = COMPLETED_BEFORE,
    ):
        super().__init__(spark, target, months)
        self.dpd = dpd
        self.started_before = started_before
        self.table = self._table("bad_rate_curve", self.SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read_or_empty()

    def _writer(self, ledger: DataFrame) -> DataStreamWriter:
        curve = bad_rate_by_mob(
            to_silver_loans(ledger, self.months), self.dpd, self.started_before
        )
        return overwrite_each_batch(curve, self.table)


class LoanStatusTable(MonthlyStreamJob):
    """Maintains one current status row per loan.

    Each stored row also holds the deduplicated record for each of the loan's months. That is
    enough to resolve late or conflicting rows, so the table is the job's only state. Each
    micro-batch looks up and upserts only the loans it contains.
    """

    STATUS = {
        "loan_id": "string",
        "customer_id": "string",
        "last_snapshot_date": "date",
        "mob": "int",
        "dpd": "int",
        "balance": "float",
        "months_seen": "int",
        "bad_months": "int",
        "first_bad_date": "date",
    }
    MONTH = {
        name: SILVER_LOANS[name] for name in ["snapshot_date", *DEDUP_ORDER, "dpd"]
    }

    def __init__(
        self, spark: SparkSession, target: str, months: MonthRange, dpd: int = BAD_DPD
    ):
        super().__init__(spark, target, months)
        self.dpd = dpd
        history_schema = {"months": f"array<struct<{to_ddl(self.MONTH)}>>"}
        table = self._table("loan_status", self.STATUS | history_schema)
        self.changes = BatchLog(table, ["loan_id"], latest_only=True)

    def read(self) -> DataFrame:
        return self.changes.read().drop("months")

    def _writer(self, ledger: DataFrame) -> DataStreamWriter:
        silver_df = to_silver_loans(ledger, self.months).select("loan_id", *self.MONTH)
        return self._each_batch(silver_df, "append", self._publish)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.changes.earlier_rows(batch_df, batch_id).select(
            "loan_id", inline("months")
        )
        self.changes.append(self._summarize(batch_df.unionByName(history_df)), batch_id)

    def _summarize(self, df: DataFrame) -> DataFrame:
        # Each loan's list is bounded at one entry per calendar month. Partial aggregation would
        # not shrink the data, so the rows are shuffled before aggregating.
        loan_months = to_loan_months(df).repartition("loan_id")
        is_bad_month = is_bad(self.dpd)
        loans = loan_months.groupBy("loan_id").agg(
            sort_array(collect_list(struct(*self.MONTH)), asc=False).alias("months"),
            count_if(is_bad_month).cast("int").alias("bad_months"),
            F.min(when(is_bad_month, col("snapshot_date"))).alias("first_bad_date"),
        )
        latest = col("months")[0]
        status_columns = {
            "customer_id": latest.customer_id,
            "last_snapshot_date": latest.snapshot_date,
            "mob": latest.installment_num,
            "dpd": latest.dpd,
            "balance": latest.balance,
            "months_seen": array_size("months"),
        }
        return loans.withColumns(status_columns)
