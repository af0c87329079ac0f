"""Test that micro-batch cost scales with batch size and that no rows are silently dropped."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from loanmart.operators.loans import to_silver_loans
from loanmart.schemas import RAW_TABLE_SCHEMAS
from loanmart.settings import MonthRange
from loanmart.sources.keyed import cluster_by_key, lookup_by_keys
from loanmart.sources.tables import Table
from loanmart.streaming import batch_log
from loanmart.streaming.base import read_stream
from loanmart.streaming.customers import CustomerFeatureLog
from loanmart.streaming.feed import DefaultAlerts, LiveLabelStore, SilverLoanLog
from loanmart.streaming.ledger import LiveBadRateCurve, LoanStatusTable
from tests.support import (
    add_stream_input_file,
    make_ledger_row,
    measured_work,
    make_raw_df,
    to_sorted_tuples,
)

NUM_STORED_LOANS = 5_000
SMALL_ROW_LIMIT = 50


def make_message(
    message_id: int, loan_number: int, day: str = "2023-07-01", overdue: float = 0
) -> dict:
    message_fields = {
        "message_id": message_id,
        "sent_at": datetime(2025, 1, 1, tzinfo=UTC),
    }
    return (
        make_ledger_row(
            f"L{loan_number}", day, 6, overdue, customer_id=f"C{loan_number}"
        )
        | message_fields
    )


def read_raw_stream(spark, folder: Path, table_name: str = "ledger_feed"):
    return read_stream(
        spark, f"{folder}/{table_name}.parquet", RAW_TABLE_SCHEMAS[table_name]
    )


def alerts(spark, target: str, months: MonthRange) -> DefaultAlerts:
    """Build an alert job whose stored ledger has a default for every loan except the first ten."""
    defaulted_rows = [
        make_message(n, n, overdue=300) for n in range(10, NUM_STORED_LOANS)
    ]
    ledger_df = make_raw_df(spark, "loan_ledger", defaulted_rows)
    customer_versions_df = spark.range(NUM_STORED_LOANS).selectExpr(
        "concat('C', id) AS customer_id",
        "DATE'2023-01-01' AS valid_from",
        "int(id) AS credit_mix_scale",
        "0D AS debt_to_income_ratio",
    )
    return DefaultAlerts(
        spark, target, months, to_silver_loans(ledger_df, months), customer_versions_df
    )


MONTHLY_JOBS = [
    SilverLoanLog,
    LiveLabelStore,
    LiveBadRateCurve,
    LoanStatusTable,
    alerts,
]


@pytest.mark.parametrize("make", MONTHLY_JOBS)
def test_unbounded_job_accepts_future_months(spark, tmp_path, make):
    add_stream_input_file(
        tmp_path,
        "ledger_feed",
        0,
        [make_message(1, 1, f"{date.today().year + 1}-01-01", 300)],
    )
    job = make(spark, f"{tmp_path}/target", MonthRange(date(2023, 1, 1)))
    assert job.catch_up(read_raw_stream(spark, tmp_path)).count() == 1
    assert job.left_out().count() == 0


@pytest.mark.parametrize("make", MONTHLY_JOBS)
def test_bounded_job_reports_excluded_rows(spark, tmp_path, caplog, make):
    days = [
        "2023-07-01",
        "2023-08-01",
        "2023-06-01",
        "2023-09-01",
        "2023-07-02",
        "pending",
        None,
    ]
    add_stream_input_file(
        tmp_path,
        "ledger_feed",
        0,
        [make_message(n, n, day, 300) for n, day in enumerate(days)],
    )
    job = make(
        spark, f"{tmp_path}/target", MonthRange(date(2023, 7, 9), date(2023, 7, 9))
    )
    assert job.catch_up(read_raw_stream(spark, tmp_path)).count() == 1
    assert to_sorted_tuples(
        job.left_out(), "undated", "mid_month", "outside_range"
    ) == [(2, 1, 3)]
    assert "left out rows" in caplog.text


@pytest.mark.parametrize(
    ("make", "changed", "rows"),
    [
        (LiveLabelStore, "label = 1", NUM_STORED_LOANS),
        (LoanStatusTable, "bad_months = 1", NUM_STORED_LOANS),
        (alerts, "credit_mix_scale = 7", 1),
    ],
)
def test_single_message_writes_and_shuffles_few_rows(
    spark, tmp_path, make, changed, rows
):
    add_stream_input_file(
        tmp_path,
        "ledger_feed",
        0,
        [make_message(n, n) for n in range(NUM_STORED_LOANS)],
    )
    job = make(spark, f"{tmp_path}/target", MonthRange())
    query = job.start(read_raw_stream(spark, tmp_path), every="100 milliseconds")
    try:
        query.processAllAvailable()
        with measured_work(spark) as metrics:
            add_stream_input_file(
                tmp_path,
                "ledger_feed",
                1,
                [make_message(NUM_STORED_LOANS, 7, overdue=300)],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        0 < metrics["rows written"] < SMALL_ROW_LIMIT
        and metrics["rows shuffled"] < SMALL_ROW_LIMIT
    )
    assert to_sorted_tuples(job.read().filter(changed), "loan_id") == [("L7",)]
    assert job.read().count() == rows


def test_single_customer_record_joins_only_matching_rows(spark, tmp_path):
    table_names = ["customer_attributes", "customer_financials"]
    records = [
        {"customer_id": f"C{n}", "snapshot_date": "2023-07-01"}
        for n in range(NUM_STORED_LOANS)
    ]
    add_stream_input_file(tmp_path, table_names[0], 0, records)
    add_stream_input_file(tmp_path, table_names[1], 0, [])
    job = CustomerFeatureLog(spark, f"{tmp_path}/target")
    assert (
        job.catch_up(
            *(read_raw_stream(spark, tmp_path, name) for name in table_names)
        ).count()
        == 0
    )
    add_stream_input_file(tmp_path, table_names[1], 1, [records[7]])
    with measured_work(spark) as metrics:
        features_df = job.catch_up(
            *(read_raw_stream(spark, tmp_path, name) for name in table_names)
        )
    assert (
        0 < metrics["rows written"] < SMALL_ROW_LIMIT
        and metrics["rows shuffled"] < SMALL_ROW_LIMIT
    )
    assert to_sorted_tuples(features_df, "customer_id") == [("C7",)]


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    cluster_by_key(spark.range(1_000_000), ["id"]).write.parquet(f"{tmp_path}/table")
    stored_df = spark.read.parquet(f"{tmp_path}/table")
    with measured_work(spark) as metrics:
        assert to_sorted_tuples(
            lookup_by_keys(stored_df, spark.range(7, 8), ["id"])
        ) == [(7,)]
    assert metrics["rows read"] < 200_000


@pytest.mark.parametrize("latest_only", [True, False])
def test_batch_log_compacts_runs_and_is_idempotent_on_replay(
    spark, tmp_path, monkeypatch, latest_only
):
    monkeypatch.setattr(batch_log, "_RUNS_PER_MERGE", 3)
    table = Table(spark, "log", str(tmp_path), {"id": "bigint", "batch": "int"})
    log = batch_log.BatchLog(table, ["id"], latest_only)
    appended_rows = []

    def get_expected_rows():
        return sorted(dict(appended_rows).items() if latest_only else appended_rows)

    for batch_id in range(11):
        key = batch_id % 4
        batch_df = spark.range(key, key + 1, numPartitions=1).withColumn(
            "batch", lit(batch_id)
        )
        for _ in range(1 + (batch_id % 3 == 2)):
            log.append(batch_df, batch_id)
        assert to_sorted_tuples(log.earlier_rows(batch_df, batch_id)) == [
            r for r in get_expected_rows() if r[0] == key
        ]
        appended_rows.append((key, batch_id))
        assert to_sorted_tuples(log.read()) == get_expected_rows()
    assert len(list(tmp_path.iterdir())) == 5
