"""Check that datamart builds and updates read and shuffle only the rows they need."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from loanmart.plans import stages, training, updates
from loanmart.settings import month_starts
from loanmart.sources.tables import Table
from tests.support import (
    get_data_file_mtimes,
    make_ledger_row,
    measured_work,
    make_raw_df,
    to_sorted_tuples,
)

MONTHS = month_starts(date(2023, 1, 1), date(2024, 8, 1))
JULY = date(2023, 7, 1)
LOAN_IDS = [f"L{number}" for number in range(100)]
LEDGER_ROWS = [
    make_ledger_row(loan_id, day.isoformat(), mob)
    for loan_id in LOAN_IDS
    for mob, day in enumerate(MONTHS)
]


def test_bronze_ingestion_does_not_shuffle(spark, mart):
    with measured_work(spark) as metrics:
        report = stages.land_loans(
            mart, make_raw_df(spark, "loan_ledger", LEDGER_ROWS), MONTHS
        )
    assert report.rows_by_date == dict.fromkeys(MONTHS, len(LOAN_IDS))
    assert mart.bronze_loans.read().count() == len(LEDGER_ROWS)
    assert metrics["rows shuffled"] == 0


def test_merge_into_all_partitions_does_not_shuffle_unchanged_rows(spark, mart):
    stages.load_silver_loans(
        mart, make_raw_df(spark, "loan_ledger", LEDGER_ROWS), MONTHS
    )
    sent_at = datetime(2025, 1, 1, tzinfo=UTC)
    messages = [
        make_ledger_row(
            "L0", day.isoformat(), mob, 100, message_id=mob, sent_at=sent_at
        )
        for mob, day in enumerate(MONTHS)
    ]
    with measured_work(spark) as metrics:
        updates.merge_ledger_feed(
            mart, make_raw_df(spark, "ledger_feed", messages), MONTHS
        )
    assert to_sorted_tuples(
        mart.silver_loans.read(), "loan_id", "snapshot_date", "overdue_amt"
    ) == sorted(
        (loan_id, day, 100 if loan_id == "L0" else 0)
        for loan_id in LOAN_IDS
        for day in MONTHS
    )
    assert metrics["rows shuffled"] < len(LEDGER_ROWS) / 4


def test_training_table_shuffles_only_label_month_rows_and_their_duplicates(
    spark, mart
):
    # Deduplication keeps the row with the highest arrears, so L0 is no longer at MOB 6 in July
    # and L1 is labeled bad.
    conflicting_rows = [
        make_ledger_row("L0", "2023-07-01", 5, 100),
        make_ledger_row("L1", "2023-07-01", 6, 100),
    ]
    stages.load_silver_loans(
        mart, make_raw_df(spark, "loan_ledger", LEDGER_ROWS + conflicting_rows), MONTHS
    )
    mart.silver_customers.replace(mart.silver_customers.empty())
    with measured_work(spark) as metrics:
        training.store_training_table(mart, MONTHS)
    assert to_sorted_tuples(
        mart.gold_training.read(), "loan_id", "label_date", "label"
    ) == sorted((loan_id, JULY, int(loan_id == "L1")) for loan_id in LOAN_IDS[1:])
    assert metrics["rows shuffled"] < len(LEDGER_ROWS) / 2


def test_merge_scans_only_previously_merged_partitions_for_messages(spark, mart):
    def make_feed_df(year: int, overdue_amt: int):
        sent_at = datetime(year, 1, 1, tzinfo=UTC)
        messages = [
            make_ledger_row(
                "L0", day.isoformat(), mob, overdue_amt, message_id=mob, sent_at=sent_at
            )
            for mob, day in enumerate(MONTHS)
        ]
        return make_raw_df(spark, "ledger_feed", messages)

    stages.load_silver_loans(
        mart, make_raw_df(spark, "loan_ledger", LEDGER_ROWS), MONTHS
    )
    with measured_work(spark) as metrics:
        updates.merge_ledger_feed(mart, make_feed_df(2025, 100), MONTHS)
    # Rewriting the partitions takes three scans: two to stage them and one to publish them.
    assert metrics["rows read"] < 3.5 * len(LEDGER_ROWS)
    mtimes_before = get_data_file_mtimes(mart.silver_loans.path)
    updates.merge_ledger_feed(mart, make_feed_df(2024, 200), MONTHS)
    assert get_data_file_mtimes(mart.silver_loans.path) == mtimes_before


def test_reusing_current_labels_reads_fewer_rows_and_builds_same_training_table(
    spark, mart
):
    edge_case_rows = [
        make_ledger_row("L0", "2023-07-01", 5, 100),
        make_ledger_row("L1", "2023-07-01", 6, 100),
        make_ledger_row("L2", "2023-06-01", 6, customer_id=None),
        make_ledger_row(None, "2023-07-01", 6),
        make_ledger_row("", "2023-07-01", 6),
        {},
    ]
    ledger_df = make_raw_df(spark, "loan_ledger", LEDGER_ROWS + edge_case_rows * 2)
    stages.load_silver_loans(mart, ledger_df, MONTHS)
    stages.build_gold_labels(mart, MONTHS)
    mart.silver_customers.replace(mart.silver_customers.empty())
    for build in (training.store_training_table, training.refresh_training_table):
        with measured_work(spark) as metrics_from_silver:
            build(mart, MONTHS)
        expected = to_sorted_tuples(mart.gold_training.read())
        with measured_work(spark) as metrics_from_labels:
            build(mart, MONTHS, labels_current=True)
        assert to_sorted_tuples(mart.gold_training.read()) == expected
        assert [row[0] for row in expected] == sorted(LOAN_IDS[1:])
        assert metrics_from_labels["rows read"] < metrics_from_silver["rows read"]


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, chosen, used
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    table = Table(session, "numbers", str(tmp_path / "numbers"), {"id": "bigint"})
    table.replace(session.range(10, numPartitions=1))
    (file_name,) = get_data_file_mtimes(table.path)
    assert (
        pq.read_metadata(f"{table.path}/{file_name}").row_group(0).column(0).compression
        == used
    )
