"""Test that streaming jobs match their reference results regardless of input order, batching or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from loanmart.catalog import QUERIES
from loanmart.schemas import RAW_TABLE_SCHEMAS
from loanmart.settings import MonthRange
from loanmart.streaming.base import read_stream
from loanmart.streaming.feed import LiveLabelStore
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_stream_input_file,
    assert_same_rows,
    run_reference_query,
    make_ledger_row,
    to_sorted_tuples,
)

STREAMED_TABLES = {
    "stream_silver_loans": ["ledger_feed"],
    "stream_label_store": ["ledger_feed"],
    "stream_feed_monitor": ["ledger_feed"],
    "stream_default_alerts": ["ledger_feed"],
    "stream_bad_rate_curve": ["loan_ledger"],
    "stream_loan_status": ["loan_ledger"],
    "stream_customer_features": ["customer_attributes", "customer_financials"],
    "stream_upload_landing": ["csv_uploads"],
}
NUM_INPUT_BATCHES = 3


def delete_checkpoint_commit(target_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for file_name in (f"{batch_id}", f".{batch_id}.crc"):
        (target_dir / "checkpoint" / "commits" / file_name).unlink()


def run_in_pieces(spark, name: str, folder: Path):
    data_dir = folder / "data"
    target_dir = folder / "target"
    tables = generate_edge_case_tables()
    for table_name, rows in tables.items():
        random.Random(2).shuffle(rows)
        if table_name not in STREAMED_TABLES[name]:
            add_stream_input_file(data_dir, table_name, 0, rows)
    for batch_id in range(NUM_INPUT_BATCHES):
        for table_name in STREAMED_TABLES[name]:
            add_stream_input_file(
                data_dir,
                table_name,
                batch_id,
                tables[table_name][batch_id::NUM_INPUT_BATCHES],
            )
        result_df = QUERIES[name](spark, str(data_dir), str(target_dir))
        if batch_id < NUM_INPUT_BATCHES - 1:
            delete_checkpoint_commit(target_dir, batch_id)
    return result_df.toArrow(), target_dir


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_in_pieces, spark, name, tmp_path_factory.mktemp(name))
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_order_batching_and_replays(finished, data_dirs, name):
    result, _ = finished[name].result()
    assert_same_rows(result, run_reference_query(data_dirs["awkward"], name))


def test_rejected_files_and_records_are_quarantined_exactly_once(
    spark, finished, data_dirs
):
    _, target_dir = finished["stream_upload_landing"].result()
    upload_id_by_file = {
        (upload["target_table"], upload["file_name"], upload["csv_text"]): upload[
            "upload_id"
        ]
        for upload in generate_edge_case_tables()["csv_uploads"]
    }
    validation_pdf = run_reference_query(
        data_dirs["awkward"], "csv_file_validation"
    ).to_pandas()
    validation_pdf = validation_pdf[
        validation_pdf.upload_id.isin(upload_id_by_file.values())
    ]
    rejected_files_df = spark.read.parquet(f"{target_dir}/quarantine/rejected_files")
    rejected_records_df = spark.read.parquet(
        f"{target_dir}/quarantine/rejected_records"
    )
    assert rejected_files_df.count() == (~validation_pdf.accepted).sum() > 0
    assert (
        rejected_records_df.count()
        == validation_pdf[validation_pdf.accepted].bad_records.sum()
        > 0
    )


def test_uses_rocksdb_state_store_and_leaves_session_config_unchanged(spark, finished):
    _, target_dir = finished["stream_silver_loans"].result()
    for future in finished.values():
        future.result()
    assert (
        "RocksDBStateStoreProvider" in (target_dir / "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_running_job_inserts_updates_and_deletes_label(spark, tmp_path):
    sent_at = generate_edge_case_tables()["ledger_feed"][0]["sent_at"]
    add_stream_input_file(tmp_path, "ledger_feed", 0, [])
    job = LiveLabelStore(spark, str(tmp_path / "target"), MonthRange())
    feed_df = read_stream(
        spark, f"{tmp_path}/ledger_feed.parquet", RAW_TABLE_SCHEMAS["ledger_feed"]
    )
    query = job.start(feed_df, every="100 milliseconds")

    def send_and_read_labels(message_id, mob, overdue):
        row = make_ledger_row(
            "L1", "2023-07-01", mob, overdue, message_id=message_id, sent_at=sent_at
        )
        add_stream_input_file(tmp_path, "ledger_feed", message_id, [row])
        query.processAllAvailable()
        return to_sorted_tuples(job.read(), "label", "message_id")

    try:
        assert send_and_read_labels(1, mob=6, overdue=0) == [(0, 1)]
        assert send_and_read_labels(3, mob=6, overdue=100) == [(1, 3)]
        assert send_and_read_labels(4, mob=7, overdue=100) == []
        assert send_and_read_labels(2, mob=6, overdue=100) == []
    finally:
        query.stop()
