from datetime import UTC, date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from loanmart import cli
from loanmart.book import LoanBook, open_book
from loanmart.operators.loans import to_silver_loans
from loanmart.plans import stages, updates
from loanmart.plans.label_grid import LabelGrid
from loanmart.schemas import DATED_FEATURES, LEDGER
from loanmart.settings import LabelDefinition, month_starts
from loanmart.sources.tables import SnapshotTable
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    run_reference_query,
    make_ledger_row,
    make_raw_df,
    make_raw_table,
    find_rewritten_partitions,
    to_sorted_tuples,
    write_csv,
)

JULY, AUGUST = date(2023, 7, 1), date(2023, 8, 1)
LEDGER_ROWS = [
    make_ledger_row("L1", "2023-07-01", 6, 100),
    make_ledger_row("L2", "2023-08-01", 6),
]
MESSAGE_FIELDS = {"message_id": 1, "sent_at": datetime(2025, 1, 1, tzinfo=UTC)}


@pytest.fixture
def loaded(spark, mart):
    updates.load_snapshots(
        mart, make_raw_df(spark, "loan_ledger", LEDGER_ROWS), month_starts()
    )
    return mart


def run(mart, command, *options):
    """Run a CLI command on the datamart and return the dates of the partitions it rewrote."""
    mtimes_before = get_data_file_mtimes(mart.root)
    cli.main([command, f"--datamart={mart.root}", *options], mart.spark)
    return find_rewritten_partitions(mtimes_before, get_data_file_mtimes(mart.root))


def labels(mart):
    return to_sorted_tuples(mart.gold_labels.read(), "loan_id", "label", "label_def")


def test_snapshot_load_rewrites_only_its_partition_in_all_layers(loaded, tmp_path):
    rows = [
        make_ledger_row("L3", "2023-03-31", 6, 100),
        make_ledger_row("L4", "2023-03-01", 6),
        *LEDGER_ROWS,
    ]
    ledger_option = f"--ledger={write_csv(tmp_path / 'ledger.csv', list(LEDGER), rows)}"
    for _ in range(2):
        assert run(loaded, "snapshot", ledger_option, "--date=2023-03-31") == [
            "2023-03-31"
        ]
    assert run(loaded, "snapshot", ledger_option, "--date=2023-04-01") == []
    assert [row[:2] for row in labels(loaded)] == [("L1", 1), ("L2", 0), ("L3", 1)]


def test_restatement_preview_reports_changes_without_modifying_datamart(
    spark, loaded, tmp_path
):
    rows = [
        make_ledger_row("L1", "2023-07-01", 6),
        make_ledger_row("L9", "2023-09-01", 6),
    ]
    write_csv(tmp_path / "ledger_restated.csv", list(LEDGER), rows)
    mtimes_before = get_data_file_mtimes(loaded.root)
    options = [
        f"--data={loaded.root}",
        f"--deliveries={tmp_path}",
        f"--output={tmp_path}",
    ]
    cli.main(["query", "restatement_label_changes", *options], spark)
    changes_df = spark.read.parquet(f"{tmp_path}/restatement_label_changes")
    assert to_sorted_tuples(changes_df, "loan_id", "change_kind") == [
        ("L1", "flipped"),
        ("L9", "added"),
    ]
    assert get_data_file_mtimes(loaded.root) == mtimes_before


def test_restatement_removes_stale_labels(loaded, tmp_path):
    path = write_csv(
        tmp_path / "restated.csv",
        list(LEDGER),
        [make_ledger_row("L9", "2023-07-01", 2)],
    )
    assert run(loaded, "restate", f"--ledger={path}") == ["2023-07-01"]
    assert to_sorted_tuples(loaded.bronze_loans.read(), "loan_id") == [("L2",), ("L9",)]
    assert labels(loaded) == [("L2", 0, "30dpd_6mob")]


def test_relabel_empties_partitions_without_labels(loaded):
    assert run(loaded, "relabel", "--mob=9", "--end=2023-07-01") == ["2023-07-01"]
    assert labels(loaded) == [("L2", 0, "30dpd_6mob")]
    assert loaded.gold_labels.stored_dates() == [JULY, AUGUST]


def test_later_snapshots_use_stored_label_definition(loaded, tmp_path):
    run(loaded, "relabel", "--dpd=60")
    path = write_csv(
        tmp_path / "new.csv",
        list(LEDGER),
        [make_ledger_row("L3", "2026-02-01", 6, 200)],
    )
    run(loaded, "snapshot", f"--ledger={path}", "--date=2026-02-01")
    assert labels(loaded) == [(f"L{n}", int(n == 3), "60dpd_6mob") for n in (1, 2, 3)]
    assert open_book(loaded.spark, loaded.root).loan_months.count() == 3


def test_correction_rewrites_only_its_partition_and_can_delete_label(loaded, tmp_path):
    path = tmp_path / "feed.parquet"
    pq.write_table(
        make_raw_table(
            "ledger_feed", [make_ledger_row("L1", "2023-07-01", 5) | MESSAGE_FIELDS]
        ),
        path,
    )
    assert run(loaded, "merge-ledger-feed", f"--feed={path}") == ["2023-07-01"]
    assert labels(loaded) == [("L2", 0, "30dpd_6mob")]
    silver_mtimes = get_data_file_mtimes(loaded.silver_loans.path)
    run(loaded, "merge-ledger-feed", f"--feed={path}")
    assert get_data_file_mtimes(loaded.silver_loans.path) == silver_mtimes


def test_interrupted_merge_does_not_overwrite_later_restatement(
    spark, loaded, monkeypatch
):
    feed_df = make_raw_df(
        spark, "ledger_feed", [make_ledger_row("L1", "2023-07-01", 5) | MESSAGE_FIELDS]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            SnapshotTable, "replace_snapshots", Mock(side_effect=ConnectionError)
        )
        updates.merge_ledger_feed(loaded, feed_df, [JULY])

    restated_df = make_raw_df(
        spark, "loan_ledger", [make_ledger_row("L9", "2023-07-01", 2)]
    )
    updates.load_snapshots(loaded, restated_df, [JULY])
    updates.merge_ledger_feed(loaded, feed_df.limit(0), [JULY])
    assert to_sorted_tuples(loaded.silver_loans.read(), "loan_id") == [("L2",), ("L9",)]


def test_financials_correction_propagates_to_dated_features(spark, loaded, tmp_path):
    days = ("2023-07-15", "2023-08-01", None)
    keys = [{"customer_id": "C1", "snapshot_date": day} for day in days]
    stages.ingest_attributes(loaded, make_raw_df(spark, "customer_attributes", keys))
    stages.land_financials(loaded, make_raw_df(spark, "customer_financials", keys * 2))
    stages.build_silver_customers(loaded)
    path = tmp_path / "feed.parquet"
    pq.write_table(make_raw_table("financials_feed", []), path)
    run(loaded, "merge-financials-feed", f"--feed={path}")

    pq.write_table(
        make_raw_table(
            "financials_feed", [keys[0] | MESSAGE_FIELDS | {"annual_income": "5_"}]
        ),
        path,
    )
    assert run(loaded, "merge-financials-feed", f"--feed={path}") == ["2023-07-01"]
    assert to_sorted_tuples(
        loaded.gold_dated_features.read(), "snapshot_date", "annual_income"
    ) == [
        (None, None),
        (date(2023, 7, 15), 5),
        (AUGUST, None),
        (AUGUST, None),
    ]


def test_label_definition_persists_when_it_produces_no_labels(loaded, tmp_path):
    run(loaded, "relabel", "--dpd=60", "--mob=9")
    assert labels(loaded) == []
    path = write_csv(
        tmp_path / "new.csv",
        list(LEDGER),
        [make_ledger_row("L1", "2023-10-01", 9, 300)],
    )
    run(loaded, "snapshot", f"--ledger={path}", "--date=2023-10-01")
    assert labels(loaded) == [("L1", 1, "60dpd_9mob")]


def test_relabel_raises_on_missing_datamart(mart):
    with pytest.raises(FileNotFoundError):
        run(mart, "relabel")


def make_out_of_order_batches_with_duplicates(feed_df):
    is_recent = col("sent_at") >= lit(datetime(2025, 12, 1, tzinfo=UTC))
    is_even = col("message_id") % 2 == 0
    return [
        feed_df.filter(is_recent & is_even),
        feed_df.filter(~is_even),
        feed_df.filter(is_even),
    ]


def test_ledger_feed_merge_is_order_independent(spark, mart, data_dirs):
    book = LoanBook(spark, data_dirs["awkward"])
    stages.load_silver_loans(
        mart, book.raw_ledger.withColumn("branch", lit("north")), book.dates
    )
    for batch_df in make_out_of_order_batches_with_duplicates(
        book.delivery("ledger_feed")
    ):
        updates.merge_ledger_feed(mart, batch_df, book.dates)
    merged_df = mart.silver_loans.read(extra_columns=True)
    expected = run_reference_query(book.data_dir, "ledger_feed_merge")
    assert_same_rows(merged_df.select(*expected.column_names), expected)
    assert to_sorted_tuples(
        merged_df.filter("message_id IS NULL").select("branch").distinct()
    ) == [("north",)]


def test_financials_feed_merge_is_order_independent(spark, mart, data_dirs):
    book = LoanBook(spark, data_dirs["awkward"])
    updates.write_dated_features(mart, book.customers)
    for batch_df in make_out_of_order_batches_with_duplicates(
        book.delivery("financials_feed")
    ):
        updates.merge_financials_feed(mart, batch_df, book.attributes)
    merged_df = mart.gold_dated_features.read().select(*DATED_FEATURES)
    assert_same_rows(
        merged_df, run_reference_query(book.data_dir, "feature_store_upsert")
    )


def test_rebuilding_one_label_definition_leaves_others_unchanged(spark, tmp_path):
    def make_silver_loans(rows):
        return to_silver_loans(make_raw_df(spark, "loan_ledger", rows), month_starts())

    grid = LabelGrid(spark, str(tmp_path))
    lenient = LabelDefinition(60)
    strict = LabelDefinition(30)
    grid.rebuild(make_silver_loans(LEDGER_ROWS), month_starts(), [lenient, strict])
    mtimes_before = get_data_file_mtimes(f"{tmp_path}/label_def=60dpd_6mob")
    corrected_rows = [
        make_ledger_row("L1", "2023-07-01", 5),
        make_ledger_row("L2", "2023-08-01", 6, 100),
    ]
    grid.rebuild(make_silver_loans(corrected_rows), month_starts(), [strict])
    assert get_data_file_mtimes(f"{tmp_path}/label_def=60dpd_6mob") == mtimes_before
    assert to_sorted_tuples(grid.read(), "label_def", "loan_id", "label") == [
        ("30dpd_6mob", "L2", 1),
        ("60dpd_6mob", "L1", 0),
        ("60dpd_6mob", "L2", 0),
    ]
