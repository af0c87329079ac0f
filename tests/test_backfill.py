from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from loanmart import cli
from loanmart.book import open_book
from loanmart.catalog import QUERIES
from loanmart.plans import stages
from loanmart.plans.backfill import (
    Backfill,
    ExtractPaths,
    compute_monthly_totals,
    count_stored_rows,
)
from loanmart.runtime import run_concurrently
from loanmart.schemas import ATTRIBUTES, EXTRACTS, FINANCIALS, LEDGER
from loanmart.settings import FIRST_MONTH, LAST_MONTH, LabelDefinition, month_starts
from loanmart.sources.datamart import Datamart
from loanmart.sources.extracts import MissingColumnsError
from tests.support import (
    assert_same_rows,
    get_data_file_mtimes,
    run_reference_query,
    make_ledger_row,
    measured_work,
    make_raw_df,
    read_raw_rows,
    find_rewritten_partitions,
    to_sorted_tuples,
    write_csv,
    write_data_dir,
)

JULY, AUGUST, SEPTEMBER = month_starts(date(2023, 7, 1), date(2023, 9, 1))
THREE_LOANS = [
    make_ledger_row(f"L{day.month}", str(day), 6, 200)
    for day in (JULY, AUGUST, SEPTEMBER)
]


def write_csv_extracts(data_dir: str, folder: Path) -> ExtractPaths:
    """Write the three extracts as CSV, with reversed column order and title-case headers."""
    return ExtractPaths(
        *(
            write_csv(
                folder / f"{name}.csv",
                [column.title() for column in reversed(schema)],
                read_raw_rows(data_dir, name),
            )
            for name, schema in EXTRACTS.items()
        )
    )


def write_small_extracts(
    folder: Path, ledger_rows=THREE_LOANS, extra_columns=()
) -> ExtractPaths:
    customer_rows = [
        {"customer_id": "C1", "snapshot_date": "2023-01-01", "branch": "north"}
    ]
    return ExtractPaths(
        write_csv(folder / "ledger.csv", [*extra_columns, *LEDGER], ledger_rows),
        write_csv(
            folder / "attributes.csv", [*extra_columns, *ATTRIBUTES], customer_rows
        ),
        write_csv(
            folder / "financials.csv", [*extra_columns, *FINANCIALS], customer_rows
        ),
    )


def assert_datamart_is_complete(mart: Datamart, data_dir: str) -> None:
    for table in mart.loan_tables + mart.customer_tables:
        assert_same_rows(
            table.read(extra_columns=True), run_reference_query(data_dir, table.name)
        )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def built(request, spark, data_dirs, tmp_path_factory):
    """Build a datamart through the CLI and return it with its source data directory."""
    folder = tmp_path_factory.mktemp("built")
    data_dir = data_dirs[request.param]
    source_args = [
        f"--{name}={path}"
        for name, path in vars(write_csv_extracts(data_dir, folder)).items()
    ]
    cli.main(["backfill", f"--datamart={folder}/mart", *source_args], spark)
    return Datamart(spark, f"{folder}/mart"), data_dir


def test_all_tables_match_reference_sql(built):
    assert_datamart_is_complete(*built)


def test_stored_counts_cover_every_table_and_month(built):
    mart, data_dir = built
    counts = count_stored_rows(mart, month_starts()).collect()
    assert len(counts) == 3 * 36 + 4
    for table in mart.loan_tables + mart.customer_tables:
        stored_count = sum(
            row.row_count for row in counts if row.table_name == table.name
        )
        assert stored_count == run_reference_query(data_dir, table.name).num_rows


def test_reports_from_datamart_match_reference_sql(spark, built):
    mart, data_dir = built
    names = [
        "bad_rate_curve",
        "label_store_audit",
        "snapshot_coverage",
        "labeled_features",
    ]
    names += ["feature_outliers", "customer_join_audit"]
    book = open_book(spark, mart.root, FIRST_MONTH, LAST_MONTH)
    jobs = (lambda name=name: QUERIES[name](spark, book).toArrow() for name in names)
    for name, result in zip(names, run_concurrently(spark, *jobs), strict=True):
        assert_same_rows(result, run_reference_query(data_dir, name))


def test_restart_skips_complete_months_and_rebuilds_the_rest(mart, data_dirs, tmp_path):
    sources = write_csv_extracts(data_dirs["awkward"], tmp_path)
    interrupted_run = Backfill(mart, sources)
    interrupted_run.land_loans()
    interrupted_run.build_silver_loans(interrupted_run.dates[:18])
    # Simulate a completed month that was later corrupted, a partial write and uncommitted files.
    partial_df = (
        mart.silver_loans.read([interrupted_run.dates[0]])
        .limit(1)
        .drop("snapshot_date")
    )
    for day in (interrupted_run.dates[17], interrupted_run.dates[18]):
        partial_df.write.parquet(mart.silver_loans.snapshot_path(day), mode="overwrite")
    partial_df.write.parquet(
        f"{mart.silver_loans.path}/.spark-staging-1/snapshot_date=2024-08-01"
    )
    partial_df.write.parquet(
        f"{mart.silver_loans.path}/_temporary/0/task_1/snapshot_date=2024-08-01"
    )
    bronze_mtimes = get_data_file_mtimes(mart.bronze_loans.path)
    silver_mtimes = get_data_file_mtimes(mart.silver_loans.path)

    Backfill(mart, sources).build()

    assert_datamart_is_complete(mart, data_dirs["awkward"])
    assert get_data_file_mtimes(mart.bronze_loans.path) == bronze_mtimes
    assert (
        find_rewritten_partitions(
            silver_mtimes, get_data_file_mtimes(mart.silver_loans.path)
        )[0]
        == "2024-06-01"
    )


@pytest.mark.parametrize(
    "stage", ["land_financials", "build_silver_loans", "build_gold_labels"]
)
def test_backfill_recovers_from_failure_at_any_stage(
    mart, tmp_path, monkeypatch, stage
):
    sources = write_small_extracts(tmp_path)
    original_stage = getattr(stages, stage)

    def run_stage_then_fail(*args, **kwargs):
        original_stage(*args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stages, stage, run_stage_then_fail)
        Backfill(mart, sources, JULY, SEPTEMBER, months_per_step=2).build()
    counts = Backfill(mart, sources, JULY, SEPTEMBER, months_per_step=2).run()
    assert to_sorted_tuples(counts, "row_count") == [(1,)] * 13


def test_changed_inputs_invalidate_progress_of_interrupted_run(mart, tmp_path):
    interrupted_run = Backfill(mart, write_small_extracts(tmp_path), JULY, JULY)
    interrupted_run.land_loans()
    interrupted_run.build_silver_loans([JULY])
    interrupted_run.build_gold_labels([JULY])

    sources = write_small_extracts(tmp_path, THREE_LOANS * 2)
    Backfill(mart, sources, JULY, JULY).build()
    totals = compute_monthly_totals(mart, [JULY, AUGUST])
    assert to_sorted_tuples(totals) == [(JULY, 2, 2, 2, 2), (AUGUST, 0, 0, 0, 0)]
    Backfill(mart, sources, JULY, JULY, LabelDefinition(90, 6)).build()
    assert (
        to_sorted_tuples(mart.gold_labels.read(), "label", "label_def")
        == [(0, "90dpd_6mob")] * 2
    )


@pytest.mark.parametrize("changed", ["first", "second"])
def test_detects_same_size_change_in_any_source_file(mart, tmp_path, changed):
    def write_ledger_file(name: str, overdue: str) -> None:
        row = make_ledger_row(name, str(JULY), 6, overdue_amt=overdue)
        write_csv(tmp_path / "ledger" / f"{name}.csv", list(LEDGER), [row])

    (tmp_path / "ledger").mkdir()
    write_ledger_file("first", "000")
    write_ledger_file("second", "000")
    sources = replace(write_small_extracts(tmp_path), ledger=str(tmp_path / "ledger"))
    Backfill(mart, sources, JULY, JULY).land_loans()
    write_ledger_file(changed, "300")
    Backfill(mart, sources, JULY, JULY).build()
    assert to_sorted_tuples(mart.gold_labels.read().filter("label = 1"), "loan_id") == [
        (changed,)
    ]


def test_incremental_builds_match_range_build_and_preserve_extra_columns(
    mart, tmp_path
):
    ledger = [row | {"branch": "north"} for row in THREE_LOANS]
    Backfill(mart, write_small_extracts(tmp_path, ledger), JULY, JULY).build()
    Backfill(
        mart, write_small_extracts(tmp_path, ledger, ["Branch"]), AUGUST, AUGUST
    ).build()
    incremental_rows = to_sorted_tuples(mart.silver_loans.read(extra_columns=True))

    report = stages.build_silver_loans(mart, [JULY, AUGUST, SEPTEMBER])
    assert report.dates_without_rows == [SEPTEMBER]
    loans = mart.silver_loans.read(extra_columns=True)
    assert to_sorted_tuples(loans) == incremental_rows
    assert to_sorted_tuples(loans, "loan_id", "Branch") == [
        ("L7", None),
        ("L8", "north"),
    ]
    customers = mart.silver_customers.read(extra_columns=True)
    assert to_sorted_tuples(customers, "Branch", "bronze_financials_Branch") == [
        ("north", "north")
    ]
    assert "Branch" not in mart.gold_features.read(extra_columns=True).columns


def test_months_without_new_rows_are_rewritten_only_when_label_definition_changes(
    mart, tmp_path
):
    Backfill(mart, write_small_extracts(tmp_path), JULY, SEPTEMBER).build()
    mtimes_before = get_data_file_mtimes(mart.root)
    july_sources = write_small_extracts(tmp_path, THREE_LOANS[:1])
    Backfill(mart, july_sources, JULY, SEPTEMBER).build()
    rewritten = find_rewritten_partitions(
        mtimes_before, get_data_file_mtimes(mart.root)
    )
    assert [partition for partition in rewritten if "/" not in partition] == [str(JULY)]
    Backfill(mart, july_sources, JULY, SEPTEMBER, LabelDefinition(90, 6)).build()
    assert (
        to_sorted_tuples(mart.gold_labels.read(), "label_def") == [("90dpd_6mob",)] * 3
    )


def test_extra_columns_from_two_deliveries_propagate_to_silver(spark, tmp_path):
    def make_upload(
        upload_id: int,
        year: int,
        table: str,
        extra_header: str,
        *records: tuple[str, dict],
    ):
        columns = list(reversed(EXTRACTS[table]))
        lines = [",".join([extra_header, *columns])]
        lines += [
            ",".join([extra_values, *(row.get(c) or "" for c in columns)])
            for extra_values, row in records
        ]
        return {
            "upload_id": upload_id,
            "uploaded_at": datetime(year, 6, 1, tzinfo=UTC),
            "target_table": table,
            "csv_text": "\n".join(lines),
        }

    july_row, august_row, _ = THREE_LOANS
    customer = {"customer_id": "C1", "snapshot_date": str(JULY)}
    uploads = [
        make_upload(
            1,
            2024,
            "loan_ledger",
            ",Sales.Area,dpd",
            ("0,007,9", july_row),
            ("1,old,9", august_row),
        ),
        make_upload(2, 2024, "customer_attributes", "gone", ("x", customer)),
        make_upload(
            3,
            2025,
            "loan_ledger",
            "a note,A Note",
            ('" x,""y"" ",2', august_row),
            (",2", august_row),
        ),
        make_upload(
            4, 2025, "customer_attributes", "line,annual_income", ("null,5", customer)
        ),
        make_upload(
            5,
            2025,
            "customer_financials",
            "bureau-id",
            ("é\\", customer),
            ("1,2", customer),
        ),
        make_upload(6, 2025, "loan_ledger", "rejected")
        | {"csv_text": "loan_id,rejected\nL9,x"},
    ]
    result_df = QUERIES["backfill_extra_columns"](
        spark, write_data_dir(tmp_path, extract_files=uploads)
    )
    assert to_sorted_tuples(result_df) == [
        ("silver_customers", None, "C1", JULY, "bureau-id", "é\\"),
        ("silver_customers", None, "C1", JULY, "line", "null"),
        ("silver_loans", "L7", "C1", JULY, "sales.area", "007"),
        ("silver_loans", "L8", "C1", AUGUST, None, None),
        ("silver_loans", "L8", "C1", AUGUST, "a note", ' x,"y" '),
    ]


def test_extra_columns_query_is_empty_without_uploads(spark, data_dirs):
    assert QUERIES["backfill_extra_columns"](spark, data_dirs["empty"]).count() == 0


def test_silver_build_scans_each_bronze_customer_table_twice(spark, mart):
    records = [
        {"customer_id": f"C{n}", "snapshot_date": "2023-01-01"} for n in range(1000)
    ]
    stages.ingest_attributes(mart, make_raw_df(spark, "customer_attributes", records))
    stages.land_financials(mart, make_raw_df(spark, "customer_financials", records))
    with measured_work(spark) as metrics:
        stages.build_silver_customers(mart)
    assert 2 * 2000 <= metrics["rows read"] < 2 * 2000 + 10


def test_row_counts_are_read_from_parquet_footers(spark, mart, tmp_path):
    ledger = [
        THREE_LOANS[0],
        make_ledger_row(None, str(JULY), 6),
        make_ledger_row("L1", str(AUGUST), 2),
        {},
    ]
    backfill = Backfill(
        mart, write_small_extracts(tmp_path, ledger * 500), JULY, SEPTEMBER
    )
    backfill.build()
    with measured_work(spark) as count_metrics:
        counts_df = count_stored_rows(mart, backfill.dates)
        row_counts = {
            (name, day): row_count for name, day, row_count in counts_df.collect()
        }
    with measured_work(spark) as totals_metrics:
        totals = to_sorted_tuples(compute_monthly_totals(mart, backfill.dates))

    assert counts_df.sparkSession is spark
    assert [row_counts[table.name, None] for table in mart.customer_tables] == [1] * 4
    assert totals == [
        (JULY, 1000, 1000, 1000, 500),
        (AUGUST, 500, 500, 0, 0),
        (SEPTEMBER, 0, 0, 0, 0),
    ]
    for day, *table_counts, _ in totals:
        assert [
            row_counts[table.name, day] for table in mart.loan_tables
        ] == table_counts
    # CSV has no footers, and counting bad-loan labels requires scanning the label table.
    assert count_metrics["rows read"] < 1500 + 20
    assert totals_metrics["rows read"] < 1500 + 1000 + 20


def test_empty_extracts_produce_zero_counts(mart, data_dirs, tmp_path):
    counts = Backfill(
        mart, write_csv_extracts(data_dirs["empty"], tmp_path), JULY, JULY
    ).run()
    assert [row.row_count for row in counts.collect()] == [0] * 7
    assert to_sorted_tuples(compute_monthly_totals(mart, [JULY])) == [
        (JULY, 0, 0, 0, 0)
    ]


def test_every_stage_reports_row_counts(mart, tmp_path):
    backfill = Backfill(
        mart, write_small_extracts(tmp_path, THREE_LOANS[:1] * 2), JULY, AUGUST
    )
    backfill.build()
    reports = {report.table: report for report in backfill.reports}
    assert len(reports) == 7
    for table in mart.loan_tables:
        assert reports[table.name].rows_by_date == {JULY: 2}
        assert reports[table.name].dates_without_rows == [AUGUST]
    input_counts = reports["silver_customers"].input_rows
    assert input_counts == {"bronze_attributes": 1, "bronze_financials": 1}


def test_empty_date_range_builds_only_customer_tables(mart, tmp_path):
    counts = Backfill(mart, write_small_extracts(tmp_path), AUGUST, JULY).run()
    assert to_sorted_tuples(counts) == sorted(
        (table.name, None, 1) for table in mart.customer_tables
    )


def test_missing_source_column_fails_before_any_write(mart, tmp_path):
    sources = write_small_extracts(tmp_path)
    write_csv(tmp_path / "financials.csv", list(FINANCIALS)[1:], [])
    with pytest.raises(MissingColumnsError, match="customer_id"):
        Backfill(mart, sources).run()
    assert not Path(mart.root).exists()
