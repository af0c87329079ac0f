from datetime import date

import pytest

from loanmart import cli
from loanmart.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_ledger_row,
    to_sorted_tuples,
    write_data_dir,
)


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_query_covers_requested_date_range(spark, tmp_path):
    rows = [
        make_ledger_row("L1", day, 1)
        for day in ("2025-12-01", "2026-01-01", "2026-04-01")
    ]
    data_dir = write_data_dir(tmp_path / "data", loan_ledger=rows)
    options = [f"--data={data_dir}", "--end=2026-12-01", f"--output={tmp_path}"]
    cli.main(["query", "ledger_gaps", *options], spark)
    gaps = spark.read.parquet(f"{tmp_path}/ledger_gaps")
    assert to_sorted_tuples(gaps) == [("L1", date(2026, 2, 1), date(2026, 3, 1), 2)]


def test_queries_sharing_a_loan_book_match_reference_sql(spark, data_dirs, tmp_path):
    names = ["roll_rates", "portfolio_aging", "bad_rate_by_segment", "feature_profile"]
    cli.main(
        ["query", *names, f"--data={data_dirs['awkward']}", f"--output={tmp_path}"],
        spark,
    )
    for name in names:
        expected = run_reference_query(data_dirs["awkward"], name)
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), expected)


def test_existing_files_in_target_directory_are_preserved(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, loan_ledger=[make_ledger_row(None, "2023-02-01", 1)]
    )
    cli.main(
        ["query", "ledger_validation", f"--data={data_dir}", f"--target={data_dir}"],
        spark,
    )
    assert (
        tmp_path / "ledger_validation/validated_ledger/verdict=quarantined"
    ).exists()
    assert (tmp_path / "loan_ledger.parquet").exists()


def test_target_option_is_rejected_when_query_does_not_support_it(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "roll_rates", "--data=anywhere", "--target=elsewhere"])
    assert "takes no --target" in capsys.readouterr().err
