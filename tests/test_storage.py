import gzip
from datetime import date
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.conf import RuntimeConfig

from loanmart import runtime
from loanmart.plans import stages
from loanmart.schemas import ATTRIBUTES, LEDGER
from loanmart.sources.datamart import Datamart
from loanmart.sources.extracts import MissingColumnsError, read_extract
from loanmart.sources.tables import SnapshotTable
from loanmart.sources.upsert import recover_pending_upsert, upsert
from tests.awkward_data import EDGE_CASE_NAMES
from tests.support import (
    get_data_file_mtimes,
    make_ledger_row,
    measured_work,
    make_raw_df,
    find_rewritten_partitions,
    to_sorted_tuples,
    write_csv,
)

JANUARY, FEBRUARY, MARCH = MONTHS = [date(2024, month, 1) for month in (1, 2, 3)]

cell_text = st.text(
    st.one_of(st.sampled_from(" \t\",\\#'\x00\ufeff "), st.characters(codec="utf-8")),
    max_size=6,
).filter(lambda text: "\n" not in text and "\r" not in text)


@pytest.fixture
def table(spark, tmp_path):
    schema = {"key": "string", "snapshot_date": "date", "value": "int"}
    table = SnapshotTable(spark, "example", str(tmp_path / "table"), schema)
    initial_df = rows(spark, ("a", JANUARY, 1), ("b", JANUARY, 2), ("a", FEBRUARY, 3))
    table.replace_snapshots(initial_df, MONTHS)
    return table


def rows(spark, *values):
    values_sql = ", ".join(
        f"('{key}', DATE'{day}', {value})" for key, day, value in values
    )
    return spark.sql(f"VALUES {values_sql} AS t(key, snapshot_date, value)")


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(cells=st.lists(cell_text, min_size=120))
def test_bronze_ingestion_preserves_arbitrary_csv_values(
    spark, tmp_path_factory, cells
):
    landing_dir, cells = tmp_path_factory.mktemp("landing"), [*cells, *EDGE_CASE_NAMES]
    records = [
        dict(zip(ATTRIBUTES, cells[offset:] + cells)) for offset in range(len(cells))
    ]
    records += [dict.fromkeys(ATTRIBUTES), dict(zip(ATTRIBUTES, ATTRIBUTES))]
    path = write_csv(landing_dir / "attributes.csv", list(ATTRIBUTES), records)
    extract_df = read_extract(spark, path, ATTRIBUTES)
    mart = Datamart(spark, str(landing_dir / "mart"))
    assert stages.ingest_attributes(mart, extract_df).row_count == len(records)
    expected = (
        {name: cell or None for name, cell in record.items()} for record in records
    )
    assert to_sorted_tuples(mart.bronze_attributes.read()) == to_sorted_tuples(
        make_raw_df(spark, "customer_attributes", expected)
    )


def test_resolves_columns_by_name_ignoring_order_and_case(spark, tmp_path):
    csv_text = '\ufeff\r\n,"B.x", A ,b,a\r\n0,1,2,3,4\r\n'
    with gzip.open(tmp_path / "odd.csv.gz", "wt", encoding="utf-8", newline="") as file:
        file.write(csv_text)
    extract_df = read_extract(spark, str(tmp_path / "odd.csv.gz"), ["b", "a"])
    assert extract_df.columns == ["b", "a", "column_1", "B.x", "column_5"]
    assert to_sorted_tuples(extract_df) == [("3", "2", "0", "1", "4")]


def test_missing_source_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_extract(spark, str(tmp_path / "absent.csv"), LEDGER)
    with pytest.raises(MissingColumnsError, match="snapshot_date"):
        read_extract(
            spark, write_csv(tmp_path / "short.csv", list(LEDGER)[:-1], []), LEDGER
        )
    (tmp_path / "empty.csv").touch()
    with pytest.raises(MissingColumnsError):
        read_extract(spark, str(tmp_path / "empty.csv"), LEDGER)


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\na1,b1\n")
    (tmp_path / "same order.csv").write_text("a,b\na2,b2")
    (tmp_path / "swapped [100%].csv").write_text("\ufeff\r\nB, a ,Note\r\nb3,a3,n3\r\n")
    (tmp_path / "indexed.csv").write_text(",b,a\n0,b4,a4\n")
    (tmp_path / "later").mkdir()
    (tmp_path / "later/repeated.csv").write_text("b,note,a,b\nb5,n5,a5,again\n")
    (tmp_path / "nothing.csv").touch()
    extract_df = read_extract(spark, str(tmp_path), ["a", "b"])
    assert to_sorted_tuples(extract_df, "a", "b", "note") == [
        ("a1", "b1", None),
        ("a2", "b2", None),
        ("a3", "b3", "n3"),
        ("a4", "b4", None),
        ("a5", "b5", "n5"),
    ]


def test_header_detection_reads_one_line_per_file(spark, tmp_path):
    for i in range(40):
        csv_text = "a,b\n" + "1,2\n" * 500 if i % 2 else "b,a\n" + "2,1\n" * 500
        (tmp_path / f"{i}.csv").write_text(csv_text)
    with measured_work(spark) as metrics:
        extract_df = read_extract(spark, str(tmp_path), ["a", "b"])
    assert metrics["rows read"] == 40
    assert to_sorted_tuples(extract_df.groupBy("a", "b").count()) == [
        ("1", "2", 40 * 500)
    ]


def test_detects_headers_when_files_are_split_or_share_a_partition(
    spark, tmp_path, monkeypatch
):
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
    }
    original_set = RuntimeConfig.set
    monkeypatch.setattr(
        RuntimeConfig,
        "set",
        lambda conf, name, value: original_set(
            conf, name, conf_overrides.get(name, value)
        ),
    )
    (tmp_path / "large.csv").write_text("a,b\n" + "1,2\n" * 2100)
    for i in range(3):
        (tmp_path / f"small [{i}%].csv").write_text("b,a\n2,1\n")
    extract_df = read_extract(spark, str(tmp_path), ["a", "b"])
    assert to_sorted_tuples(extract_df.groupBy("a", "b").count()) == [("1", "2", 2103)]


def test_header_detection_skips_blank_lines_and_blank_files(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    (tmp_path / "blank.csv").write_text(
        "\n \t\n\ufeff\u00a0\u3000\x1c\x85\n", encoding="utf-8"
    )
    with pytest.raises(MissingColumnsError, match="no header line"):
        read_extract(spark, str(tmp_path), ["a", "b"])
    (tmp_path / "only header.csv").write_text("a,b")
    # Simulate corruption with an invalid UTF-8 byte in the header.
    (tmp_path / "late.csv.gz").write_bytes(
        gzip.compress(b"\n  \nb,a,n\xe9\n,1,x\n,1,x\n")
    )
    extract_df = read_extract(spark, str(tmp_path), ["a", "b"])
    assert extract_df.columns == ["a", "b", "n\ufffd"]
    assert to_sorted_tuples(extract_df) == [("1", None, "x")] * 2


def test_missing_column_in_any_file_raises(spark, tmp_path):
    (tmp_path / "whole.csv").write_text("a,b\n1,2\n")
    (tmp_path / "short.csv").write_text("a,c\n1,3\n")
    with pytest.raises(MissingColumnsError, match="short.csv lacks the columns: b"):
        read_extract(spark, str(tmp_path), ["a", "b"])


def test_empty_extract_overwrites_bronze_and_keeps_columns(spark, mart):
    stages.ingest_attributes(
        mart, make_raw_df(spark, "customer_attributes", [{"customer_id": "C1"}])
    )
    assert (
        stages.ingest_attributes(
            mart, make_raw_df(spark, "customer_attributes", [])
        ).row_count
        == 0
    )
    bronze_df = mart.bronze_attributes.read()
    assert (bronze_df.columns, bronze_df.count()) == (list(ATTRIBUTES), 0)


def test_ingestion_counts_rows_per_month_and_preserves_partitions_without_new_rows(
    spark, mart
):
    def ingest(*days):
        ledger_df = make_raw_df(
            spark, "loan_ledger", [make_ledger_row("L1", day, 1) for day in days]
        )
        return stages.land_loans(mart, ledger_df, MONTHS)

    report = ingest("2024-01-01", " 2024-01-01 ", "2024-02-01", "2024-02-15", "pending")
    assert (report.rows_by_date, report.dates_without_rows) == (
        {JANUARY: 2, FEBRUARY: 1},
        [MARCH],
    )
    mtimes_before = get_data_file_mtimes(mart.bronze_loans.path)
    assert ingest("2024-01-01").dates_without_rows == [FEBRUARY, MARCH]
    assert find_rewritten_partitions(
        mtimes_before, get_data_file_mtimes(mart.bronze_loans.path)
    ) == ["2024-01-01"]
    assert to_sorted_tuples(mart.bronze_loans.read(), "snapshot_date") == [
        (JANUARY,),
        (FEBRUARY,),
    ]


def test_read_scans_only_requested_partitions(table):
    assert to_sorted_tuples(table.read([FEBRUARY, MARCH])) == [("a", FEBRUARY, 3)]
    assert all("2024-02-01" in path for path in table.read([FEBRUARY]).inputFiles())
    assert (
        table.read([MARCH]).dtypes == table.read().dtypes == list(table.schema.items())
    )


def test_reading_missing_table_raises(mart):
    with pytest.raises(FileNotFoundError):
        mart.silver_loans.read()


def test_upsert_updates_inserts_and_deletes_by_key(spark, table):
    key_columns = ["key", "snapshot_date"]
    mtimes_before = get_data_file_mtimes(table.path)
    upsert(table, rows(spark, ("a", JANUARY, 10), ("c", MARCH, 30)), key_columns)
    assert find_rewritten_partitions(
        mtimes_before, get_data_file_mtimes(table.path)
    ) == ["2024-01-01", "2024-03-01"]
    upsert(table, table.empty(), key_columns, replaced=rows(spark, ("a", FEBRUARY, 0)))
    assert to_sorted_tuples(table.read()) == [
        ("a", JANUARY, 10),
        ("b", JANUARY, 2),
        ("c", MARCH, 30),
    ]


def test_upsert_recovers_from_publish_failure_without_data_loss(
    spark, table, monkeypatch
):
    def drop_partition_and_fail(self, *args, **kwargs):
        self.clear_snapshots([JANUARY])
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SnapshotTable, "replace_snapshots", drop_partition_and_fail)
        upsert(table, rows(spark, ("a", JANUARY, 10)), ["key", "snapshot_date"])
    recover_pending_upsert(table)
    assert to_sorted_tuples(table.read()) == [
        ("a", JANUARY, 10),
        ("a", FEBRUARY, 3),
        ("b", JANUARY, 2),
    ]


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or runtime.get_shared_dir(
        spark
    )
    assert runtime.new_work_dir(spark, "step").startswith(shared_dir)
    assert runtime.new_work_dir(spark, "step") != runtime.new_work_dir(spark, "step")


def test_cluster_without_shared_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)
