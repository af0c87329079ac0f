"""Helpers for building small raw tables and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loanmart.definitions import sql_definition
from loanmart.runtime import create_session
from loanmart.schemas import RAW_TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def start_test_session() -> SparkSession:
    spark = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_raw_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Omitted fields are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in RAW_TABLE_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_raw_table(table_name, rows))


def write_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Tables that are not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in RAW_TABLE_SCHEMAS:
        pq.write_table(
            make_raw_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def add_stream_input_file(
    data_dir: Path, table_name: str, file_number: int, rows: list[dict]
) -> None:
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    # Write, then rename atomically, so that a running job never reads a partial file.
    pq.write_table(make_raw_table(table_name, rows), folder / "_arriving")
    (folder / "_arriving").rename(folder / f"{file_number}.parquet")


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_csv(path: Path, columns: Sequence[str], rows: Iterable[Mapping]) -> str:
    """Write a CSV file with the given header, looking up values by trimmed, lowercase column name."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(columns)
        writer.writerows(
            [row.get(name.strip().lower()) for name in columns] for row in rows
        )
    return str(path)


def make_ledger_row(
    loan_id: str | None, day: str, mob: int, overdue: float = 0, **cells
) -> dict:
    """Build a raw ledger row for a loan with installments of 100. ``cells`` overrides the defaults."""
    return {
        "loan_id": loan_id,
        "customer_id": "C1",
        "loan_start_date": "2023-01-01",
        "tenure": "10",
        "installment_num": str(mob),
        "loan_amt": "1000",
        "due_amt": "100",
        "paid_amt": "100",
        "overdue_amt": str(overdue),
        "balance": "500",
        "snapshot_date": day,
    } | cells


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in RAW_TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    return run_sql(data_dir, sql_definition(query_name))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def assert_same_rows(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Only float64 values use a tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_mask = [field.type == pa.float64() for field in expected.schema]
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        matches = (
            a == b or is_float and _is_close(a, b)
            for a, b, is_float in zip(actual_row, expected_row, float_mask)
        )
        assert all(matches), f"{actual_row} != {expected_row}"


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Map a table's non-hidden data files to their modification times, to detect rewrites."""
    files = (
        path
        for path in Path(folder).rglob("part-*")
        if "/_" not in str(path)[len(folder) :]
    )
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def find_rewritten_partitions(
    before: Mapping[str, int], after: Mapping[str, int]
) -> list[str]:
    """Return the partition values whose files differ between two ``get_data_file_mtimes`` results."""
    changed = set(before.items()) ^ set(after.items())
    return sorted({str(Path(name).parent).rpartition("=")[2] for name, _ in changed})


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[Counter]:
    """Count rows read, shuffled and written by all stages in the block. Populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()

    def get_marker_stage_id() -> int:
        single_task_rdd = spark.sparkContext.range(1, numSlices=1)
        return single_task_rdd.map(lambda _: TaskContext.get().stageId()).first()

    start_stage_id = get_marker_stage_id()
    yield metrics
    end_stage_id = get_marker_stage_id()
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(start_stage_id + 1, end_stage_id):
        try:
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError:
            # In long sessions, Spark quickly evicts skipped stages from the status store.
            continue
        metrics["rows read"] += stage.inputRecords()
        metrics["rows shuffled"] += stage.shuffleWriteRecords()
        metrics["rows written"] += stage.outputRecords()


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _is_close(a: float | None, b: float | None) -> bool:
    return (
        a is not None
        and b is not None
        and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-10)
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return _sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def _sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
