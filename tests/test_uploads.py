import csv
import itertools
from datetime import UTC, datetime

from pyspark.sql.functions import spark_partition_id

from loanmart.uploads.parsing import RECORDS_PER_CHUNK, infer_column_types, scan_uploads
from loanmart.uploads.quarantine import quarantine_uploads
from tests.support import make_raw_df, to_sorted_tuples

# All personal data and malformed records below are synthetic.
HEADER = "customer_id,name,age,ssn,occupation,snapshot_date"


def uploads(spark, *csv_texts, target="customer_attributes"):
    common_fields = {
        "uploaded_at": datetime(2025, 12, 1, tzinfo=UTC),
        "file_name": "a.csv",
    }
    rows = [
        common_fields
        | {"upload_id": upload_id, "target_table": target, "csv_text": csv_text}
        for upload_id, csv_text in enumerate(csv_texts)
    ]
    return make_raw_df(spark, "csv_uploads", rows)


def test_parsing_is_independent_of_column_order_and_line_endings(either_mode):
    plain_csv = f'{HEADER}\nbad\nC1,"Lee, ""A"" \\", 30 ,"",,2024-01-01\n'
    reordered_csv = (
        '\ufeff\r\n "Snapshot_Date" ,AGE,balance,age,ssn,occupation,Name,customer_id\r\n'
        '\r\n"bad\r\n'
        '2024-01-01, 30 ,9,99,,,"Lee, ""A"" \\",C1'
    )
    records_df = scan_uploads(uploads(either_mode, plain_csv, reordered_csv))
    actual = to_sorted_tuples(
        records_df, "record_no", "customer_id", "name", "age", "ssn", "balance"
    )
    assert actual == [(2, "C1", 'Lee, "A" \\', " 30 ", None, None)] * 2


def split_strictly(line):
    """Return the fields of a CSV line, or None if they do not round-trip to the same line."""
    fields = next(csv.reader([line]))
    remaining = f"{line},"
    for field in fields:
        quoted = '"' + field.replace('"', '""') + '",'
        serialized = (
            quoted if remaining.startswith('"') or '"' in field else f"{field},"
        )
        if not remaining.startswith(serialized):
            return None
        remaining = remaining.removeprefix(serialized)
    return fields


def test_all_short_records_match_strict_csv_parser(spark):
    suffixes = (
        map("".join, itertools.product('a ,"', repeat=length)) for length in range(8)
    )
    lines = [f",,,,{suffix}" for suffix in itertools.chain(*suffixes)]
    expected = [
        (record_no, fields[4] or None, fields[5] or None)
        for record_no, fields in enumerate(map(split_strictly, lines), start=1)
        if fields and len(fields) == 6
    ]
    records_df = scan_uploads(uploads(spark, "\n".join([HEADER, *lines])))
    assert (
        to_sorted_tuples(records_df, "record_no", "occupation", "snapshot_date")
        == expected
    )


def test_invalid_files_and_malformed_records_are_quarantined(either_mode, tmp_path):
    uploads_df = uploads(
        either_mode, f'{HEADER}\n,,,,,\n,,,,\n,a"b,,,,', "name,ssn\nshort", ""
    )
    uploads_df = uploads_df.union(
        uploads(either_mode, "a\n1", target="other").replace(0, 3, "upload_id")
    )
    validation_df = quarantine_uploads(uploads_df, str(tmp_path))
    assert to_sorted_tuples(
        validation_df, "upload_id", "accepted", "good_records", "bad_records"
    ) == [
        (0, True, 1, 2),
        (1, False, 0, 1),
        (2, False, 0, 0),
        (3, False, 1, 0),
    ]
    assert to_sorted_tuples(
        either_mode.read.parquet(f"{tmp_path}/rejected_files"), "csv_text", "reason"
    ) == [
        ("", "missing columns: age,customer_id,name,occupation,snapshot_date,ssn"),
        ("a\n1", "unknown target table"),
        (
            "name,ssn\nshort",
            "missing columns: age,customer_id,occupation,snapshot_date",
        ),
    ]
    rejected_df = either_mode.read.parquet(f"{tmp_path}/rejected_records")
    assert to_sorted_tuples(rejected_df, "upload_id", "record_no", "line") == [
        (0, 2, ",,,,"),
        (0, 3, ',a"b,,,,'),
    ]


def test_type_inference_falls_back_to_string_on_one_invalid_value(either_mode):
    csv_text = (
        f"{HEADER}\n1,1,1,1,, 2024-02-29\n-2 ,2147483648,1e999,1_,,\nnot,a,good,record"
    )
    types_df = infer_column_types(uploads(either_mode, csv_text))
    assert to_sorted_tuples(types_df, "column_no", "inferred_type", "empty_cells") == [
        (1, "int", 0),
        (2, "bigint", 0),
        (3, "double", 0),
        (4, "string", 0),
        (5, "string", 2),
        (6, "date", 1),
    ]


def test_large_file_is_split_across_partitions_with_correct_totals(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_records = 40 * RECORDS_PER_CHUNK + 1
    lines = (
        f"{n},,,,," if n % RECORDS_PER_CHUNK else "bad"
        for n in range(1, num_records + 1)
    )
    csv_text = "\n".join([HEADER, *lines])
    uploads_df = uploads(session, csv_text, csv_text.removeprefix("customer"))

    records_df = scan_uploads(uploads_df)
    assert (
        records_df.filter("customer_id = string(record_no)").count() == num_records - 40
    )
    assert (
        max(n for _, n in records_df.groupBy(spark_partition_id()).count().collect())
        < num_records / 3
    )
    validation_df = quarantine_uploads(uploads_df, str(tmp_path))
    assert (
        to_sorted_tuples(validation_df, "good_records", "bad_records")
        == [(num_records - 40, 40)] * 2
    )
    assert session.read.parquet(f"{tmp_path}/rejected_files").count() == 1
    rejected_df = session.read.parquet(f"{tmp_path}/rejected_records")
    assert to_sorted_tuples(rejected_df, "record_no") == [
        (n * RECORDS_PER_CHUNK,) for n in range(1, 41)
    ]
