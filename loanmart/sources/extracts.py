"""Read raw extracts as strings, resolving columns by name."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    input_file_name,
    make_valid_utf8,
    regexp_replace,
    struct,
)

from loanmart.schemas import RAW_TABLE_SCHEMAS, to_ddl, quoted
from loanmart.sources.files import StoragePath, escape_glob

# Use RFC 4180 quoting and disable trimming so that values round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_NO_SPLIT_PARTITION_BYTES = str(2**40)
_NON_WHITESPACE_PATTERN = r"[^\s\p{Z}\x1c-\x1f\x85]"


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by its schema."""


def align_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Select the required columns under their canonical names, followed by any extra columns.

    Matching ignores case and surrounding whitespace. If several columns match, the first is used.
    """
    name_map = {name.strip().lower(): name for name in reversed(df.columns)}
    required = list(required)
    if missing := [name for name in required if name not in name_map]:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")
    matched_cols = [name_map[name] for name in required]
    extra_cols = [name for name in df.columns if name not in matched_cols]
    if required + extra_cols == df.columns:
        return df
    return df.select(*map(quoted, matched_cols + extra_cols)).toDF(
        *required, *extra_cols
    )


def create_csv_reader(spark: SparkSession, header: str) -> DataFrameReader:
    """Create a reader with an all-string schema for CSV files that share the given ``header``.

    Without schema inference, files are scanned once and a malformed value cannot affect how other
    values are parsed. Blank or duplicate column names are replaced with ``column_<position>``.
    """
    names: list[str] = []
    for position, name in enumerate(
        map(str.strip, next(csv.reader([header]))), start=1
    ):
        is_valid = name and name.lower() not in map(str.lower, names)
        names.append(name if is_valid else f"column_{position}")
    reader = spark.read.format("csv").options(**CSV_OPTIONS)
    return reader.schema(to_ddl(dict.fromkeys(names, "string")))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def read_extract(spark: SparkSession, path: str, required: Iterable[str]) -> DataFrame:
    """Read a file or directory as Parquet if the path ends in ``.parquet``, otherwise as CSV.

    Each CSV file is parsed using its own header, so column order and extra columns may vary. A
    missing source, or a required column missing from any file, raises an error rather than
    returning an empty result.
    """
    if not StoragePath(spark, path).exists():
        raise FileNotFoundError(f"no extract at {path}")
    if path.rstrip("/").endswith(".parquet"):
        return align_columns(spark.read.parquet(path), required, path)
    if not (files_by_header := _group_files_by_header(spark, path)):
        raise MissingColumnsError(f"{path} has no header line")
    return union_by_name(
        align_columns(create_csv_reader(spark, header).load(files), required, files[0])
        for header, files in files_by_header.items()
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the CSV files at ``path`` by header line, skipping blank files."""
    location = StoragePath(spark, path)
    if not location.has_several_files():
        header = location.first_line()
        return {header: [escape_glob(path)]} if header else {}

    # Use a separate session configured for one task per file.
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", _NO_SPLIT_PARTITION_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", _NO_SPLIT_PARTITION_BYTES)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    files_by_header = defaultdict(list)
    pending = [escape_glob(path)]
    # Retry files that returned no header: they are either blank or still ended up sharing a task.
    while pending:
        lines_df = session.read.text(pending, recursiveFileLookup=True)
        if not (headers := _read_first_header_per_task(lines_df)):
            break
        for file, header in headers.items():
            files_by_header[header].append(escape_glob(unquote(file)))
        pending = [
            escape_glob(unquote(file))
            for file in lines_df.inputFiles() - headers.keys()
        ]
    return {header: sorted(files) for header, files in sorted(files_by_header.items())}


def _read_first_header_per_task(lines_df: DataFrame) -> dict[str, str]:
    """Map files to their headers, stopping each scan task at the first header it finds."""
    text = regexp_replace(make_valid_utf8("value"), "^\ufeff", "")
    candidates_df = (
        lines_df.filter(col("_metadata.file_block_start") == 0)
        .select(input_file_name().alias("file"), text.alias("header"))
        .filter(col("header").rlike(_NON_WHITESPACE_PATTERN))
    )
    # The limit stops each task after one row; the observation captures rows the limit discards.
    observation = Observation()
    observed_df = candidates_df.observe(
        observation, collect_list(struct("file", "header")).alias("rows")
    )
    return (
        dict(reversed(observation.get["rows"])) if observed_df.limit(1).count() else {}
    )


def get_raw_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a raw table: ``<name>.csv`` if it exists, else ``<name>.parquet``."""
    stem = f"{data_dir.rstrip('/')}/{name}"
    return (
        f"{stem}.csv"
        if StoragePath(spark, f"{stem}.csv").exists()
        else f"{stem}.parquet"
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table defined in ``schemas.RAW_TABLE_SCHEMAS`` from a data directory."""
    return read_extract(
        spark, get_raw_table_path(spark, data_dir, name), RAW_TABLE_SCHEMAS[name]
    )
