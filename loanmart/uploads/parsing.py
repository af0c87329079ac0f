"""Parse uploaded CSV files, using each file's own header.

An upload is one row with the whole file in ``csv_text``. Files are parsed independently, and a
malformed file cannot fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode_outer,
    replace,
    sequence,
    size,
    transform,
    when,
)

from loanmart.functions import csv_text
from loanmart.functions.arrays import name_array
from loanmart.functions.parsing import parse_text
from loanmart.schemas import EXTRACTS

ALL_EXTRACT_COLUMNS = list(
    dict.fromkeys(name for schema in EXTRACTS.values() for name in schema)
)
RECORDS_PER_CHUNK = 1_000


def chunk_uploads(uploads: DataFrame) -> DataFrame:
    """Split files into chunks of ``records``, repartitioned so a large file spans many tasks.

    Every file has a chunk with ``records_before`` 0, even if it has no records. Each chunk
    includes its file's ``header``, ``missing_columns`` (null for an unknown target table) and
    ``accepted`` flag. The first chunk of a rejected file holds its content in ``rejected_text``.
    """
    lines = col("lines")
    offset = col("records_before")
    missing_columns = array_join(array_except(_target_columns(), "header"), ",")
    last_record_index = greatest(size(lines) - 2, lit(0))
    chunk_columns = {
        "records": F.slice(lines, offset + 2, RECORDS_PER_CHUNK),
        "rejected_text": when(~col("accepted") & (offset == 0), col("csv_text")),
    }
    chunk_offsets = sequence(lit(0), last_record_index, lit(RECORDS_PER_CHUNK))
    return (
        uploads.withColumn("lines", csv_text.split_lines(col("csv_text")))
        .withColumn("header", _parse_header(lines))
        .withColumn("missing_columns", missing_columns)
        .withColumn("accepted", col("missing_columns").eqNullSafe(""))
        .withColumn("records_before", explode(chunk_offsets))
        .withColumns(chunk_columns)
        .drop("lines", "csv_text")
        .repartition("upload_id", "records_before")
    )


def scan_uploads(
    uploads: DataFrame, columns: Sequence[str] = ALL_EXTRACT_COLUMNS
) -> DataFrame:
    """Return the valid records of accepted files as string columns, numbered within each file.

    A column that is not in the target table's schema is null, even if the file contains it.
    """

    def get_position(name: Column) -> Column:
        return when(array_contains(_target_columns(), name), _header_position(name))

    column_exprs = (
        f"get(bound, {index}) AS {name}" for index, name in enumerate(columns)
    )
    return _align_valid_records(uploads, columns, get_position).selectExpr(
        "upload_id",
        "records_before + index + 1 AS record_no",
        "target_table",
        *column_exprs,
    )


def parse_uploaded_extract(
    uploads: DataFrame, table: str, reserved: Collection[str] = ()
) -> DataFrame:
    """Return the valid records of a table's accepted files: schema columns first, then any extras.

    Blank and ``reserved`` column names are excluded. An extra column is null for files without it.
    An extract has one line per record, so a carriage return in a cell is replaced with a space.
    """
    table_uploads = uploads.filter(col("target_table") == table)
    headers = table_uploads.select(
        _parse_header(csv_text.split_lines(col("csv_text"))).alias("header")
    )
    accepted_headers = headers.filter(
        size(array_except(name_array(EXTRACTS[table]), "header")) == 0
    )
    header_names = {
        name
        for (name,) in accepted_headers.select(explode("header")).distinct().collect()
    }
    columns = [
        *EXTRACTS[table],
        *sorted(header_names - {"", *EXTRACTS[table], *reserved}),
    ]
    records = _align_valid_records(table_uploads, columns, _header_position)
    column_exprs = (
        replace(get("bound", i), lit("\r"), lit(" ")) for i in range(len(columns))
    )
    return records.select(*column_exprs).toDF(*columns)


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each accepted file from its valid records."""
    deduplicated_names = transform(
        "header",
        lambda name, index: when(array_position("header", name) == index + 1, name),
    )
    chunks = (
        chunk_uploads(uploads)
        .filter("accepted")
        .withColumn("names", deduplicated_names)
    )
    # Keep malformed records and header-only files, with null cells, so every column gets a row.
    is_valid = csv_text.is_valid_record(col("line"), size("names"))
    fields = (
        chunks.select("upload_id", "names", explode_outer("records").alias("line"))
        .withColumn("cells", when(is_valid, csv_text.split_record(col("line"))))
        .select("*", posexplode_outer("names").alias("index", "column_name"))
        .filter(col("column_name").isNotNull())
        .withColumns(
            {"column_no": col("index") + 1, "cell": parse_text(get("cells", "index"))}
        )
    )
    cell = col("cell")
    inferred_type = when(count(cell) == 0, "string")
    for type_name, is_compatible in csv_text.type_compatibility_checks(cell).items():
        inferred_type = inferred_type.when(
            bool_and(cell.isNull() | is_compatible), type_name
        )
    return fields.groupBy("upload_id", "column_name", "column_no").agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        count_if(col("cells").isNotNull() & cell.isNull()).alias("empty_cells"),
    )


def _align_valid_records(
    uploads: DataFrame, columns: Sequence[str], get_position: Callable[[Column], Column]
) -> DataFrame:
    """Return accepted files' valid records, with cells aligned to ``columns`` in array ``bound``."""
    aligned_cells = transform(
        "positions", lambda index: parse_text(get("cells", index))
    )
    return (
        chunk_uploads(uploads)
        .filter("accepted")
        .withColumn("width", size("header"))
        .withColumn("positions", transform(name_array(columns), get_position))
        .select("*", posexplode_outer("records").alias("index", "line"))
        .filter(csv_text.is_valid_record(col("line"), col("width")))
        .withColumn("cells", csv_text.split_record(col("line")))
        .withColumn("bound", aligned_cells)
    )


def _parse_header(lines: Column) -> Column:
    return coalesce(csv_text.header_names(get(lines, 0)), array())


def _header_position(name: Column) -> Column:
    """Return the zero-based index of the first ``name`` in the header, or -1 if it is absent."""
    return array_position("header", name).cast("int") - 1


def _target_columns() -> Column:
    """Return the sorted column names of the upload's target table, or null if it is unknown."""
    target_table = col("target_table")
    return coalesce(
        *(
            when(target_table == table, name_array(sorted(schema)))
            for table, schema in EXTRACTS.items()
        )
    )
