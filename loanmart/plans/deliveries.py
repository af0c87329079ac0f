"""Backfill from deliveries of uploaded CSV files with evolving schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline_outer, lit, struct

from loanmart.plans.backfill import Backfill, ExtractPaths
from loanmart.runtime import run_concurrently, new_work_dir
from loanmart.schemas import EXTRACTS, SILVER_CUSTOMERS, SILVER_LOANS, quoted
from loanmart.settings import FIRST_MONTH, LAST_MONTH
from loanmart.sources.datamart import Datamart
from loanmart.sources.extracts import union_by_name
from loanmart.sources.tables import Table
from loanmart.uploads.parsing import parse_uploaded_extract

_ID_COLUMNS = ["loan_id", "customer_id", "snapshot_date"]


def backfill_from_uploads(
    mart: Datamart, uploads_df: DataFrame, dates: Sequence[date]
) -> None:
    """Backfill a range of months from the valid records in one delivery's accepted files.

    Extra columns are propagated to silver unless their names collide with the silver schema.
    """
    staging_dir = new_work_dir(mart.spark, "delivery")

    def write_extract(table: str) -> str:
        path = f"{staging_dir}/{table}.parquet"
        reserved_columns = SILVER_LOANS if table == "loan_ledger" else SILVER_CUSTOMERS
        parse_uploaded_extract(uploads_df, table, reserved_columns).write.parquet(path)
        return path

    paths = run_concurrently(
        mart.spark, *(partial(write_extract, table) for table in EXTRACTS)
    )
    start = min(dates, default=LAST_MONTH)
    end = max(dates, default=FIRST_MONTH)
    Backfill(mart, ExtractPaths(*paths), start, end).build()


def unpivot_extra_columns(mart: Datamart) -> DataFrame:
    """Unpivot the columns outside the silver schemas into one row per non-null value.

    A source row with no such values appears once, with a null column name and value.
    """
    unpivoted_df = union_by_name(
        map(_unpivot_table_extra_columns, (mart.silver_loans, mart.silver_customers))
    )
    return unpivoted_df.select("table_name", *_ID_COLUMNS, "column_name", "cell_text")


def _unpivot_table_extra_columns(table: Table) -> DataFrame:
    df = table.read(extra_columns=True) if table.exists() else table.empty()
    extra_columns = (name for name in df.columns if name not in table.schema)
    pairs = array(
        *(struct(lit(name), col(quoted(name)).cast("string")) for name in extra_columns)
    )
    cells = pairs.cast("array<struct<column_name string, cell_text string>>")
    return df.select(
        lit(table.name).alias("table_name"),
        *(name for name in _ID_COLUMNS if name in table.schema),
        inline_outer(F.filter(cells, lambda cell: cell["cell_text"].isNotNull())),
    )
