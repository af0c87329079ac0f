"""Build, maintain and query a loan-default datamart."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from loanmart.book import StoredLoanBook, open_book
from loanmart.catalog import QUERIES
from loanmart.plans import stages, training, updates
from loanmart.plans.backfill import Backfill, ExtractPaths, count_stored_rows
from loanmart.runtime import create_session
from loanmart.schemas import RAW_TABLE_SCHEMAS, LEDGER
from loanmart.settings import (
    DEFAULT_LABEL,
    FIRST_MONTH,
    LAST_MONTH,
    LabelDefinition,
    month_starts,
)
from loanmart.sources.datamart import Datamart
from loanmart.sources.extracts import read_extract


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all seven tables for a range of months. Run it again to resume after a stop."""
    job = Backfill(
        Datamart(spark, args.datamart),
        ExtractPaths(args.ledger, args.attributes, args.financials),
        args.start or FIRST_MONTH,
        args.end or LAST_MONTH,
        _resolve_label_definition(spark, args),
        args.months_per_step,
    )
    job.build()
    if args.recount:
        counts = count_stored_rows(job.mart, job.dates).orderBy(
            "table_name", "snapshot_date"
        )
        counts.show(3 * len(job.dates) + 4, truncate=False)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one snapshot date from a ledger extract through bronze and silver to the labels."""
    mart = Datamart(spark, args.datamart)
    ledger = read_extract(spark, args.ledger, LEDGER)
    updates.load_snapshots(
        mart, ledger, [args.date], _resolve_label_definition(spark, args)
    )


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the months that a restated ledger extract holds, and keep all others."""
    book = _open_stored_book(spark, args)
    ledger = read_extract(spark, args.ledger, LEDGER)
    updates.load_snapshots(
        book.mart,
        ledger,
        _writable_months(book),
        _resolve_label_definition(spark, args),
    )


def relabel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the label store from silver, usually under another definition of default."""
    book = _open_stored_book(spark, args)
    stored = book.mart.silver_loans.stored_dates()
    dates = [day for day in stored if day.replace(day=1) in book.dates]
    stages.build_gold_labels(book.mart, dates, _resolve_label_definition(spark, args))


def merge_ledger_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert late and corrected ledger rows into silver and refresh their months' labels."""
    feed = read_extract(spark, args.feed, RAW_TABLE_SCHEMAS["ledger_feed"])
    book = _open_stored_book(spark, args)
    updates.apply_ledger_feed(
        book.mart, feed, _writable_months(book), _resolve_label_definition(spark, args)
    )


def merge_financials_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert financial records into the dated feature table, which is built first if need be."""
    book = _open_stored_book(spark, args)
    feed = read_extract(spark, args.feed, RAW_TABLE_SCHEMAS["financials_feed"])
    updates.apply_financials_feed(book.mart, feed, args.rebuild)


def refresh_training(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the training table, marking what differs from when it was first stored."""
    book = _open_stored_book(spark, args)
    if args.rebuild or not book.mart.gold_training_baseline.exists():
        training.store_training_table(book.mart, book.dates)
    else:
        training.refresh_training_table(book.mart, book.dates)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run reports, models or streaming jobs over a datamart or a folder of raw tables."""
    shared = len(args.names) > 1
    book = open_book(
        spark,
        args.data,
        args.start,
        args.end,
        shared=shared,
        deliveries_dir=args.deliveries,
    )
    for name in args.names:
        options = (
            {"target": f"{args.target}/{name}"} if args.target and _keeps(name) else {}
        )
        result = QUERIES[name](spark, book, **options)
        if args.output:
            result.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            result.show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    datamart, months, label = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    datamart.add_argument(
        "--datamart", required=True, help="the datamart's root folder"
    )
    months.add_argument(
        "--start", type=date.fromisoformat, help="a day of the first month"
    )
    months.add_argument(
        "--end", type=date.fromisoformat, help="a day of the last month"
    )
    label.add_argument("--dpd", type=int, help="days past due that make a default")
    label.add_argument(
        "--mob", type=int, help="month on book at which loans are labeled"
    )

    parser = argparse.ArgumentParser(prog="loanmart", description=__doc__)
    parser.set_defaults(start=None, end=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def add(job, *shared: argparse.ArgumentParser, paths: Sequence[str] = ()):
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, parents=shared, help=job.__doc__)
        command.set_defaults(job=job)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        return command

    command = add(
        backfill, datamart, months, label, paths=["ledger", "attributes", "financials"]
    )
    command.add_argument(
        "--months-per-step", type=int, help="months to commit at a time"
    )
    command.add_argument(
        "--recount",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="finish by reading the stored tables to count their rows",
    )
    command = add(snapshot, datamart, label, paths=["ledger"])
    command.add_argument(
        "--date", type=date.fromisoformat, required=True, help="any single day"
    )
    add(restate, datamart, months, label, paths=["ledger"])
    add(relabel, datamart, months, label)
    add(merge_ledger_feed, datamart, months, label, paths=["feed"])
    command = add(merge_financials_feed, datamart, paths=["feed"])
    command.add_argument(
        "--rebuild", action="store_true", help="start again from silver"
    )
    command = add(refresh_training, datamart, months)
    command.add_argument(
        "--rebuild", action="store_true", help="make this the new baseline"
    )
    command = add(query, months, paths=["data"])
    command.add_argument(
        "names", nargs="+", choices=QUERIES, metavar="name", help="see: list"
    )
    command.add_argument(
        "--deliveries", help="the folder of feeds and uploads, if not --data"
    )
    command.add_argument(
        "--target", help="keep tables, models and checkpoints in TARGET/name"
    )
    command.add_argument(
        "--output", help="write each result to a new Parquet folder OUTPUT/name"
    )
    command.add_argument(
        "--rows", type=int, default=50, help="rows to print without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:33} {inspect.getdoc(function).splitlines()[0]}")
        return
    if args.command == "query" and args.target and not any(map(_keeps, args.names)):
        parser.error("a query that keeps nothing takes no --target")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("loanmart").setLevel(logging.INFO)
    args.job(spark or create_session(), args)


def _keeps(name: str) -> bool:
    return "target" in inspect.signature(QUERIES[name]).parameters


def _open_stored_book(spark: SparkSession, args: argparse.Namespace) -> StoredLoanBook:
    book = open_book(spark, args.datamart, args.start, args.end)
    if not isinstance(book, StoredLoanBook):
        raise FileNotFoundError(f"no datamart at {args.datamart}; run a backfill first")
    return book


def _writable_months(book: StoredLoanBook) -> list[date]:
    """The months that an update may write: unless an end was given, none that is yet to begin."""
    if not book.open_ended:
        return book.dates
    return month_starts(book.dates[0], max(book.dates[-1], date.today()))


def _resolve_label_definition(
    spark: SparkSession, args: argparse.Namespace
) -> LabelDefinition:
    """The definition asked for. What is left open follows the one that was last used."""
    stored = Datamart(spark, args.datamart).label_definition() or DEFAULT_LABEL
    return LabelDefinition(
        stored.dpd if args.dpd is None else args.dpd,
        stored.mob if args.mob is None else args.mob,
    )
