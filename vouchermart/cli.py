"""Command-line interface with one subcommand per job type."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from vouchermart.maintenance.backfill import backfill_dates
from vouchermart.maintenance.cleanup import storage_report
from vouchermart.maintenance.late_payments import merge_late_payments
from vouchermart.maintenance.vouchers import upsert_vouchers, voucher_table
from vouchermart.plans.jobs import load_table
from vouchermart.plans.loads import JOBS, LOADS, get_reporting_table
from vouchermart.plans.refresh import RefreshAttempt, RefreshError
from vouchermart.reports import REPORTS, publish_report, get_report_options
from vouchermart.session import build_session
from vouchermart.sources import Sources, read_checked
from vouchermart.sources.exports import ingest_orders, ingest_reviews
from vouchermart.storage import Table
from vouchermart.streaming.jobs import STREAMS
from vouchermart.streaming.live_table import LandingZone

INGESTS = {"orders": ingest_orders, "reviews": ingest_reviews}

PATH_HELP = {
    "source": "folder of the source tables",
    "target": "folder of the tables that are written",
    "batch": "Parquet file or folder with the new rows",
    "export": "folder of the text files",
    "landing": "folder with one directory of arriving Parquet files per source table",
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vouchermart").setLevel(logging.INFO)
    return args.run(build_session(f"vouchermart {args.command}"), args) or 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild the reporting tables; the exit code is 1 if any load fails."""
    refresh = RefreshAttempt(Sources(spark, args.source), args.target, args.run_date)
    try:
        outcomes = refresh.run(args.jobs, args.resume)
    except RefreshError as exc:
        outcomes = exc.outcomes
    for outcome in outcomes:
        detail = outcome.error or (
            "" if outcome.row_count is None else f"{outcome.row_count} rows"
        )
        print(
            f"{refresh.run_date} {outcome.table_name:<28} {outcome.status:<7} {detail}"
        )
    return 0 if all(outcome.finished for outcome in outcomes) else 1


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one reporting table directly from the source tables."""
    print(
        f"{args.table}: {load_table(spark, args.source, args.table, args.target).count()} rows"
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a range of order dates in the final order table."""
    final_table = get_reporting_table(spark, args.target, "transaction_final")
    backfill_dates(Sources(spark, args.source), final_table, args.first, args.last)


def _merge_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late-arriving payment records into the final order table."""
    final_table = get_reporting_table(spark, args.target, "transaction_final")
    late_payments = read_checked(spark, "payment_transaction", args.batch)
    report = merge_late_payments(
        Sources(spark, args.source), final_table, late_payments
    )
    for action in ("INSERTED", "DELETED"):
        print(f"{action}: {report.filter(report.merge_action == action).count()} rows")


def _upsert_vouchers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of order lines into the current vouchers table."""
    lines = read_checked(spark, "order_line", args.batch)
    upsert_vouchers(voucher_table(spark, args.target), lines)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a CSV export of orders or a JSON export of reviews."""
    loaded, quarantined = INGESTS[args.kind](spark, args.export, args.target)
    print(f"{args.kind}: {loaded.count()} loaded, {quarantined.count()} quarantined")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute an audit, report or model and write it to a table of the same name."""
    options = {
        option: getattr(args, option) for option in get_report_options(args.name)
    }
    report = publish_report(spark, args.name, args.source, args.target, **options)
    print(f"{args.name}: {report.count()} rows")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume the streaming query for a live table."""
    landing = LandingZone(spark, args.landing, args.files_per_batch)
    live_table = STREAMS[args.name].open(
        landing, Sources(spark, args.source), args.target
    )
    live_table = replace(live_table, free_replaced=args.free_replaced)
    if args.every:
        live_table.start(processingTime=args.every).awaitTermination()
    else:
        live_table.catch_up()


def _storage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the active and stored row counts of each reporting table."""
    for name, run_date, active_rows, stored_rows in sorted(
        storage_report(spark, args.target).collect()
    ):
        print(
            f"{run_date} {name:<28} {active_rows} of {stored_rows} stored rows in use"
        )


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories of a table that its current version doesn't reference."""
    for directory in Table(spark, f"{args.target}/{args.table}").unused_folders():
        print(directory)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vouchermart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _add_path_arguments(subparser, *path_options)
        return subparser

    refresh_parser = add_command("refresh", _refresh, "source", "target")
    refresh_parser.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=JOBS, help="default: both"
    )
    refresh_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="default: yesterday"
    )
    refresh_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep what the last attempt at this date finished",
    )
    add_command("load", _load, "source", "target").add_argument("table", choices=LOADS)

    backfill_parser = add_command("backfill", _backfill, "source", "target")
    backfill_parser.add_argument("--first", type=date.fromisoformat, required=True)
    backfill_parser.add_argument("--last", type=date.fromisoformat, required=True)
    add_command("merge-payments", _merge_payments, "source", "target", "batch")
    add_command("upsert-vouchers", _upsert_vouchers, "target", "batch")
    add_command("ingest", _ingest, "export", "target").add_argument(
        "kind", choices=INGESTS
    )
    _add_report_subcommands(add_command("report", _report))

    stream_parser = add_command("stream", _stream, "landing", "source", "target")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=LandingZone.files_per_batch
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; default: catch up, then stop"
    )
    stream_parser.add_argument(
        "--free-replaced",
        action="store_true",
        help="remove this run's writes once compacted",
    )
    add_command("storage", _storage, "target")
    add_command("unused", _unused, "target").add_argument("table")
    return parser


def _add_report_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per report, exposing the report's keyword arguments as options."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, report in REPORTS.items():
        description = inspect.getdoc(report)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_path_arguments(subparser, "source", "target")
        for option, default in get_report_options(name).items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=date.fromisoformat if isinstance(default, date) else type(default),
                default=default,
                help="default: %(default)s",
            )


def _add_path_arguments(parser: argparse.ArgumentParser, *path_options: str) -> None:
    for option in path_options:
        parser.add_argument(f"--{option}", required=True, help=PATH_HELP[option])
