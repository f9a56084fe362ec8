"""Command-line interface. Each job, check and report is exposed as a subcommand named after its function."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.learning import queries as learning
from storemart.models import queries as models
from storemart.plans import jobs
from storemart.quality import queries as quality
from storemart.reports import queries as reports
from storemart.session import build_session, materialize
from storemart.streaming import jobs as streams

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in (jobs, streams, models, quality, reports, learning)
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}

# Commands whose result has a `status` column. They exit with code 1 if any row failed, as `check_*` commands do
# if they return any rows, so that a scheduler can trigger an alert.
STATUS_COMMANDS = (
    "gated_build",
    "daily_run",
    "raw_quality_scan",
    "staging_check_report",
    "mart_check_report",
    "full_check_report",
    "audit_marts",
    "source_freshness",
    "source_contract_check",
)

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_DATETIME_OPTION = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"}
_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction}

# argparse settings for the command functions' parameters, keyed by parameter name.
OPTIONS = {
    "data_dir": {
        "help": "folder with the raw sources as Parquet, or a warehouse they were loaded into"
    },
    "csv_dir": {"help": "folder with the CSV exports"},
    "sheets_dir": {"help": "folder with the sheet's tabs, as CSV or Parquet"},
    "warehouse_dir": {"help": "folder in which tables are stored", "required": True},
    "as_of": _DATETIME_OPTION | {"help": "the clock of the run, in UTC (default: now)"},
    "start": _DATE_OPTION | {"help": "first day of the range"},
    "end": _DATE_OPTION | {"help": "last day of the range"},
    "trading_start": _DATE_OPTION | {"help": "first day of trade"},
    "cutoff": _DATE_OPTION | {"help": "learn only from what happened before this day"},
    "cutoffs": _DATETIME_OPTION
    | {"nargs": "*", "help": "arrival times at which to cut the feeds into batches"},
    "close": _DATETIME_OPTION | {"help": "report changes to the days before this time"},
    "days": {"type": int, "help": "number of days to report on or to forecast"},
    "periods": {
        "type": int,
        "nargs": "+",
        "metavar": "DAYS",
        "help": "report periods in days",
    },
    "keep_days": {"type": int, "help": "expire loads older than this (default: 90)"},
    "marts": {"nargs": "+", "metavar": "MART", "help": "build only these marts"},
    "fact": {"help": "the fact to backfill (default: fct_orders)"},
    "text": {"help": "one SELECT over the published views"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch at this interval, such as '1 minute'",
    },
    "by_date": _BOOLEAN_OPTION
    | {"help": "partition the feeds, and the order, line and delivery facts, by day"},
    "dependants": _BOOLEAN_OPTION
    | {"help": "also rebuild the stored marts that read the fact (default)"},
    "resume": _BOOLEAN_OPTION
    | {"help": "carry on where an interrupted run of this day stopped (default)"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function and one option per function parameter."""
    parser = argparse.ArgumentParser(
        prog="storemart", description="Analytics for an online supermarket."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        doc = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for param in list(inspect.signature(func).parameters.values())[1:]:
            base_kwargs = {
                "required": param.default is param.empty,
                "default": argparse.SUPPRESS,
            }
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **base_kwargs | OPTIONS[param.name]
            )
            if param.name == "as_of":
                subparser.set_defaults(as_of=datetime.now(UTC).replace(tzinfo=None))
        subparser.add_argument(
            "--output", help="write the whole result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows to print (default: 100)",
        )
    return parser


def _get_failures(command: str, result_df: DataFrame) -> DataFrame | None:
    if command in STATUS_COMMANDS:
        return result_df.filter(F.col("status").isin("fail", "failed", "skipped"))
    if command == "refresh_ops_dimensions":
        return result_df.filter(~F.col("published"))
    return result_df if command.startswith("check_") else None


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print or write its result, and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    output_dir = args.pop("output")
    num_rows = args.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()

    result_df = COMMANDS[command](spark, **args)
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.schema(result_df.schema).parquet(output_dir)
    elif _get_failures(command, result_df) is not None:
        result_df = materialize(result_df)
    result_df.show(num_rows, truncate=False)

    failures_df = _get_failures(command, result_df)
    return 0 if failures_df is None or failures_df.isEmpty() else 1
