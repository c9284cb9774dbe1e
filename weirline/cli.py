"""The command line: collect from the source, follow landed pages, repair gaps, or run a plan."""

import argparse
import os
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weirline.jobs.collection import Source, Target, collect_live
from weirline.jobs.repair import Repair
from weirline.plans.catalog import all_plans, writes_tables
from weirline.session import build_session
from weirline.sinks.database import Database
from weirline.sources.fetching import DEFAULT_CONCURRENCY
from weirline.sources.tables import ParquetTableSource, read_registry
from weirline.sources.transports import HttpSource, BasicAuthCredentials
from weirline.storage.scratch import scratch_scope
from weirline.streaming.landed import load_landed_pages

_CREDENTIALS_HELP = """\
Logins are read from the environment, so that they show in no process list:
WEIRLINE_SOURCE_USER, WEIRLINE_SOURCE_PASSWORD, WEIRLINE_DATABASE_USER, WEIRLINE_DATABASE_PASSWORD.
"""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, plan in sorted(all_plans().items()):
            print(f"{name:30}{plan.__doc__}")
        return 0
    with scratch_scope():
        return arguments.run(
            spark or build_session(f"weirline {arguments.command}"), arguments
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument(
        "--registry", required=True, help="the stations, as Parquet or .csv"
    )
    load_options.add_argument(
        "--target", required=True, help="folder for landing, report and history"
    )
    load_options.add_argument(
        "--database-url", help="JDBC URL of a database to load as well"
    )
    load_options.add_argument("--database-table", default="readings")
    load_options.add_argument(
        "--single-precision", action="store_true", help="store 32-bit values"
    )

    fetch_options = argparse.ArgumentParser(add_help=False)
    fetch_options.add_argument(
        "--address", required=True, help="the source's export address"
    )
    fetch_options.add_argument(
        "--max-concurrency", type=int, default=DEFAULT_CONCURRENCY
    )
    fetch_options.add_argument(
        "--timeout", type=float, default=HttpSource.timeout_s, help="in seconds"
    )
    fetch_options.add_argument("--user-agent", default=HttpSource.user_agent)

    collect_parser = subparsers.add_parser(
        "collect",
        parents=[load_options, fetch_options],
        epilog=_CREDENTIALS_HELP,
        help="collect yesterday and today",
    )
    collect_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="run as at this time"
    )
    collect_parser.set_defaults(run=_run_collect)

    repair_parser = subparsers.add_parser(
        "repair",
        parents=[fetch_options],
        epilog=_CREDENTIALS_HELP,
        help="fetch the days that runs missed",
    )
    repair_parser.add_argument(
        "--target", required=True, help="the folder that collect fills"
    )
    repair_parser.add_argument(
        "--attempt", help="name this attempt, or finish the one of that name"
    )
    repair_parser.set_defaults(run=_run_repair)

    follow_parser = subparsers.add_parser(
        "follow",
        parents=[load_options],
        epilog=_CREDENTIALS_HELP,
        help="load pages as they land",
    )
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    follow_parser.set_defaults(run=_run_follow)

    query_parser = subparsers.add_parser(
        "query", help="run a plan on a folder of tables"
    )
    query_parser.add_argument("name", choices=sorted(all_plans()), metavar="name")
    query_parser.add_argument(
        "data_dir", help="a folder of input tables, or the target of collect"
    )
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    query_parser.add_argument(
        "--folder", help="keep the tables that the plan writes here, and resume"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the plans")
    return parser


def _run_collect(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a collection and return exit status 1 if no station succeeded."""
    stations = read_registry(spark, arguments.registry)
    report = collect_live(
        stations,
        _build_source(arguments),
        _build_target(spark, arguments),
        arguments.as_of,
    )
    return 0 if "ok" in _print_statuses(report) else 1


def _run_repair(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Backfill gaps and return exit status 1 if there were ranges to fetch and none succeeded."""
    tables = ParquetTableSource(spark, arguments.target)
    default_attempt = f"{datetime.now():%Y%m%d-%H%M%S}"
    report = Repair(spark, arguments.target).refetch(
        tables.runs("pages"),
        tables.stations,
        _build_source(arguments),
        arguments.attempt or default_attempt,
    )
    status_counts = _print_statuses(report)
    return 0 if "ok" in status_counts or not status_counts else 1


def _print_statuses(report: DataFrame) -> dict[str, int]:
    counts = dict(report.groupBy("status").count().collect())
    for status, count in sorted(counts.items()):
        print(f"{status}: {count}")
    return counts


def _run_follow(spark: SparkSession, arguments: argparse.Namespace) -> int:
    stations = read_registry(spark, arguments.registry)
    load_landed_pages(
        _build_target(spark, arguments), stations, arguments.every
    ).awaitTermination()
    return 0


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    plan = all_plans()[arguments.name]
    options = {"folder": arguments.folder} if writes_tables(plan) else {}
    result = plan(spark, arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
    return 0


def _build_source(arguments: argparse.Namespace) -> Source:
    credentials = (
        BasicAuthCredentials(**_read_credentials("SOURCE"))
        if _read_credentials("SOURCE")
        else None
    )
    transport = HttpSource(credentials, arguments.user_agent, arguments.timeout)
    return Source(arguments.address, transport, arguments.max_concurrency)


def _build_target(spark: SparkSession, arguments: argparse.Namespace) -> Target:
    database = None
    if arguments.database_url:
        database = Database(
            arguments.database_url,
            arguments.database_table,
            _read_credentials("DATABASE"),
        )
    return Target(spark, arguments.target, database, arguments.single_precision)


def _read_credentials(system: str) -> dict[str, str]:
    user = os.environ.get(f"WEIRLINE_{system}_USER")
    password = os.environ.get(f"WEIRLINE_{system}_PASSWORD", "")
    return {} if user is None else {"user": user, "password": password}
