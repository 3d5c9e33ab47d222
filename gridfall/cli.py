"""Load and query the game warehouse, or run a ready-made job on a folder of feed tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridfall.registry import all_jobs
from gridfall.session import build_session
from gridfall.storage import discarding_work
from gridfall.warehouse.catalog import Warehouse
from gridfall.warehouse.journal import LOADED, Load
from gridfall.warehouse.loads import Feed, GameFeed, PlayerFeed, run_loads

# Maps each `run` option to the job parameters it can set.
_JOB_OPTIONS = {"folder": ("folder", "root"), "batch_bytes": ("batch_bytes",)}
# Jobs that exist to export files and therefore require --folder.
_EXPORT_JOBS = ("campaign_export",)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a load failed."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "load" and not (arguments.moves or arguments.players):
        parser.error("load needs --moves, --players or both")
    if arguments.command == "run":
        arguments.options = _job_options(parser, arguments)

    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=arguments.log_file
    )
    logging.getLogger("gridfall").setLevel(logging.INFO)
    with discarding_work():
        return arguments.action(spark or build_session(), arguments) or 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    feeds: list[Feed] = (
        [GameFeed(arguments.moves, arguments.strict)] if arguments.moves else []
    )
    if arguments.players:
        is_multi_realm = len(arguments.players) > 1
        feeds.append(
            PlayerFeed(arguments.players if is_multi_realm else arguments.players[0])
        )
    load = Load.now(replace_existing=not arguments.append)
    if arguments.load_id is not None:
        load = replace(load, load_id=arguments.load_id)
    records = run_loads(
        _open(spark, arguments),
        feeds,
        [load],
        arguments.retain_staging,
        retry_failed=arguments.retry,
    )
    for record in records:
        outcome = (
            record.failure
            or f"{record.passed_rows} passed, {record.rejected_rows} rejected"
        )
        print(f"{record.feed} {record.status}: {outcome}")
    return int(any(record.status != LOADED for record in records))


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = _open(spark, arguments)
    warehouse.journal.read().createOrReplaceTempView("journal")
    warehouse.malformed_lines().read().createOrReplaceTempView("malformed_lines")
    _output_result(spark.sql(arguments.statement), arguments)


def _reset(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _open(spark, arguments).reset()


def _list_retired(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in _open(spark, arguments).retired_folders():
        print(folder)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _output_result(
        all_jobs()[arguments.job](spark, arguments.data_dir, **arguments.options),
        arguments,
    )


def _job_options(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> dict[str, str]:
    if arguments.job in _EXPORT_JOBS and not arguments.folder:
        parser.error(f"{arguments.job} needs a --folder to deliver to")
    parameters = inspect.signature(all_jobs()[arguments.job]).parameters
    options = {}
    for option, parameter_names in _JOB_OPTIONS.items():
        if value := getattr(arguments, option):
            if not parameters.keys() & parameter_names:
                parser.error(f"{arguments.job} takes no --{option.replace('_', '-')}")
            options |= dict.fromkeys(parameters.keys() & parameter_names, value)
    return options


def _open(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.prefix)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridfall", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "warehouse", help="the warehouse's folder, which is set up if it is new"
    )
    warehouse_parser.add_argument(
        "--prefix", default="", help="put before the layers' database names"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    load = commands.add_parser(
        "load", parents=[warehouse_parser], help="load games, players or both"
    )
    load.add_argument(
        "--moves", help="move CSV files: a file, a folder, a pattern or a URL"
    )
    load.add_argument(
        "--players", nargs="+", help="JSON page files, or one URL per realm"
    )
    load.add_argument(
        "--append", action="store_true", help="add to the tables, don't replace them"
    )
    load.add_argument("--load-id", type=int, help="makes the command safe to repeat")
    load.add_argument(
        "--retry", action="store_true", help="try a failed --load-id again"
    )
    load.add_argument(
        "--retain-staging", action="store_true", help="keep the flagged rows"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on empty or oversized numbers"
    )
    load.set_defaults(action=_load)

    sql = commands.add_parser(
        "sql", parents=[warehouse_parser, output_parser], help="query the warehouse"
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_sql)

    reset = commands.add_parser(
        "reset", parents=[warehouse_parser], help="empty all tables"
    )
    reset.set_defaults(action=_reset)

    retired = commands.add_parser(
        "retired", parents=[warehouse_parser], help="list folders no longer read"
    )
    retired.set_defaults(action=_list_retired)

    run = commands.add_parser(
        "run", parents=[output_parser], help="run a ready-made job"
    )
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder that holds the feed tables")
    run.add_argument(
        "--folder", help="where the job keeps its tables, and resumes from them"
    )
    run.add_argument(
        "--batch-bytes", type=int, help="the most that a stream reads in one batch"
    )
    run.set_defaults(action=_run)

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser
