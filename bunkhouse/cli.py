"""Command-line interface. Exits with 0 on success, 1 if input files were rejected and 2 for invalid arguments."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.jobs.export import export_report_folders, export_reports
from bunkhouse.jobs.load import Loaded
from bunkhouse.jobs.run import load_and_report, load_table
from bunkhouse.plans.reports import REPORTS, room_statistics
from bunkhouse.plans.validation import rejected_delivery_files, typed_file_records
from bunkhouse.queries.index import all_queries
from bunkhouse.schema import TABLES
from bunkhouse.session import build_session
from bunkhouse.sinks.formats import LAYOUTS
from bunkhouse.sources.deliveries import find_delivery_files
from bunkhouse.sources.tables import read_table_stream
from bunkhouse.storage.database import Database
from bunkhouse.streaming.loads import start_delivery_load


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(
        filename=options.log_file,
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
    )
    logging.getLogger("bunkhouse").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options)
    except (FileNotFoundError, ValueError) as exc:
        parser.error(str(exc))


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the files into the database, which is made if absent, and write its four reports."""
    result = load_and_report(
        spark,
        options.rooms,
        options.students,
        options.format,
        options.database,
        warehouse=options.warehouse,
        output=options.output,
        as_of=options.as_of,
    )
    return _print_load_result(result.loaded)


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load files into one table alone."""
    return _print_load_result(
        load_table(
            spark,
            options.table,
            options.path,
            options.database,
            warehouse=options.warehouse,
        )
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Name the files that a load would refuse, without loading anything."""
    records = typed_file_records(
        *find_delivery_files(spark, options.rooms, options.students)
    )
    return _print_rejected_files(rejected_delivery_files(records))


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write reports on a database as it is."""
    database = Database.existing(spark, options.database, options.warehouse)
    statistics = room_statistics(database.rooms(), database.students(), options.as_of)
    report_names = [name for name, _ in options.reports] or list(REPORTS)
    limits = {name: limit for name, limit in options.reports if limit is not None}
    export = export_report_folders if options.folders else export_reports
    export(statistics, options.output, options.format, report_names, limits)
    return 0


def _remove_rooms(spark: SparkSession, options: argparse.Namespace) -> int:
    """Remove rooms together with their students."""
    room_ids_df = spark.createDataFrame(
        [(room_id,) for room_id in options.room_ids], "room_id bigint"
    )
    Database.existing(spark, options.database, options.warehouse).remove_rooms(
        room_ids_df
    )
    return 0


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rewrite both tables without removed rows and small files."""
    Database.existing(spark, options.database, options.warehouse).compact()
    return 0


def _follow(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the deliveries that arrive as Parquet files in a folder, and keep the report document current."""
    database = Database(spark, options.database, options.warehouse)
    deliveries_df = read_table_stream(spark, options.inbox, "deliveries")
    rejections = database.refused_files.rows
    previous_batch = rejections.last_batch()
    stream = start_delivery_load(
        database,
        deliveries_df,
        options.output,
        options.format,
        options.as_of,
        options.every,
    )
    stream.awaitTermination()
    return _print_rejected_files(rejections.read(after=previous_batch))


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query over a folder of Parquet tables."""
    options.query(spark, options.tables).write.parquet(options.result)
    return 0


def _print_load_result(result: Loaded) -> int:
    print(
        f"added {result.rooms.count():,} rooms and {result.students.count():,} students"
    )
    return _print_rejected_files(result.refused)


def _print_rejected_files(rejected_df: DataFrame) -> int:
    exit_code = 0
    for row in rejected_df.orderBy("file_id", "table_name").toLocalIterator():
        print(f"refused {row.table_name} file {row.file_id}: {row.reason}")
        exit_code = 1
    return exit_code


def _report_request(text: str) -> tuple[str, int | None]:
    name, _, limit = text.partition("=")
    return name, int(limit) if limit else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bunkhouse", description="Load rooms and students, and report on them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *argument_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for add_arguments in argument_groups:
            add_arguments(subparser)
        subparser.add_argument(
            "--log-file", help="where to log progress (default: standard error)"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("run", _run, _add_inputs, _add_output, _add_database)
    add_command("load", _load, _add_table_input, _add_database)
    add_command("check", _check, _add_inputs)
    add_command("report", _report, _add_output, _add_report_choice, _add_database)
    add_command("remove-rooms", _remove_rooms, _add_database).add_argument(
        "room_ids", nargs="+", type=int, metavar="ID"
    )
    add_command("compact", _compact, _add_database)
    add_command("follow", _follow, _add_inbox, _add_output, _add_database)
    add_command("query", _query, _add_query_choice)
    return parser


def _add_inputs(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "rooms",
        help="a .json or .jsonl file of rooms, or a folder of such files named by number",
    )
    parser.add_argument("students", help="the same for students")


def _add_table_input(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", choices=list(TABLES))
    parser.add_argument(
        "path", help="a .json or .jsonl file, or a folder of such files named by number"
    )


def _add_inbox(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("inbox", help="the folder to watch")
    parser.add_argument(
        "--every",
        help="keep running and look this often, as in '1 minute' (default: look once)",
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("format", choices=list(LAYOUTS))
    parser.add_argument(
        "--output",
        default=".",
        help="the folder to write to (default: the current one)",
    )
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the date on which ages are taken (default: today)",
    )


def _add_database(parser: argparse.ArgumentParser) -> None:
    name = os.environ.get("BUNKHOUSE_DATABASE")
    parser.add_argument(
        "--database",
        default=name,
        required=not name,
        help="its name (default: $BUNKHOUSE_DATABASE)",
    )
    parser.add_argument(
        "--warehouse",
        default=os.environ.get("BUNKHOUSE_WAREHOUSE"),
        help="the folder of all databases (default: $BUNKHOUSE_WAREHOUSE, or else Spark's warehouse)",
    )


def _add_report_choice(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--report",
        dest="reports",
        action="append",
        default=[],
        type=_report_request,
        metavar="NAME[=LIMIT]",
        help=f"one of {', '.join(REPORTS)}; may be repeated (default: all)",
    )
    parser.add_argument(
        "--folders",
        action="store_true",
        help="write a folder per report instead of one document",
    )


def _add_query_choice(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in all_queries():
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("tables", help="the folder of input tables")
        subparser.add_argument(
            "result", help="a new folder for the result, which is written as Parquet"
        )
        subparser.set_defaults(query=query)
