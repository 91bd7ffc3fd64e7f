"""End-to-end job: load room and student JSON files, run the reports and export them as one document."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from bunkhouse.jobs.export import export_reports
from bunkhouse.jobs.load import Loaded, load
from bunkhouse.plans.intake import (
    validate_files,
    check_listed_files,
    validate_table_files,
)
from bunkhouse.plans.reports import room_statistics
from bunkhouse.schema import TABLES
from bunkhouse.session import run_concurrently
from bunkhouse.sinks.formats import get_layout
from bunkhouse.sources.deliveries import find_delivery_files
from bunkhouse.storage.database import Database, validate_database_name
from bunkhouse.storage.scratch import released


@dataclass(frozen=True)
class RunResult:
    """The updated database, load result and report document path from one run."""

    database: Database
    loaded: Loaded
    document: str


def load_files(database: Database, rooms_path: str, students_path: str) -> Loaded:
    """Load two JSON files, or two folders whose files are paired into deliveries by number."""
    with released(database.spark):
        return load(database, validate_files(database.spark, rooms_path, students_path))


def load_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    database_name: str,
    *,
    warehouse: str | None = None,
) -> Loaded:
    """Load a JSON file, or a folder of numbered JSON files, into either `rooms` or `students`.

    Creates the database if needed. An unknown table, missing path or invalid database name raises before any work starts.
    """
    if table_name not in TABLES:
        raise ValueError(f"Unknown table {table_name!r}; choose {' or '.join(TABLES)}")
    validate_database_name(database_name)
    with released(spark):
        validated = validate_table_files(spark, path, TABLES[table_name])
        return load(Database(spark, database_name, warehouse), validated)


def load_and_report(
    spark: SparkSession,
    rooms_path: str,
    students_path: str,
    output_format: str,
    database_name: str,
    *,
    warehouse: str | None = None,
    output: str = ".",
    as_of: date | None = None,
) -> RunResult:
    """Load the files into a database, creating it if needed, and write its four reports to `<output>/result.<format>`.

    A missing path, a format other than `json` or `xml`, or an invalid database name raises before any work starts.
    """
    get_layout(output_format)
    validate_database_name(database_name)
    validate_input = partial(
        check_listed_files, *find_delivery_files(spark, rooms_path, students_path)
    )
    with released(spark):
        validated, database = run_concurrently(
            spark, validate_input, partial(Database, spark, database_name, warehouse)
        )
        load_result = load(database, validated)
    statistics = room_statistics(database.rooms(), database.students(), as_of)
    return RunResult(
        database, load_result, export_reports(statistics, output, output_format)
    )
