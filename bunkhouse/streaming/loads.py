"""Streaming loads. Input arrives in source order, and results do not depend on micro-batch boundaries.

Keys never expire and must also be deduplicated against rows written by other jobs, so the target
tables serve as state. Each micro-batch looks up its keys there instead of copying them to a state
store. Because the tables are sorted, scans skip the Parquet pages between those keys.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.jobs.export import export_reports
from bunkhouse.jobs.load import load, get_available_rooms
from bunkhouse.jobs.summary import RoomSummary
from bunkhouse.plans.intake import validate_delivery_table, get_valid_records
from bunkhouse.plans.loading import find_new_rooms, find_new_students
from bunkhouse.schema import ROOMS, STUDENTS
from bunkhouse.sinks.formats import get_layout
from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import materialize_counted
from bunkhouse.streaming.batches import for_each_batch


def start_delivery_load(
    database: Database,
    deliveries: DataFrame,
    output: str,
    output_format: str = "json",
    as_of: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that loads deliveries and overwrites `<output>/result.<format>` after each micro-batch.

    Reports are built from the room summary, so stored students are aggregated only once per date.
    """
    get_layout(output_format)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        load(database, validate_delivery_table(batch_df), label)
        summary = RoomSummary(database, as_of)
        summary.refresh()
        export_reports(summary.statistics(), output, output_format)

    return for_each_batch(database, "delivery_load", deliveries, process_batch, every)


def start_room_load(
    database: Database, room_records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends incoming rooms. Invalid records are dropped without failing the batch."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df, row_count = materialize_counted(get_valid_records(batch_df, ROOMS))
        database.add_rooms(find_new_rooms(valid_df, database.rooms(), row_count), label)

    return for_each_batch(database, "room_load", room_records, process_batch, every)


def start_student_load(
    database: Database, student_records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends incoming students. Invalid records are dropped without failing the batch."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        database.add_students(students_to_add(database, batch_df), label)

    return for_each_batch(
        database, "student_load", student_records, process_batch, every
    )


def students_to_add(database: Database, student_records: DataFrame) -> DataFrame:
    """Return the new, valid students to insert from one micro-batch."""
    valid_df, row_count = materialize_counted(
        get_valid_records(student_records, STUDENTS)
    )
    return find_new_students(
        valid_df, get_available_rooms(database), database.students(), row_count
    )
