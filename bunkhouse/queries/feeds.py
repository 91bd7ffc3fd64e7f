"""Queries that filter and load the room and student feeds of parsed but unvalidated records."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.jobs.load import load, record_rejected_files, store_rooms
from bunkhouse.jobs.quarantine import quarantine_rooms, quarantine_students
from bunkhouse.jobs.summary import RoomSummary
from bunkhouse.operators.constraints import drop_incomplete_records, drop_orphans
from bunkhouse.plans import quarantine
from bunkhouse.plans.duplicates import first_room_records, first_student_records
from bunkhouse.plans.intake import check_feed
from bunkhouse.queries.workspace import (
    AS_OF,
    create_empty_database,
    feed_intake,
    reopen_database,
    working_copy,
)
from bunkhouse.schema import ROOMS, STUDENTS
from bunkhouse.session import run_concurrently
from bunkhouse.sources.tables import read_table, read_tables
from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import released


def complete_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student records with no nulls in required fields."""
    records = read_table(spark, data_dir, "student_records")
    return drop_incomplete_records(records, STUDENTS).select(
        "seq", *STUDENTS.field_names
    )


def student_records_with_stored_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student records that reference an existing room."""
    records, rooms = read_tables(spark, data_dir, "student_records", "rooms")
    return drop_orphans(records, "room", rooms).select("seq", *STUDENTS.field_names)


def first_wins_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate students by id, keeping the earliest complete record that references an existing room."""
    return first_student_records(
        *read_tables(spark, data_dir, "student_records", "rooms")
    )


def first_wins_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate room records as if inserting them sequentially into an empty table with unique ids and names."""
    return first_room_records(read_table(spark, data_dir, "room_records"))


def incremental_room_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the room feed and return the rooms table, with the source record's `seq` for each new room."""
    rooms, room_records = read_tables(spark, data_dir, "rooms", "room_records")
    database = create_empty_database(spark)
    with released(spark):
        _, intake = run_concurrently(
            spark,
            lambda: database.add_rooms(rooms),
            lambda: check_feed(room_records, ROOMS),
        )
        load(database, intake)
    return database.rooms().select(*ROOMS.field_names, "seq")


def incremental_student_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return the students table, with the source record's `seq` for each new student."""
    with released(spark):
        steps = (partial(step, spark, data_dir) for step in (working_copy, feed_intake))
        database, intake = run_concurrently(spark, *steps)
        load(database, intake)
    return database.students().select(*STUDENTS.field_names, "seq")


def rerun_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserted and total row counts for three attempts at one load. The first stops after writing rooms."""
    database = working_copy(spark, data_dir)
    intake = feed_intake(spark, data_dir)
    counts_per_attempt = []
    for attempt in (1, 2, 3):
        database = reopen_database(database)
        start_batch = database.last_batch()
        if attempt == 1:
            store_rooms(database, record_rejected_files(database, intake))
        else:
            load(database, intake)
        counts_per_attempt.append(
            _count_table_growth(database, start_batch).selectExpr(
                f"{attempt} AS attempt", "*"
            )
        )
    return reduce(DataFrame.unionByName, counts_per_attempt)


def refresh_room_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly loaded rows into the stored room summary and return it with each row's merge action."""
    database = working_copy(spark, data_dir)
    summary = RoomSummary(database, AS_OF)
    summary.refresh()
    load(database, feed_intake(spark, data_dir))
    summary.refresh()
    return summary.statistics().select(
        "room_id",
        "room_name",
        "number_of_students",
        "average_age",
        "age_difference",
        "merge_action",
    )


def room_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room record that the load would reject, with the reason and any conflicting room id."""
    rejected = quarantine.find_rejected_rooms(
        *read_tables(spark, data_dir, "room_records", "rooms")
    )
    return quarantine_rooms(create_empty_database(spark), rejected).select(
        "seq", "id", "name", "reason", "blocking_room_id"
    )


def student_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student record that the load would reject, with the reason."""
    rooms = quarantine.rooms_after_feed(
        *read_tables(spark, data_dir, "room_records", "rooms")
    )
    records, students = read_tables(spark, data_dir, "student_records", "students")
    rejected = quarantine.find_rejected_students(records, rooms, students)
    return quarantine_students(create_empty_database(spark), rejected).select(
        "seq", "file_id", "id", "room", "reason"
    )


def missing_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms referenced by student records that will not exist after the room load, with the cause."""
    return quarantine.find_missing_rooms(
        *read_tables(spark, data_dir, "student_records", "room_records", "rooms")
    )


def _count_table_growth(database: Database, start: int) -> DataFrame:
    """Count the rows written after batch `start` and the total rows in the current snapshot of each table."""
    count_exprs = (
        f"count_if(batch > {start}) AS rows_added",
        "count(*) AS rows_stored",
    )
    room_counts = database.rooms().selectExpr("'rooms' AS table_name", *count_exprs)
    return room_counts.unionByName(
        database.students().selectExpr("'students' AS table_name", *count_exprs)
    )
