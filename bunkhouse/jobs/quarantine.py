"""Quarantine the feed records that a load would drop, so that upstream producers can fix them."""

from pyspark.sql import DataFrame

from bunkhouse.sources.tables import SCHEMAS
from bunkhouse.storage.database import Database


def quarantine_rooms(database: Database, rejected_df: DataFrame) -> DataFrame:
    """Append the output of `find_rejected_rooms` to the `room_quarantine` table and return the stored rows."""
    schema = f"{SCHEMAS['room_records']}, reason string, blocking_room_id bigint"
    return database.table("room_quarantine", schema).append(rejected_df)


def quarantine_students(database: Database, rejected_df: DataFrame) -> DataFrame:
    """Append the output of `find_rejected_students` to the `student_quarantine` table and return the stored rows."""
    return database.table(
        "student_quarantine", f"{SCHEMAS['student_records']}, reason string"
    ).append(rejected_df)
