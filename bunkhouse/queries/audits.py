"""Data quality audits for constraint violations and for issues that the constraints do not catch."""

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.plans import audits, duplicates
from bunkhouse.sources.tables import read_table, read_tables


def bad_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the two feeds that would cause its file to be rejected."""
    return audits.build_bad_value_report(
        *read_tables(spark, data_dir, "room_records", "student_records")
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint in the stored tables and the feeds."""
    tables = read_tables(
        spark, data_dir, "rooms", "students", "room_records", "student_records"
    )
    return audits.audit_constraints(*tables)


def ignored_student_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming updates to stored students, which an insert-only load ignores."""
    return audits.find_ignored_changes(
        *read_tables(spark, data_dir, "student_records", "students")
    )


def room_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find room names shared by multiple ids, ignoring case and accents."""
    return duplicates.find_room_name_collisions(
        *read_tables(spark, data_dir, "rooms", "room_records")
    )


def room_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group room records into connected components by shared id or name, so each can be resolved as a unit."""
    return duplicates.find_room_conflict_groups(
        read_table(spark, data_dir, "room_records")
    )


def duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who are stored under multiple ids and so counted more than once in the reports."""
    return duplicates.find_duplicate_students(read_table(spark, data_dir, "students"))
