"""The reference date, input readers and database helpers shared by the built-in queries."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.plans.intake import ValidatedInput, validate_feeds
from bunkhouse.plans.reports import occupancy, room_statistics
from bunkhouse.schema import ROOMS, STUDENTS
from bunkhouse.session import run_concurrently, repartition_for_parallelism
from bunkhouse.sources.tables import read_tables
from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import generate_scratch_path

# The built-in queries compute ages as of a fixed date so that their results are reproducible.
AS_OF = date(2021, 12, 18)


def generate_database_name() -> str:
    """Generate a unique database name."""
    return f"bunkhouse_{uuid4().hex}"


def create_empty_database(spark: SparkSession) -> Database:
    """Create an empty database in the shared scratch directory."""
    return Database(
        spark, generate_database_name(), generate_scratch_path(spark, "warehouse")
    )


def working_copy(spark: SparkSession, data_dir: str) -> Database:
    """Create a database seeded with the rooms and students in `data_dir`."""
    database = create_empty_database(spark)
    rooms, students = read_tables(spark, data_dir, "rooms", "students")
    students = repartition_for_parallelism(students, "id")
    run_concurrently(
        spark,
        lambda: database.room_rows.append(rooms, 1),
        lambda: database.student_rows.append(students, 2),
    )
    return database


def reopen_database(database: Database) -> Database:
    """Reopen the database from only its name and warehouse path, as a later run would."""
    return Database(database.spark, database.name, database.warehouse)


def feed_intake(spark: SparkSession, data_dir: str) -> ValidatedInput:
    """Read and validate both feeds in `data_dir` for a single bulk load."""
    return validate_feeds(
        *read_tables(spark, data_dir, "room_records", "student_records")
    )


def stored_occupancy(database: Database) -> DataFrame:
    """Return the student count for each room in the database."""
    return occupancy(room_statistics(database.rooms(), database.students()))


def union_tables(database: Database) -> DataFrame:
    """Union both tables, tagging each row with its `table_name`. Student-only columns are null for rooms."""
    rooms = database.rooms().selectExpr("'rooms' AS table_name", *ROOMS.field_names)
    students = database.students().selectExpr(
        "'students' AS table_name", *STUDENTS.field_names
    )
    return rooms.unionByName(students, allowMissingColumns=True)
