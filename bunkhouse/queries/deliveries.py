"""Queries that validate and load the deliveries table. A delivery is a pair of JSON files for one load run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.jobs.campuses import load_campuses
from bunkhouse.jobs.load import load, record_rejected_files, store_rooms
from bunkhouse.operators.constraints import coerce
from bunkhouse.plans import history, validation
from bunkhouse.plans.audits import count_field_occurrences
from bunkhouse.plans.intake import ValidatedDeliveries, validate_delivery_table
from bunkhouse.plans.reports import occupancy_by_campus
from bunkhouse.queries.workspace import (
    reopen_database,
    stored_occupancy,
    generate_database_name,
    working_copy,
)
from bunkhouse.schema import ROOMS, STUDENTS, TableSpec
from bunkhouse.session import run_concurrently
from bunkhouse.sources.deliveries import parse_delivery_records
from bunkhouse.sources.tables import read_table, read_tables
from bunkhouse.storage.scratch import released, generate_scratch_path


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery without loading it, returning `ok` or the rejection reason."""
    return validation.delivery_statuses(
        validation.typed_table_records(read_table(spark, data_dir, "deliveries"))
    )


def refused_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file that a load would reject due to an error in it or in its paired file."""
    records = validation.typed_table_records(read_table(spark, data_dir, "deliveries"))
    return validation.rejected_delivery_files(records).selectExpr(
        "file_id AS delivery_id", "table_name", "reason"
    )


def input_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each input field name, including extra and misspelt fields that a load drops."""
    return count_field_occurrences(read_table(spark, data_dir, "deliveries"))


def coerce_delivered_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast delivered room records to the target schema and list the fields with invalid values."""
    return _read_coerced_records(spark, data_dir, ROOMS)


def coerce_delivered_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast delivered student records to the target schema and list the fields with invalid values."""
    return _read_coerced_records(spark, data_dir, STUDENTS)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation counts for each run: records read, rows inserted and resulting table sizes."""
    return history.reconcile_deliveries(
        _load_delivery_intake(spark, data_dir),
        *read_tables(spark, data_dir, "rooms", "students")
    )


def occupancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's cumulative occupancy after every run that adds students to it."""
    return history.occupancy_history(
        _load_delivery_intake(spark, data_dir),
        *read_tables(spark, data_dir, "rooms", "students")
    )


def reload_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries twice and return the students inserted by the second load due to late-arriving rooms."""
    with released(spark):
        database, intake = run_concurrently(
            spark,
            lambda: working_copy(spark, data_dir),
            lambda: _load_delivery_intake(spark, data_dir),
        )
        load(database, intake)
        return load(reopen_database(database), intake).students.select(
            *STUDENTS.field_names, "delivery_id"
        )


def restart_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load after it writes rooms, rerun it, and return each room's occupancy and inserted student count."""
    with released(spark):
        database, intake = run_concurrently(
            spark,
            lambda: working_copy(spark, data_dir),
            lambda: _load_delivery_intake(spark, data_dir),
        )
        store_rooms(database, record_rejected_files(database, intake))

    database = reopen_database(database)
    with released(spark):
        inserted_students = load(
            database, _load_delivery_intake(spark, data_dir)
        ).students
    inserted_counts = inserted_students.groupBy(F.expr("room AS room_id")).agg(
        F.expr("count(*) AS students_added")
    )
    return (
        stored_occupancy(database)
        .join(inserted_counts, "room_id", "left")
        .fillna(0, ["students_added"])
    )


def load_database_per_campus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each campus's deliveries into its own new database and return room occupancy by campus."""
    campuses = load_campuses(
        read_table(spark, data_dir, "deliveries"),
        generate_database_name(),
        generate_scratch_path(spark, "warehouse"),
    )
    if not campuses:
        return spark.createDataFrame(
            [],
            "campus string, room_id bigint, room_name string, number_of_students bigint",
        )
    return occupancy_by_campus(campuses.rooms(), campuses.students())


def _load_delivery_intake(spark: SparkSession, data_dir: str) -> ValidatedDeliveries:
    return validate_delivery_table(read_table(spark, data_dir, "deliveries"))


def _read_coerced_records(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    records = parse_delivery_records(read_table(spark, data_dir, "deliveries"), spec)
    return coerce(records.where("pos IS NOT NULL").drop("fault"), spec)
