"""Maintenance queries that persist the tables across runs and delete rooms."""

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.jobs.load import load
from bunkhouse.operators.constraints import drop_orphans
from bunkhouse.plans.removals import preview_removals
from bunkhouse.queries.workspace import (
    union_tables,
    feed_intake,
    reopen_database,
    stored_occupancy,
    working_copy,
)
from bunkhouse.sources.tables import read_table, read_tables
from bunkhouse.storage.database import Database


def store_and_reopen_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a database, then reopen it as a later run would and return all its rows."""
    return union_tables(reopen_database(working_copy(spark, data_dir)))


def cascade_delete_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of each requested cascading delete without modifying any data."""
    return preview_removals(
        *read_tables(spark, data_dir, "room_deletes", "rooms", "students")
    )


def cascade_delete_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested rooms and their students, and return the remaining rows of both tables."""
    return union_tables(_build_database_after_deletes(spark, data_dir))


def delete_then_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletes, load the feeds, and return each room's occupancy and `origin` (kept, reloaded or new)."""
    database = _build_database_after_deletes(spark, data_dir)
    inserted_rooms = load(database, feed_intake(spark, data_dir)).rooms
    original_rooms = read_table(spark, data_dir, "rooms").selectExpr(
        "id", "'reloaded' AS origin"
    )
    origins = inserted_rooms.join(original_rooms, "id", "left").selectExpr(
        "id AS room_id", "coalesce(origin, 'new') AS origin"
    )
    return (
        stored_occupancy(database)
        .join(origins, "room_id", "left")
        .fillna("kept", ["origin"])
    )


def _build_database_after_deletes(spark: SparkSession, data_dir: str) -> Database:
    database = working_copy(spark, data_dir)
    database.remove_rooms(
        drop_orphans(
            read_table(spark, data_dir, "room_deletes"), "room_id", database.rooms()
        )
    )
    database.compact()
    return database
