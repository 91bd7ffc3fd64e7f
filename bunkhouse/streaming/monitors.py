"""Streaming aggregates: per-room statistics and daily data quality metrics for the feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.operators.joins import prepare_lookup
from bunkhouse.plans.audits import DAILY_COUNTS, sum_daily_counts, daily_feed_quality
from bunkhouse.plans.reports import (
    compute_room_measures,
    room_labels,
    room_statistics,
    room_totals,
)
from bunkhouse.storage.database import Database
from bunkhouse.storage.keyed import KeyedTable
from bunkhouse.storage.scratch import materialize_counted
from bunkhouse.storage.table import Table
from bunkhouse.streaming.batches import for_each_batch


def live_room_statistics(database: Database, as_of: date) -> KeyedTable:
    """Return the table of per-room statistics for the students streamed so far, with ages computed on `as_of`."""
    columns = (
        "room_id bigint, room_name string, number_of_students bigint, female_count bigint, male_count bigint, "
        "average_age bigint, age_difference bigint"
    )
    return database.keyed_table(
        f"live_room_statistics_{as_of:%Y%m%d}", ["room_id"], columns
    )


def start_room_statistics(
    database: Database,
    rooms: DataFrame,
    students: DataFrame,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `live_room_statistics` for the static `rooms` from a stream of `students`.

    The aggregation state is one row of totals per room, and each micro-batch upserts only the rooms that
    changed. Ages in those totals depend on `as_of`, so each date has its own query and table.
    """
    table = live_room_statistics(database, as_of)
    table.upsert(
        room_statistics(rooms, database.students().limit(0)), label="all-empty"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updated_totals, row_count = materialize_counted(batch_df)
        room_names = prepare_lookup(
            room_labels(rooms), updated_totals.select("room_id"), row_count
        )
        table.upsert(
            compute_room_measures(updated_totals.join(room_names, "room_id")),
            label=label,
        )

    query_name = f"room_statistics_{as_of:%Y%m%d}"
    return for_each_batch(
        database,
        query_name,
        room_totals(students, as_of),
        process_batch,
        every,
        "update",
    )


def feed_quality(database: Database) -> Table:
    """Return the table of record counts and per-rule violation counts, with one row per `sent_day`."""
    return database.table(
        "feed_quality",
        "sent_day date, " + ", ".join(f"{name} bigint" for name in DAILY_COUNTS),
    )


def start_feed_quality(
    database: Database,
    rooms: DataFrame,
    student_records: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `feed_quality`. Records count toward their send date, however late they arrive.

    Each micro-batch is pre-aggregated by day and room before joining the static `rooms`, which a
    stream-static join could not do. This reduces a skewed room key to a few rows before the join.
    """
    table = feed_quality(database)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        room_lookup = prepare_lookup(
            rooms.select("id"), batch_df.selectExpr("room AS id"), batch_df.count()
        )
        daily_counts = daily_feed_quality(batch_df, room_lookup).unionByName(
            table.read().drop("batch")
        )
        table.replace(sum_daily_counts(daily_counts), label=label)

    return for_each_batch(
        database, "feed_quality", student_records, process_batch, every
    )
