"""Streaming deletes of rooms, cascading to their students."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.plans.removals import rows_to_remove
from bunkhouse.storage.database import Database
from bunkhouse.storage.table import Table
from bunkhouse.streaming.batches import for_each_batch


def removed_rows(database: Database) -> Table:
    """Return the audit table with one row per room or student deleted by the stream."""
    return database.table(
        "removed_rows", "table_name string, id bigint, name string, room_id bigint"
    )


def start_room_removals(
    database: Database, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that deletes requested rooms, if present, and their students, logging both in `removed_rows`.

    Each micro-batch soft-deletes rooms and their students in a single write, without rewriting
    either table. `Database.compact` physically removes the rows later.
    """
    audit_table = removed_rows(database)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        removals_df = audit_table.append(
            rows_to_remove(batch_df, database.rooms(), database.students()), label=label
        )
        database.remove_rooms(removals_df.where("table_name = 'rooms'"), label)

    return for_each_batch(database, "room_removals", requests, process_batch, every)
