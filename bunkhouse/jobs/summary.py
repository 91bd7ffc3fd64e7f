"""A materialized per-room summary that is refreshed incrementally."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.plans.reports import (
    TOTALS_SCHEMA,
    compute_room_measures,
    room_labels,
    room_totals,
)
from bunkhouse.storage.database import Database


class RoomSummary:
    """Per-room aggregates, with ages computed on `as_of`, stored in `room_summary_<yyyymmdd>`.

    Each write uses the last database batch it covers as its batch number. The next refresh resumes
    after that high-water mark, so repeated refreshes never double-count students.
    Students loaded before their room are aggregated in a row with a null room name until it arrives.
    """

    def __init__(self, database: Database, as_of: date | None = None):
        self._database = database
        self._as_of = as_of or date.today()
        schema = (
            f"room_id bigint, room_name string, {TOTALS_SCHEMA}, merge_action string"
        )
        self._table = database.keyed_table(
            f"room_summary_{self._as_of:%Y%m%d}", ["room_id"], schema
        )

    def refresh(self) -> None:
        """Merge in the rooms and students added since the last refresh.

        The summary is fully recomputed on the first refresh and after a room is removed.
        """
        database = self._database
        last_processed_batch = self._table.rows.last_batch()
        latest_batch = database.last_batch()
        if last_processed_batch == latest_batch:
            return
        if (
            not last_processed_batch
            or database.room_removals.last_batch() > last_processed_batch
        ):
            totals_df = room_totals(database.students(), self._as_of)
            rooms_df = room_labels(database.rooms()).withColumn(
                "merge_action", F.lit("inserted")
            )
            self._table.rows.replace(
                rooms_df.join(totals_df, "room_id", "full"), latest_batch
            )
            return
        incremental_totals_df = room_totals(
            database.student_rows.read(after=last_processed_batch), self._as_of
        )
        new_rooms_df = room_labels(database.room_rows.read(after=last_processed_batch))
        changes_df = new_rooms_df.unionByName(
            incremental_totals_df, allowMissingColumns=True
        )
        self._table.upsert(
            _merge_totals(self._table.read(changes_df), changes_df), latest_batch
        )

    def statistics(self) -> DataFrame:
        """Return each room's measures and its merge action in the last refresh: `inserted`, `updated` or `unchanged`."""
        action_expr = f"if(batch = {self._table.rows.last_batch()}, merge_action, 'unchanged') AS merge_action"
        return compute_room_measures(
            self._table.read().where("room_name IS NOT NULL"), action_expr
        )

    def compact(self) -> None:
        """Drop rows superseded by later refreshes."""
        self._table.compact()


def _merge_totals(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    combined_df = existing_df.unionByName(changes_df, allowMissingColumns=True)
    return combined_df.groupBy("room_id").agg(
        F.expr("max(room_name) AS room_name"),
        *(
            F.sum(name).alias(name)
            for name in ("number_of_students", "female_count", "male_count", "age_sum")
        ),
        F.expr("min(min_age) AS min_age"),
        F.expr("max(max_age) AS max_age"),
        F.expr(
            "if(bool_or(batch IS NULL AND room_name IS NOT NULL), 'inserted', 'updated') AS merge_action"
        ),
    )
