"""Streaming student load that also emits an alert when a room becomes mixed-sex."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.operators.constraints import first_per_key
from bunkhouse.operators.joins import prepare_lookup, prefilter_by_keys
from bunkhouse.plans.reports import room_labels
from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import materialize_counted
from bunkhouse.storage.table import Table
from bunkhouse.streaming.batches import for_each_batch
from bunkhouse.streaming.loads import students_to_add


def mixed_room_alerts(database: Database) -> Table:
    """Return the alerts table: one row per room that became mixed-sex, with the triggering record and student."""
    columns = (
        "room_id bigint, room_name string, seq bigint, student_id bigint, sex string"
    )
    return database.table("mixed_room_alerts", columns)


def start_student_load_with_alerts(
    database: Database, student_records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends incoming students and records newly mixed-sex rooms in `mixed_room_alerts`."""
    alerts_table = mixed_room_alerts(database)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_students, row_count = materialize_counted(
            students_to_add(database, batch_df)
        )
        # Write alerts first: once the students are stored, newly mixed rooms look the same as already mixed ones.
        alerts_table.append(
            rooms_turning_mixed(
                new_students, database.rooms(), database.students(), row_count
            ),
            label=label,
        )
        database.add_students(new_students, label)

    return for_each_batch(
        database, "student_load", student_records, process_batch, every
    )


def rooms_turning_mixed(
    new_students: DataFrame,
    rooms: DataFrame,
    students: DataFrame,
    max_rows: int | None = None,
) -> DataFrame:
    """Return the rooms that `new_students` make mixed-sex. `max_rows` is an upper bound on the new student count."""
    affected_room_ids = new_students.selectExpr("room AS room_id")
    existing_df = prefilter_by_keys(
        students.where("sex IN ('F', 'M')").selectExpr("room AS room_id", "sex"),
        affected_room_ids,
        max_rows,
    )
    incoming_df = new_students.selectExpr(
        "room AS room_id", "sex", "seq", "id AS student_id"
    )
    combined_df = incoming_df.unionByName(
        existing_df.distinct(), allowMissingColumns=True
    )
    # Existing students have a null `seq`, which sorts before all incoming records when wrapped in a struct.
    first_per_sex = first_per_key(combined_df, ["room_id", "sex"], F.struct("seq"))
    newly_mixed_rooms = (
        first_per_sex.groupBy("room_id")
        .agg(
            F.expr("count(*) AS sexes"),
            F.expr("max(struct(seq, student_id, sex)) AS second"),
        )
        .where("sexes = 2 AND second.seq IS NOT NULL")
    )
    return newly_mixed_rooms.join(
        prepare_lookup(room_labels(rooms), affected_room_ids, max_rows), "room_id"
    ).select("room_id", "room_name", "second.*")
