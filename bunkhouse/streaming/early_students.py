"""Detect student records sent shortly before their room record, which a retry could recover.

Records can arrive arbitrarily late, so no watermark could safely evict stream-stream join state, and
a placeholder room id would skew much of that state onto one task. Instead, records for unknown rooms
are buffered in a table, and each micro-batch uses batch joins, whose skewed partitions Spark can split.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.operators.joins import prepare_lookup
from bunkhouse.storage.database import Database
from bunkhouse.storage.table import Table
from bunkhouse.streaming.batches import for_each_batch


def early_students(database: Database) -> Table:
    """Return the table pairing student records with later records of their room, with the delay in whole seconds."""
    columns = "student_seq bigint, room_seq bigint, room_id bigint, student_id bigint, wait_seconds bigint"
    return database.table("early_students", columns)


def start_early_students(
    database: Database,
    rooms: DataFrame,
    room_records: DataFrame,
    student_records: DataFrame,
    longest_wait: timedelta = timedelta(days=7),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that joins the two feeds into `early_students`, excluding rooms in the static `rooms`."""
    if longest_wait <= timedelta(0):
        raise ValueError("The longest wait must be positive")
    output_table = early_students(database)
    buffer_table = database.table(
        "records_of_unknown_rooms",
        "is_room boolean, seq bigint, room_id bigint, id bigint, sent_at timestamp_ntz",
    )
    stream_df = room_records.selectExpr(
        "true AS is_room", "seq", "id AS room_id", "id", "sent_at"
    ).unionByName(
        student_records.selectExpr(
            "false AS is_room", "seq", "room AS room_id", "id", "sent_at"
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        row_count, min_ts, max_ts = batch_df.selectExpr(
            "count(*)", "string(min(sent_at))", "string(max(sent_at))"
        ).first()
        known_rooms = prepare_lookup(
            rooms.selectExpr("id AS room_id"), batch_df.select("room_id"), row_count
        )
        new_df = buffer_table.append(
            batch_df.join(known_rooms, "room_id", "left_anti"), label=label
        )
        # Only records within `longest_wait` of this batch can match, so the time filter lets the scan skip other files.
        min_ts, max_ts = (F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
        buffered_df = buffer_table.read().where(
            F.col("sent_at").between(min_ts - longest_wait, max_ts + longest_wait)
        )
        previous_df = buffered_df.where(F.col("batch") < buffer_table.last_batch())
        matched_df = join_students_to_later_rooms(
            new_df, buffered_df, longest_wait
        ).unionByName(join_students_to_later_rooms(previous_df, new_df, longest_wait))
        output_table.append(matched_df, label=label)

    return for_each_batch(
        database,
        "early_students",
        stream_df.dropna(subset=["room_id", "sent_at"]),
        process_batch,
        every,
    )


def join_students_to_later_rooms(
    left_df: DataFrame, right_df: DataFrame, longest_wait: timedelta
) -> DataFrame:
    """Join student records in `left_df` to their room's records in `right_df` sent up to `longest_wait` later.

    The range join buckets timestamps into periods of `longest_wait`, so each room record is compared
    only with students in the same or the previous period.
    """
    epoch_seconds = "CAST(sent_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS bigint)"
    period = f"floor({epoch_seconds} / {math.ceil(longest_wait.total_seconds())})"
    students = left_df.where("NOT is_room").selectExpr(
        "seq AS student_seq",
        "room_id",
        "id AS student_id",
        "sent_at AS student_sent",
        f"{period} AS period",
    )
    rooms = right_df.where("is_room").selectExpr(
        "seq AS room_seq",
        "room_id",
        "sent_at AS room_sent",
        f"explode(array({period} - 1, {period})) AS period",
    )
    delay = F.expr("room_sent - student_sent")
    return (
        students.join(rooms, ["room_id", "period"])
        .where((delay > timedelta(0)) & (delay <= longest_wait))
        .select(
            "student_seq",
            "room_seq",
            "room_id",
            "student_id",
            delay.cast("bigint").alias("wait_seconds"),
        )
    )
