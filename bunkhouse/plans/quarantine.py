"""Report the feed records that a load silently drops, with their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.functions.names import with_name_key
from bunkhouse.operators.constraints import has_bad_value, has_null_field
from bunkhouse.operators.joins import aggregate_for_join
from bunkhouse.plans.intake import get_typed_records
from bunkhouse.plans.loading import find_new_rooms
from bunkhouse.plans.validation import rejected_feed_files
from bunkhouse.schema import ROOMS, STUDENTS, TableSpec
from bunkhouse.storage.scratch import materialize


def rooms_after_feed(room_records: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the `id` and `name` of every room after the feed is loaded, with `seq` set for new rooms."""
    accepted_records = get_typed_records(room_records, ROOMS).join(
        rejected_feed_files(room_records, ROOMS), "file_id", "left_anti"
    )
    new_rooms = find_new_rooms(accepted_records, rooms).select("id", "name", "seq")
    return new_rooms.unionByName(rooms.select("id", "name"), allowMissingColumns=True)


def find_rejected_rooms(room_records: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return the room records a load would reject, with all columns plus `reason` and any `blocking_room_id`.

    Reasons in order of precedence are `bad_value`, `bad_file`, `null_field`, `id_taken` and
    `name_taken`. A record conflicts only with rooms that are already stored or inserted before it.
    """
    loaded_rooms = with_name_key(rooms_after_feed(room_records, rooms))
    by_id = loaded_rooms.selectExpr("id", "id AS id_holder", "seq AS id_since")
    by_name = aggregate_for_join(
        loaded_rooms,
        ["name_key"],
        F.expr("min(id) AS name_holder"),
        F.expr("min(seq) AS name_since"),
    )
    classified_records = (
        with_name_key(_with_validation_reason(room_records, ROOMS))
        .join(by_id, "id", "left")
        .join(by_name, "name_key", "left")
        .withColumn(
            "reason",
            F.expr(
                """CASE WHEN reason IS NOT NULL THEN reason
                        WHEN id_holder IS NOT NULL AND (id_since >= seq) IS NOT TRUE THEN 'id_taken'
                        WHEN name_holder IS NOT NULL AND (name_since >= seq) IS NOT TRUE THEN 'name_taken' END"""
            ),
        )
    )
    return classified_records.where("reason IS NOT NULL").selectExpr(
        *room_records.columns,
        "reason",
        "CASE reason WHEN 'id_taken' THEN id_holder WHEN 'name_taken' THEN name_holder END AS blocking_room_id",
    )


def find_rejected_students(
    student_records: DataFrame, rooms: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the student records a load would reject, with all columns plus `reason`.

    `rooms` is the table after the room load. Reasons in order of precedence are `bad_value`,
    `bad_file`, `null_field`, `unknown_room`, `stored_id` and `repeated_id`.
    """
    checked_records = materialize(
        _with_validation_reason(student_records, STUDENTS)
        .join(rooms.selectExpr("id AS room", "true AS housed"), "room", "left")
        .selectExpr(
            *student_records.columns,
            "coalesce(reason, if(housed, NULL, 'unknown_room')) AS reason",
        )
    )
    eligible_ids = checked_records.where("reason IS NULL").select("id", "seq")
    all_ids = eligible_ids.unionByName(students.select("id"), allowMissingColumns=True)
    aggregates = map(
        F.expr,
        (
            "count(*) AS claims",
            "bool_or(seq IS NULL) AS stored",
            "min(seq) AS first_seq",
        ),
    )
    duplicate_ids = aggregate_for_join(all_ids, ["id"], *aggregates).where("claims > 1")
    classified_records = checked_records.join(duplicate_ids, "id", "left").selectExpr(
        *student_records.columns,
        "coalesce(reason, CASE WHEN stored THEN 'stored_id' WHEN first_seq < seq THEN 'repeated_id' END) AS reason",
    )
    return classified_records.where("reason IS NOT NULL")


def find_missing_rooms(
    student_records: DataFrame, room_records: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Return rooms referenced by student records but missing after the room load, as `rejected` or `never_sent`."""
    referenced_rooms = (
        student_records.where("room IS NOT NULL")
        .groupBy(F.expr("room AS room_id"))
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr("count(DISTINCT id) AS student_count"),
            F.expr("min(seq) AS first_seq"),
        )
    )
    loaded_room_ids = rooms_after_feed(room_records, rooms).selectExpr("id AS room_id")
    feed_room_ids = (
        room_records.selectExpr("id AS room_id")
        .distinct()
        .withColumn("sent", F.lit(True))
    )
    return (
        referenced_rooms.join(loaded_room_ids, "room_id", "left_anti")
        .join(feed_room_ids, "room_id", "left")
        .selectExpr(
            "room_id",
            "if(sent, 'rejected', 'never_sent') AS cause",
            "record_count",
            "student_count",
            "first_seq",
        )
    )


def _with_validation_reason(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a `reason` column for record-level and file-level validation failures, null if there are none."""
    rejected_file_reason = F.when(has_bad_value(feed, spec), "bad_value").otherwise(
        "bad_file"
    )
    reason = F.when(F.col("refused"), rejected_file_reason).when(
        has_null_field(spec), "null_field"
    )
    rejected_files = rejected_feed_files(feed, spec).selectExpr(
        "file_id", "true AS refused"
    )
    return feed.join(rejected_files, "file_id", "left").select(
        *feed.columns, reason.alias("reason")
    )
