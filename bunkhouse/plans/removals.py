"""Plan cascading room deletes. `requests` may contain duplicate or invalid `room_id` values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.joins import semi_join_by_keys
from bunkhouse.plans.reports import occupancy, room_statistics
from bunkhouse.storage.scratch import materialize, materialize_counted


def preview_removals(
    requests: DataFrame, rooms: DataFrame, students: DataFrame
) -> DataFrame:
    """Return each requested room's request count, first request time and number of students to be deleted."""
    requests_by_room = (
        requests.where("room_id IS NOT NULL")
        .groupBy("room_id")
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr("min(requested_at) AS first_requested_at"),
        )
    )
    return requests_by_room.join(
        occupancy(room_statistics(rooms, students)), "room_id", "left"
    ).selectExpr(
        "room_id",
        "room_name",
        "request_count",
        "first_requested_at",
        "coalesce(number_of_students, 0) AS students_removed",
    )


def rows_to_remove(
    requests: DataFrame, rooms: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the `table_name`, `id` and `name` of each row to delete, with the `room_id` that triggers the delete."""
    requested_ids, id_count = materialize_counted(
        requests.selectExpr("room_id AS id").distinct()
    )
    rooms_to_delete = materialize(
        semi_join_by_keys(rooms.select("id", "name"), requested_ids, id_count)
    )
    students_to_delete = semi_join_by_keys(
        students, rooms_to_delete.selectExpr("id AS room"), id_count
    )
    return rooms_to_delete.selectExpr(
        "'rooms' AS table_name", "id", "name", "id AS room_id"
    ).unionByName(
        students_to_delete.selectExpr(
            "'students' AS table_name", "id", "name", "room AS room_id"
        )
    )
