"""Row count reconciliation and occupancy history per delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.joins import aggregate_for_join
from bunkhouse.operators.running import with_running_totals
from bunkhouse.plans.intake import ValidatedDeliveries
from bunkhouse.plans.loading import compute_inserts


def reconcile_deliveries(
    validated: ValidatedDeliveries, rooms: DataFrame, students: DataFrame
) -> DataFrame:
    """Return each delivery's counts of records read and rows inserted, and the resulting table row counts."""
    new_rooms, new_students = compute_inserts(validated, rooms, students)
    delivery_counts = (
        validated.verdicts.selectExpr(
            "delivery_id", "room_count AS rooms_read", "student_count AS students_read"
        )
        .join(
            new_rooms.groupBy("delivery_id").agg(F.expr("count(*) AS rooms_added")),
            "delivery_id",
            "left",
        )
        .join(
            new_students.groupBy("delivery_id").agg(
                F.expr("count(*) AS students_added")
            ),
            "delivery_id",
            "left",
        )
        .fillna(0, ["rooms_added", "students_added"])
    )
    increments = {
        "rooms_stored": F.col("rooms_added"),
        "students_stored": F.col("students_added"),
    }
    return with_running_totals(
        delivery_counts, ["delivery_id"], increments
    ).withColumns(
        {
            "rooms_stored": F.col("rooms_stored")
            + rooms.selectExpr("count(*)").scalar(),
            "students_stored": F.col("students_stored")
            + students.selectExpr("count(*)").scalar(),
        }
    )


def occupancy_history(
    validated: ValidatedDeliveries, rooms: DataFrame, students: DataFrame
) -> DataFrame:
    """Return the insert count and resulting occupancy for each room and each delivery that adds students to it."""
    _, new_students = compute_inserts(validated, rooms, students)
    insert_counts = new_students.groupBy("room", "delivery_id").agg(
        F.expr("count(*) AS students_added")
    )
    running_totals = with_running_totals(
        insert_counts,
        ["delivery_id"],
        {"arrived": F.col("students_added")},
        within=["room"],
    )
    initial_occupancy = aggregate_for_join(
        students, ["room"], F.expr("count(*) AS at_start")
    )
    return running_totals.join(initial_occupancy, "room", "left").selectExpr(
        "room AS room_id",
        "delivery_id",
        "students_added",
        "arrived + coalesce(at_start, 0) AS number_of_students",
    )
