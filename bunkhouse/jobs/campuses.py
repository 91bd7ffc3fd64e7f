"""Load each campus's deliveries into a separate database."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.jobs.load import room_available_since
from bunkhouse.plans.intake import validate_delivery_table
from bunkhouse.plans.loading import find_new_rooms, find_new_students
from bunkhouse.schema import ROOMS, STUDENTS
from bunkhouse.storage.campuses import CampusDatabases
from bunkhouse.storage.scratch import materialize, released

_SCOPE_COLUMNS = ["campus"]


def load_campuses(
    deliveries_df: DataFrame, prefix: str, warehouse: str | None = None
) -> CampusDatabases | None:
    """Load the deliveries for all campuses at once, with the campus as part of every key.

    Deliveries with a null campus are skipped. Returns the databases, or None if there are no campuses.
    """
    spark = deliveries_df.sparkSession
    deliveries_df = deliveries_df.where("campus IS NOT NULL")
    # Collect only the campus names to the driver; each becomes a catalog entry.
    campus_names = sorted(
        row.campus for row in deliveries_df.select("campus").distinct().collect()
    )
    if not campus_names:
        return None
    campuses = CampusDatabases(spark, campus_names, prefix, warehouse)

    with released(spark):
        validated = validate_delivery_table(deliveries_df, _SCOPE_COLUMNS)
        validated = replace(validated, refused=materialize(validated.refused))
        campuses.add_refusals(validated.refused)
        campuses.add_rooms(
            find_new_rooms(
                validated.accepted(ROOMS),
                campuses.rooms(),
                validated.size(ROOMS),
                _SCOPE_COLUMNS,
            )
        )

        last_batches_df = campuses.describe(
            "finished", lambda database: database.student_rows.last_batch()
        )
        rooms_df = (
            campuses.rooms()
            .join(last_batches_df, "campus")
            .withColumn("since", room_available_since(F.col("finished")))
        )
        new_students_df = find_new_students(
            validated.accepted(STUDENTS),
            rooms_df,
            campuses.students(),
            validated.size(STUDENTS),
            _SCOPE_COLUMNS,
        )
        campuses.add_students(new_students_df)
    return campuses
