"""Per-room measures and the four reports derived from them."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bunkhouse.functions.ages import age_in_years, round_to_integer
from bunkhouse.functions.text import format_count
from bunkhouse.operators.joins import left_join_skewed
from bunkhouse.operators.running import with_row_numbers

TOTALS_SCHEMA = "number_of_students bigint, female_count bigint, male_count bigint, age_sum bigint, min_age bigint, max_age bigint"


def room_labels(rooms: DataFrame) -> DataFrame:
    """Select `room_id` and `room_name`, the first two columns of every report."""
    return rooms.selectExpr("id AS room_id", "name AS room_name")


def with_age(students: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add each student's `age` in completed years on `as_of`, which defaults to today."""
    return students.withColumn(
        "age", age_in_years(F.col("birthday"), as_of or date.today())
    )


def room_totals(students: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate student counts and the sum, min and max of age per occupied `room_id`. Supports streaming input."""
    return (
        with_age(students, as_of)
        .groupBy(F.expr("room AS room_id"))
        .agg(
            F.expr("count(*) AS number_of_students"),
            F.expr("count_if(sex = 'F') AS female_count"),
            F.expr("count_if(sex = 'M') AS male_count"),
            F.expr("sum(age) AS age_sum"),
            F.expr("min(age) AS min_age"),
            F.expr("max(age) AS max_age"),
        )
    )


def compute_room_measures(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the report measures from room labels and totals (null for empty rooms), appending `extra_columns`."""
    mean_age = F.expr("age_sum / number_of_students")
    return totals.withColumns(
        {"mean_age": mean_age, "average_age": round_to_integer(mean_age)}
    ).selectExpr(
        "room_id",
        "room_name",
        "coalesce(number_of_students, 0) AS number_of_students",
        "coalesce(female_count, 0) AS female_count",
        "coalesce(male_count, 0) AS male_count",
        "mean_age",
        "average_age",
        "min_age",
        "max_age",
        "max_age - min_age AS age_difference",
        *extra_columns,
    )


def room_statistics(
    rooms: DataFrame, students: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute all measures for every room. Empty rooms have counts of 0 and null ages.

    Students are aggregated to one row per room before the join, so large rooms cause no skew. Spark
    prunes any measures a report does not use, along with their source columns.
    """
    return compute_room_measures(
        room_labels(rooms).join(room_totals(students, as_of), "room_id", "left")
    )


def occupancy(statistics: DataFrame) -> DataFrame:
    """Return the student count of every room, in no particular order."""
    return statistics.select("room_id", "room_name", "number_of_students")


def occupancy_by_campus(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Return the student count of every room, for tables whose ids are unique only within a `campus`."""
    counts = students.groupBy("campus", F.expr("room AS id")).count()
    return rooms.join(counts, ["campus", "id"], "left").selectExpr(
        "campus",
        "id AS room_id",
        "name AS room_name",
        "coalesce(count, 0) AS number_of_students",
    )


def average_ages(statistics: DataFrame) -> DataFrame:
    """Return the rounded average age of every occupied room, in no particular order."""
    return statistics.select("room_id", "room_name", "average_age").where(
        "average_age IS NOT NULL"
    )


def age_spreads(statistics: DataFrame) -> DataFrame:
    """Return the age difference in years between each room's oldest and youngest student, in no particular order."""
    return statistics.select("room_id", "room_name", "age_difference")


def youngest_rooms(statistics: DataFrame, limit: int = 6) -> DataFrame:
    """Return the occupied rooms with the lowest rounded average age, breaking ties by lowest id."""
    return average_ages(statistics).orderBy("average_age", "room_id").limit(limit)


def widest_age_spread(statistics: DataFrame, limit: int = 5) -> DataFrame:
    """Return the rooms with the largest age difference, breaking ties by lowest id. Empty rooms sort last."""
    return (
        age_spreads(statistics)
        .orderBy(F.desc_nulls_last("age_difference"), "room_id")
        .limit(limit)
    )


def mixed_sex_rooms(statistics: DataFrame) -> DataFrame:
    """Return rooms with both female and male students, sorted by id, with both counts formatted as strings."""
    return (
        statistics.where("female_count > 0 AND male_count > 0")
        .orderBy("room_id")
        .select(
            "room_id",
            "room_name",
            "number_of_students",
            format_count(F.col("female_count")).alias("female_students_number"),
            format_count(F.col("male_count")).alias("male_students_number"),
        )
    )


# Report builders keyed by the name used in exported documents, in default order.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "by_students": lambda statistics: occupancy(statistics).orderBy("room_id"),
    "by_minimal_average_age": youngest_rooms,
    "by_age_difference": widest_age_spread,
    "that_have_both_sex_students": mixed_sex_rooms,
}
LIMITED_REPORTS = ("by_minimal_average_age", "by_age_difference")


def validate_report_request(names: Sequence[str], limits: Mapping[str, int]) -> None:
    """Raise `ValueError` for an unknown or duplicate report name, or an unsupported or negative limit."""
    if unknown := [name for name in names if name not in REPORTS]:
        raise ValueError(
            f"Unknown report {unknown[0]!r}; choose from {', '.join(REPORTS)}"
        )
    if len(set(names)) < len(names):
        raise ValueError("A report can be asked for only once")
    for name, limit in limits.items():
        if name not in LIMITED_REPORTS or limit < 0:
            raise ValueError(
                f"Only {' and '.join(LIMITED_REPORTS)} take a limit, of 0 or more"
            )


def select_reports(
    statistics: DataFrame, names: Sequence[str], limits: Mapping[str, int]
) -> dict[str, DataFrame]:
    """Build the named reports in request order, each with sorted rows. `limits` overrides the top-N defaults."""
    validate_report_request(names, limits)
    return {
        name: (
            REPORTS[name](statistics, limits[name])
            if name in limits
            else REPORTS[name](statistics)
        )
        for name in names
    }


def roster(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """List the students in each room. An empty room has one row with null student columns."""
    residents = students.selectExpr(
        "room AS room_id", "id AS student_id", "name AS student_name", "birthday", "sex"
    )
    return left_join_skewed(room_labels(rooms), residents, "room_id")


def ranked_by_average_age(statistics: DataFrame) -> DataFrame:
    """Rank occupied rooms by average age. `place` breaks ties by id; `shared_rank` is the same for tied rooms."""
    numbered_rooms = with_row_numbers(
        average_ages(statistics), ["average_age", "room_id"], "place"
    )
    ranks = numbered_rooms.groupBy("average_age").agg(
        F.min("place").alias("shared_rank")
    )
    # Safe to broadcast: birth years have four digits, so there are at most 10,000 distinct ages.
    return numbered_rooms.join(F.broadcast(ranks), "average_age").select(
        *numbered_rooms.columns, "shared_rank"
    )


def occupancy_distribution(statistics: DataFrame) -> DataFrame:
    """Return the room count, mixed-sex room count and cumulative share of rooms for each room size."""
    counts_by_size = statistics.groupBy("number_of_students").agg(
        F.expr("count(*) AS room_count"),
        F.expr("count_if(female_count > 0 AND male_count > 0) AS mixed_room_count"),
    )
    # n students yield at most about sqrt(2n) distinct room sizes, few enough for an unpartitioned window.
    cumulative_window = Window.orderBy("number_of_students")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    room_count_sum = F.sum("room_count")
    return counts_by_size.withColumn(
        "cumulative_share",
        room_count_sum.over(cumulative_window) / room_count_sum.over(total_window),
    )
