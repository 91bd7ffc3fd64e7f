"""Reports on the stored rooms and students."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.plans import backfill, reports
from bunkhouse.queries.workspace import AS_OF
from bunkhouse.sources.tables import read_table, read_tables

BACKFILL_DATES = (*(date(2021, month, 1) for month in range(1, 13)), date(2021, 2, 28))


def room_statistics(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the per-room metrics used by the four reports."""
    return reports.room_statistics(
        *read_tables(spark, data_dir, "rooms", "students"), as_of
    )


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `by_students` report: every room with its student count."""
    return reports.occupancy(room_statistics(spark, data_dir))


def youngest_rooms(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the `by_minimal_average_age` report: the six occupied rooms with the lowest average age."""
    return reports.youngest_rooms(room_statistics(spark, data_dir, as_of))


def widest_age_spread(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the `by_age_difference` report: the five rooms with the largest age range in years."""
    return reports.widest_age_spread(room_statistics(spark, data_dir, as_of))


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the `that_have_both_sex_students` report: mixed-sex rooms with their female and male student counts."""
    return reports.mixed_sex_rooms(room_statistics(spark, data_dir))


def room_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students in each room, including one row for each empty room."""
    return reports.roster(*read_tables(spark, data_dir, "rooms", "students"))


def student_ages(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each student's age in completed years."""
    return reports.with_age(
        read_table(spark, data_dir, "students").select("id", "room", "birthday"), as_of
    )


def rooms_ranked_by_average_age(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank all occupied rooms by ascending average age."""
    return reports.ranked_by_average_age(room_statistics(spark, data_dir, as_of))


def age_reports_by_date(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = BACKFILL_DATES
) -> DataFrame:
    """Backfill the two age reports for each as-of date in `dates`."""
    return backfill.age_reports_by_date(
        *read_tables(spark, data_dir, "rooms", "students"), dates
    )


def occupancy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rooms by occupancy, as a summary for when there are too many to review individually."""
    return reports.occupancy_distribution(room_statistics(spark, data_dir))
