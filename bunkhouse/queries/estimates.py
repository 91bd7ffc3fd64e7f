"""Approximate and machine learning queries, which have error bounds rather than exact results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.plans import sketches
from bunkhouse.plans.linkage import link_students
from bunkhouse.plans.profiles import room_profiles
from bunkhouse.queries.reports import room_statistics
from bunkhouse.queries.workspace import AS_OF
from bunkhouse.sources.tables import read_table, read_tables


def approx_daily_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and room counts in the feed, per day and overall, to size a load."""
    return sketches.daily_distinct_keys(read_table(spark, data_dir, "student_records"))


def approx_birthday_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate birthday quantiles by sex to reveal outliers that distort the age reports."""
    return sketches.birthday_quantiles(read_table(spark, data_dir, "students"))


def approx_crowded_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent room values in the student feed, including placeholder values."""
    return sketches.frequent_rooms(
        *read_tables(spark, data_dir, "student_records", "rooms")
    )


def room_profile_clusters(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster occupied rooms by occupancy, average age, age spread and sex ratio."""
    return room_profiles(room_statistics(spark, data_dir, as_of))


def link_misspelt_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match incoming students with new ids to stored students, allowing for misspelt names."""
    return link_students(*read_tables(spark, data_dir, "student_records", "students"))
