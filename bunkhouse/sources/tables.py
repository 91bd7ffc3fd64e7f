"""Batch and streaming readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.schema import ROOMS, STUDENTS
from bunkhouse.session import warn_about_settings

_FEED_COLUMNS = "seq bigint, file_id bigint, sent_at timestamp_ntz"

SCHEMAS = {
    "rooms": ROOMS.columns,
    "students": STUDENTS.columns,
    "deliveries": "delivery_id bigint, campus string, sent_at timestamp_ntz, rooms_json string, students_json string",
    "room_records": f"{_FEED_COLUMNS}, id bigint, name string",
    "student_records": f"{_FEED_COLUMNS}, id bigint, name string, birthday string, sex string, room bigint",
    "room_deletes": "room_id bigint, requested_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    warn_about_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table `name` from the Parquet files that arrive in `input_dir`.

    Each micro-batch reads all new files, or only the oldest `files_per_batch` of them. Set that
    limit only if the files' modification times match the order of their rows.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)
