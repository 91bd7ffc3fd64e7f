"""Readers for deliveries: pairs of a rooms file and a students file, numbered in order of arrival.

Deliveries arrive as files or as table rows holding the file contents. In both cases a reader returns
one row per record, with its `delivery_id`, its `pos` in the file and its fields as strings. A non-null
`fault` marks a missing or malformed file, and a row with a null `pos` is a placeholder with no record.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.schema import TableSpec
from bunkhouse.session import run_concurrently, repartition_for_parallelism
from bunkhouse.sources.json_arrays import parse_array_files, parse_arrays
from bunkhouse.sources.json_lines import parse_lines
from bunkhouse.sources.numbered_files import NumberedFiles, find_files


def find_delivery_files(
    spark: SparkSession, rooms_path: str, students_path: str
) -> tuple[NumberedFiles, NumberedFiles]:
    """List the input files, given either two files (a single delivery) or two directories of numbered files."""
    listings = tuple(
        run_concurrently(
            spark,
            partial(find_files, spark, rooms_path),
            partial(find_files, spark, students_path),
        )
    )
    if listings[0].is_folder != listings[1].is_folder:
        raise ValueError(
            f"Give two files or two folders, not {rooms_path} and {students_path}"
        )
    return listings


def records_in_files(files: NumberedFiles, spec: TableSpec) -> DataFrame:
    """Read one table's records from JSON array and JSON Lines files, using the file number as `delivery_id`."""
    dfs = []
    if files.arrays or not files.lines:
        dfs.append(parse_array_files(files, spec.field_names))
    if files.lines:
        dfs.append(parse_lines(files, spec.field_names))
        # An empty JSON Lines file is valid, so add a placeholder row per file to avoid reporting it as missing.
        dfs.append(files.ids_of(files.lines))
    records = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return records.withColumnRenamed("file_id", "delivery_id")


def parse_delivery_records(
    deliveries: DataFrame, spec: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Parse one table's records from the `rooms_json` or `students_json` column, keeping `passthrough_cols`."""
    return parse_arrays(
        select_file_texts(deliveries, spec, *passthrough_cols), spec.field_names
    )


def select_file_texts(
    deliveries: DataFrame, spec: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Select the `delivery_id`, `passthrough_cols` and `text` of each file for one table.

    JSON compresses so well that a single Parquet split can be expensive to parse, so a table with fewer
    partitions than cores is repartitioned across all cores.
    """
    return repartition_for_parallelism(
        deliveries.select(
            "delivery_id", *passthrough_cols, F.col(f"{spec.name}_json").alias("text")
        ),
        "delivery_id",
    )
