"""Validate load input from files, a delivery table or feeds, and normalise it to a common structure."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.operators.constraints import coerce, drop_incomplete_records
from bunkhouse.plans import validation
from bunkhouse.schema import ROOMS, STUDENTS, TableSpec
from bunkhouse.session import run_concurrently
from bunkhouse.sources.deliveries import find_delivery_files, records_in_files
from bunkhouse.sources.numbered_files import NumberedFiles, find_files
from bunkhouse.storage.scratch import materialize_counted, materialize_observed

_FEED_LINEAGE_COLUMNS = (
    "file_id",
    "seq AS turn",
    "CAST(NULL AS bigint) AS delivery_id",
    "seq",
)
_FILE_LINEAGE_COLUMNS = (
    "delivery_id AS file_id",
    # A decimal can combine any 64-bit delivery id and any position in a file into a single sort key.
    "delivery_id * CAST(1e15 AS decimal(16)) + pos AS turn",
    "delivery_id",
    "CAST(NULL AS bigint) AS seq",
)


@dataclass(frozen=True)
class ValidatedInput:
    """Validated input for a single load, covering one or both tables.

    `records` maps each table name to its complete records, with typed fields, `file_id`, input order
    (`turn`) and lineage (`delivery_id` or `seq`). `sizes` gives an upper bound on each table's record
    count. `refused` holds the `table_name`, `file_id` and `reason` of each rejected file.
    """

    records: Mapping[str, DataFrame]
    sizes: Mapping[str, int]
    refused: DataFrame

    def accepted(self, spec: TableSpec) -> DataFrame:
        """Return a table's records, excluding those from rejected files."""
        rejected_files = self.refused.where(f"table_name = '{spec.name}'").select(
            "file_id"
        )
        return self.records[spec.name].join(rejected_files, "file_id", "left_anti")

    def size(self, spec: TableSpec) -> int:
        return self.sizes[spec.name]

    def covers(self, spec: TableSpec) -> bool:
        return spec.name in self.records


@dataclass(frozen=True)
class ValidatedDeliveries(ValidatedInput):
    """Validated input built from the `typed` records of all delivery files."""

    typed: DataFrame

    @property
    def verdicts(self) -> DataFrame:
        return validation.delivery_statuses(self.typed)


def get_typed_records(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a feed's complete records with typed fields and `seq` as the load order. Bad values become null."""
    return coerce(drop_incomplete_records(feed, spec), spec).selectExpr(
        *_FEED_LINEAGE_COLUMNS, *spec.field_names
    )


def get_valid_records(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return typed records with no bad values, for loads that reject individual records instead of whole files."""
    return drop_incomplete_records(get_typed_records(feed, spec), spec)


def check_feed(feed: DataFrame, spec: TableSpec) -> ValidatedInput:
    """Validate one table's feed. Values are converted once and reused for both file validation and loading."""
    typed_records, row_count = materialize_counted(
        coerce(feed.select("file_id", "seq", *spec.field_names), spec)
    )
    records = drop_incomplete_records(typed_records, spec).selectExpr(
        *_FEED_LINEAGE_COLUMNS, *spec.field_names
    )
    return ValidatedInput(
        {spec.name: records},
        {spec.name: row_count},
        validation.rejected_standalone_files(typed_records, spec),
    )


def validate_feeds(
    room_records: DataFrame, student_records: DataFrame
) -> ValidatedInput:
    """Validate both feeds as a single batch, in which any student may reference any room."""
    tasks = partial(check_feed, room_records, ROOMS), partial(
        check_feed, student_records, STUDENTS
    )
    rooms, students = run_concurrently(room_records.sparkSession, *tasks)
    return ValidatedInput(
        rooms.records | students.records,
        rooms.sizes | students.sizes,
        rooms.refused.union(students.refused),
    )


def validate_table_files(
    spark: SparkSession, path: str, spec: TableSpec
) -> ValidatedInput:
    """Validate one table's JSON file or folder of numbered files. Each file is validated independently."""
    files = find_files(spark, path)
    typed_records, row_count = materialize_counted(
        coerce(records_in_files(files, spec), spec)
    )
    records = drop_incomplete_records(typed_records, spec).selectExpr(
        *_FILE_LINEAGE_COLUMNS, *spec.field_names
    )
    rejected_files = validation.rejected_standalone_files(
        typed_records.withColumnRenamed("delivery_id", "file_id"), spec
    )
    validated = ValidatedInput(
        {spec.name: records}, {spec.name: row_count}, rejected_files
    )
    return validated if files.is_folder else _clear_delivery_ids(validated)


def validate_files(
    spark: SparkSession, rooms_path: str, students_path: str
) -> ValidatedDeliveries:
    """Validate two JSON files, or two folders in which files with the same number form a delivery."""
    return check_listed_files(*find_delivery_files(spark, rooms_path, students_path))


def check_listed_files(
    rooms: NumberedFiles, students: NumberedFiles
) -> ValidatedDeliveries:
    """Like `validate_files`, but for files already listed by `find_delivery_files`."""
    validated = _validate_deliveries(validation.typed_file_records(rooms, students))
    return validated if rooms.is_folder else _clear_delivery_ids(validated)


def validate_delivery_table(
    deliveries: DataFrame, scope: Sequence[str] = ()
) -> ValidatedDeliveries:
    """Validate deliveries from a table of raw file contents, preserving its `scope` columns on the records."""
    return _validate_deliveries(
        validation.typed_table_records(deliveries, scope), scope
    )


def _validate_deliveries(
    typed_records: DataFrame, scope: Sequence[str] = ()
) -> ValidatedDeliveries:
    table_filters = {spec: f"table_name = '{spec.name}'" for spec in (ROOMS, STUDENTS)}
    typed_records, row_counts = materialize_observed(
        typed_records,
        *(f"count_if({table_filters[spec]}) AS {spec.name}" for spec in table_filters),
    )
    records = {
        spec.name: drop_incomplete_records(
            typed_records.where(table_filters[spec]), spec
        ).selectExpr(*scope, *_FILE_LINEAGE_COLUMNS, *spec.field_names)
        for spec in table_filters
    }
    return ValidatedDeliveries(
        records,
        row_counts,
        validation.rejected_delivery_files(typed_records, scope),
        typed_records,
    )


def _clear_delivery_ids[T: ValidatedInput](validated: T) -> T:
    """Null out `delivery_id`. Single files have no delivery order, so their students may reference any stored room."""
    null_id = F.lit(None).cast("bigint")
    records = {
        name: df.withColumn("delivery_id", null_id)
        for name, df in validated.records.items()
    }
    return replace(validated, records=records)
