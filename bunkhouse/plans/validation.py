"""File-level validation that determines which input files a load rejects, and why."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.constraints import coerce, has_bad_value
from bunkhouse.operators.joins import distinct_keys_for_join, aggregate_for_join
from bunkhouse.schema import ROOMS, STUDENTS, TableSpec
from bunkhouse.session import run_concurrently
from bunkhouse.sources.deliveries import records_in_files, parse_delivery_records
from bunkhouse.sources.json_arrays import MALFORMED, MISSING
from bunkhouse.sources.numbered_files import NumberedFiles

BAD_VALUE = "bad_value"
PARTNER_REJECTED = "partner_refused"


def rejected_feed_files(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the `table_name`, `file_id` and `reason` of each feed file that contains an invalid value."""
    invalid_file_ids = distinct_keys_for_join(
        feed.where(has_bad_value(feed, spec)), ["file_id"]
    )
    return invalid_file_ids.selectExpr(
        f"'{spec.name}' AS table_name", "file_id", f"'{BAD_VALUE}' AS reason"
    )


def rejected_standalone_files(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Like `rejected_feed_files`, for one table's coerced records. A `fault` takes precedence over an invalid value."""
    fault_expr = "fault" if "fault" in records.columns else "CAST(NULL AS string)"
    invalid_records = records.where(f"{fault_expr} IS NOT NULL OR bad_fields != ''")
    reasons = aggregate_for_join(
        invalid_records,
        ["file_id"],
        F.expr(f"coalesce(min({fault_expr}), '{BAD_VALUE}') AS reason"),
    )
    return reasons.selectExpr(f"'{spec.name}' AS table_name", "file_id", "reason")


def typed_file_records(
    room_files: NumberedFiles, student_files: NumberedFiles
) -> DataFrame:
    """Read delivery files into records with their `table_name`, typed fields and `bad_fields`."""
    readers = partial(records_in_files, room_files, ROOMS), partial(
        records_in_files, student_files, STUDENTS
    )
    return _union_typed_records(*run_concurrently(room_files.spark, *readers))


def typed_table_records(
    deliveries: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `typed_file_records`, for a table of file contents. `scope_cols` are passed through to the records."""
    return _union_typed_records(
        parse_delivery_records(deliveries, ROOMS, *scope_cols),
        parse_delivery_records(deliveries, STUDENTS, *scope_cols),
    )


def delivery_statuses(records: DataFrame) -> DataFrame:
    """Return each delivery's `status`, with total and invalid record counts for each readable file."""
    return _summarize_deliveries(records).selectExpr(
        "delivery_id",
        f"""CASE WHEN '{MISSING}' IN (rooms.fault, students.fault) THEN '{MISSING}'
                 WHEN '{MALFORMED}' IN (rooms.fault, students.fault) THEN '{MALFORMED}'
                 WHEN rooms.bad > 0 THEN 'bad_room_value'
                 WHEN students.bad > 0 THEN 'bad_student_value'
                 ELSE 'ok' END AS status""",
        "if(rooms.fault IS NULL, rooms.records, NULL) AS room_count",
        "if(students.fault IS NULL, students.records, NULL) AS student_count",
        "if(rooms.fault IS NULL, rooms.bad, NULL) AS bad_room_count",
        "if(students.fault IS NULL, students.bad, NULL) AS bad_student_count",
    )


def rejected_delivery_files(
    records: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `file_id`, `table_name` and `reason` of each rejected delivery file.

    A missing or malformed file or an invalid room value rejects both files of the delivery. An
    invalid student value rejects only the students file, because rooms are loaded first.
    """
    reasons_expr = f"""explode(map(
        'rooms', CASE WHEN rooms.fault IS NOT NULL THEN rooms.fault
                      WHEN rooms.bad > 0 THEN '{BAD_VALUE}'
                      WHEN students.fault IS NOT NULL THEN '{PARTNER_REJECTED}' END,
        'students', CASE WHEN students.fault IS NOT NULL THEN students.fault
                         WHEN students.bad > 0 THEN '{BAD_VALUE}'
                         WHEN rooms.fault IS NOT NULL OR rooms.bad > 0 THEN '{PARTNER_REJECTED}' END
    )) AS (table_name, reason)"""
    return (
        _summarize_deliveries(records, scope_cols)
        .selectExpr(*scope_cols, "delivery_id AS file_id", reasons_expr)
        .where("reason IS NOT NULL")
    )


def _union_typed_records(rooms: DataFrame, students: DataFrame) -> DataFrame:
    rooms = coerce(rooms, ROOMS).withColumn("table_name", F.lit(ROOMS.name))
    students = coerce(students, STUDENTS).withColumn("table_name", F.lit(STUDENTS.name))
    return students.unionByName(rooms, allowMissingColumns=True)


def _summarize_deliveries(
    records: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    return records.groupBy(*scope_cols, "delivery_id").agg(
        _file_summary(ROOMS), _file_summary(STUDENTS)
    )


def _file_summary(spec: TableSpec) -> Column:
    """Aggregate one delivery file into its `fault`, total count (`records`) and invalid count (`bad`).

    A file that produced no rows at all is treated as missing.
    """
    table_filter = f"table_name = '{spec.name}'"
    return F.expr(f"""struct(
            CASE WHEN bool_or({table_filter} AND fault <=> '{MALFORMED}') THEN '{MALFORMED}'
                 WHEN bool_and(NOT {table_filter} OR fault <=> '{MISSING}') THEN '{MISSING}' END AS fault,
            count_if({table_filter} AND pos IS NOT NULL) AS records,
            count_if({table_filter} AND bad_fields != '') AS bad) AS {spec.name}""")
