"""Data quality checks of the stored tables and incoming data against the schema constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.functions.names import with_name_key
from bunkhouse.functions.strict_json import parse_objects
from bunkhouse.operators.constraints import (
    build_bad_value_checks,
    coerce,
    drop_incomplete_records,
    has_bad_value,
    has_null_field,
    build_field_conversions,
)
from bunkhouse.schema import ROOMS, STUDENTS, TableSpec
from bunkhouse.sources.deliveries import select_file_texts

DAILY_COUNTS = (
    "record_count",
    "null_field_count",
    "bad_value_count",
    "unknown_room_count",
)


def build_bad_value_report(
    room_records: DataFrame, student_records: DataFrame
) -> DataFrame:
    """Return one row for each value in either feed that causes its file to be rejected."""

    def find_bad_values(feed: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
        violations = (
            F.when(
                is_bad,
                F.struct(
                    F.lit(name).alias("field_name"),
                    F.col(name).cast("string").alias("raw_value"),
                ),
            )
            for name, is_bad in build_bad_value_checks(
                build_field_conversions(feed, spec)
            ).items()
        )
        return (
            feed.select("seq", "file_id", F.inline(F.array(*violations)))
            .where("field_name IS NOT NULL")
            .select(
                F.lit(table_name).alias("table_name"),
                "seq",
                "field_name",
                "file_id",
                "raw_value",
            )
        )

    return find_bad_values(room_records, ROOMS, "room_records").unionByName(
        find_bad_values(student_records, STUDENTS, "student_records")
    )


def audit_constraints(
    rooms: DataFrame,
    students: DataFrame,
    room_records: DataFrame,
    student_records: DataFrame,
) -> DataFrame:
    """Return the number of `violations` and `rows_checked` for each table and rule.

    A student record may reference either a stored room or one in the room feed.
    """
    room_ids = rooms.select("id")
    audits = [
        _audit_table("rooms", rooms, ROOMS, _count_duplicate_names(rooms)),
        _audit_table(
            "students", students, STUDENTS, _find_unknown_rooms(students, room_ids)
        ),
        _audit_table(
            "room_records", room_records, ROOMS, _count_duplicate_names(room_records)
        ),
        _audit_table(
            "student_records",
            student_records,
            STUDENTS,
            _find_unknown_rooms(
                student_records, room_ids.union(room_records.select("id")).distinct()
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, audits)


def _audit_table(
    table_name: str, df: DataFrame, spec: TableSpec, extra_violations: DataFrame
) -> DataFrame:
    """Count violations of the shared rules, and sum the single table-specific column in `extra_violations`."""
    by_id = df.groupBy("id").agg(
        F.count_if(has_null_field(spec)).alias("null_field"),
        F.count_if(has_bad_value(df, spec)).alias("bad_value"),
        F.expr("greatest(count(id) - 1, 0) AS repeated_id"),
        F.expr("count(*) AS rows_checked"),
    )
    counts = by_id.drop("id").unionByName(extra_violations, allowMissingColumns=True)
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    return totals.unpivot("rows_checked", None, "rule_name", "violations").select(
        F.lit(table_name).alias("table_name"), "rule_name", "violations", "rows_checked"
    )


def _count_duplicate_names(rooms: DataFrame) -> DataFrame:
    by_name = with_name_key(rooms.where("name IS NOT NULL")).groupBy("name_key")
    return by_name.agg(F.expr("count(*) - 1 AS repeated_name")).drop("name_key")


def _find_unknown_rooms(students: DataFrame, room_ids: DataFrame) -> DataFrame:
    counts_by_room = (
        students.where("room IS NOT NULL")
        .groupBy("room")
        .agg(F.expr("count(*) AS unknown_room"))
    )
    return counts_by_room.join(room_ids.toDF("room"), "room", "left_anti").drop("room")


def daily_feed_quality(student_records: DataFrame, rooms: DataFrame) -> DataFrame:
    """Compute the `DAILY_COUNTS` for each `sent_day`: total student records and violations of each rule."""
    records = student_records.where("sent_at IS NOT NULL").withColumn(
        "sent_day", F.expr("CAST(sent_at AS date)")
    )
    by_room = records.groupBy("sent_day", "room").agg(
        F.expr("count(*) AS record_count"),
        F.count_if(has_null_field(STUDENTS)).alias("null_field_count"),
        F.count_if(has_bad_value(records, STUDENTS)).alias("bad_value_count"),
    )
    flagged = by_room.join(
        rooms.selectExpr("id AS room", "true AS stored"), "room", "left"
    )
    return sum_daily_counts(
        flagged.withColumn(
            "unknown_room_count", F.expr("if(room IS NULL OR stored, 0, record_count)")
        )
    )


def sum_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum partial `DAILY_COUNTS` into one row per day."""
    return counts.groupBy("sent_day").agg(
        *(F.sum(name).alias(name) for name in DAILY_COUNTS)
    )


def find_ignored_changes(student_records: DataFrame, students: DataFrame) -> DataFrame:
    """Return valid records that differ from the stored student with the same id, listing the `changed_fields`."""
    compared_fields = [name for name in STUDENTS.field_names if name != "id"]
    incoming = drop_incomplete_records(coerce(student_records, STUDENTS), STUDENTS)
    stored = students.selectExpr(
        "id", *(f"{name} AS stored_{name}" for name in compared_fields)
    )
    changes_sql = ", ".join(
        f"if({name} != stored_{name}, '{name}', NULL)" for name in compared_fields
    )
    return (
        incoming.join(stored, "id")
        .selectExpr(
            "seq",
            "id",
            f"concat_ws(',', {changes_sql}) AS changed_fields",
            "stored_room",
            "room AS incoming_room",
        )
        .where("changed_fields != ''")
    )


def count_field_occurrences(deliveries: DataFrame) -> DataFrame:
    """Count occurrences of each top-level field in well-formed files, and flag whether it is in the schema."""

    def count_fields_by_file(spec: TableSpec) -> DataFrame:
        records = select_file_texts(deliveries, spec).select(
            "delivery_id", F.explode_outer(parse_objects("text")).alias("record")
        )
        # If a JSON object has duplicate keys, the last one applies: reverse the entries and keep the first.
        entries = (
            records.selectExpr(
                "delivery_id", "reverse(map_keys(record)) AS names", "record"
            )
            .selectExpr(
                "delivery_id",
                "names",
                "posexplode(reverse(map_entries(record))) AS (index, entry)",
            )
            .where("array_position(names, entry.key) = index + 1")
        )
        return (
            entries.groupBy("delivery_id", F.expr("entry.key AS field_name"))
            .agg(
                F.expr("count(*) AS records"),
                F.expr("count_if(entry.value IS NULL) AS nulls"),
            )
            .withColumns(
                {
                    "file_kind": F.lit(spec.name),
                    "in_schema": F.col("field_name").isin(spec.field_names),
                }
            )
        )

    return (
        count_fields_by_file(ROOMS)
        .unionByName(count_fields_by_file(STUDENTS))
        .groupBy("file_kind", "field_name", "in_schema")
        .agg(
            F.expr("sum(records) AS record_count"),
            F.expr("sum(nulls) AS null_count"),
            F.expr("count(*) AS file_count"),
            F.expr("min(delivery_id) AS first_delivery_id"),
        )
    )
