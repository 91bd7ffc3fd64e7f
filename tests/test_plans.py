"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bunkhouse.operators.conflicts import with_first_occurrences
from bunkhouse.operators.joins import BROADCAST_ROWS, BLOOM_FILTER_MAX_ROWS
from bunkhouse.plans import audits, duplicates, quarantine
from bunkhouse.plans.intake import get_typed_records
from bunkhouse.plans.loading import find_new_students, exclude_existing_rooms
from bunkhouse.plans.removals import rows_to_remove
from bunkhouse.plans.reports import roster
from bunkhouse.queries import deliveries, feeds, reports
from bunkhouse.schema import STUDENTS
from bunkhouse.session import get_missing_skew_settings
from bunkhouse.sources.json_lines import read_json_lines
from bunkhouse.storage.scratch import materialize
from bunkhouse.streaming.alerts import rooms_turning_mixed
from bunkhouse.streaming.early_students import join_students_to_later_rooms
from bunkhouse.streaming.loads import students_to_add
from tests.support import to_multiset, final_plan, make_df, plan_metric

# Makes a few thousand rows behave like tables that are far too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def crowded(spark, configure):
    """Return rooms plus skewed students and feed records: one room, one name and one feed id each cover a third of the rows."""
    configure(LARGE_TABLE_SETTINGS)
    ids = spark.range(0, 30_000, numPartitions=6)
    student_exprs = (
        "if(id % 3 = 1, 'S', concat('S', id)) AS name",
        "'F' AS sex",
        "if(id % 3 = 0, 1, id % 997) AS room",
    )
    feed_exprs = ("id AS seq", "1L AS file_id", "if(id % 3 = 2, 0, id) AS id")
    return (
        spark.range(1000).selectExpr("id", "concat('R', id) AS name"),
        ids.selectExpr(
            "id", *student_exprs, "TIMESTAMP_NTZ '2000-01-01 00:00:00' AS birthday"
        ),
        ids.selectExpr(*feed_exprs, *student_exprs, "'2001-01-01' AS birthday"),
    )


def load_plan(rooms, students, records, size):
    existing_rooms = rooms.withColumn("since", F.lit(None).cast("bigint"))
    return find_new_students(
        get_typed_records(records, STUDENTS),
        existing_rooms,
        students.where("id > 20000"),
        size,
    )


def make_waiting_records(records):
    sent_at = "TIMESTAMP_NTZ '2021-01-01 00:00:00' + make_dt_interval(0, 0, 0, seq) AS sent_at"
    return records.selectExpr(
        "seq % 1000 = 1 AS is_room", "seq", "room AS room_id", "id", sent_at
    )


def skew_join_keys(df):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)#", final_plan(df)))


SKEWED_JOINS = {
    "roster": lambda rooms, students, records: roster(rooms, students),
    "duplicate students": lambda rooms, students, records: duplicates.find_duplicate_students(
        students
    ),
    "first records": lambda rooms, students, records: duplicates.first_student_records(
        records, rooms
    ),
    "first claims": lambda rooms, students, records: with_first_occurrences(
        records, [["id"], ["name"]], "seq"
    ),
    "ignored changes": lambda rooms, students, records: audits.find_ignored_changes(
        records, students
    ),
    "quarantine": lambda rooms, students, records: quarantine.find_rejected_students(
        records, rooms, students
    ),
    "load": lambda rooms, students, records: load_plan(
        rooms, students, records, BLOOM_FILTER_MAX_ROWS + 1
    ),
    "waiting students": lambda rooms, students, records: join_students_to_later_rooms(
        make_waiting_records(records), make_waiting_records(records), timedelta(days=7)
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_hot_key_triggers_skew_join_without_broadcast(crowded, name):
    plan = final_plan(SKEWED_JOINS[name](*crowded))
    assert "skew=true" in plan
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_room_load_uses_skew_joins_on_id_and_name(crowded):
    rooms, _, records = crowded
    assert skew_join_keys(
        exclude_existing_rooms(records, rooms.where("id > 0"), None)
    ) == {"id", "name_key"}


def test_room_quarantine_uses_skew_joins_on_id_and_name(crowded):
    rooms, _, records = crowded
    assert skew_join_keys(quarantine.find_rejected_rooms(records, rooms)) >= {
        "id",
        "name_key",
    }


def test_skew_is_detected_with_thousands_of_partitions(crowded, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "2100",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    assert "skew=true" in final_plan(SKEWED_JOINS["ignored changes"](*crowded))


def test_missing_skew_join_settings_are_reported(spark):
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "20000",
    }
    missing_settings = get_missing_skew_settings(SimpleNamespace(conf=settings))
    assert list(missing_settings) == [
        "spark.sql.adaptive.skewJoin.enabled",
        "spark.shuffle.accurateBlockSkewedFactor",
    ]
    assert not get_missing_skew_settings(spark)


def test_small_load_shuffles_only_incoming_records(crowded):
    plan = final_plan(load_plan(*crowded, size=30_000))
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_load_above_broadcast_threshold_shuffles_few_stored_keys(spark, crowded):
    rooms, _, records = crowded
    students = spark.range(25_000, 2_000_000)
    added = load_plan(rooms, students, records, BROADCAST_ROWS + 1)
    assert to_multiset(added) == to_multiset(
        load_plan(rooms, students, records, 30_000)
    )
    assert sum(plan_metric(added, "Exchange", "shuffleRecordsWritten")) < 150_000


def test_small_micro_batch_skips_most_stored_rows(spark, database, configure):
    ids = spark.range(0, 1_000_000, numPartitions=2)
    database.add_rooms(ids.selectExpr("id * 2 AS id", "concat('R', id) AS name"))
    student_exprs = (
        "'S' AS name",
        "TIMESTAMP_NTZ '2000-01-01 00:00:00' AS birthday",
        "'F' AS sex",
    )
    database.add_students(
        ids.selectExpr(
            "id * 2 AS id", *student_exprs, "id * 7919 % 1000000 * 2 AS room"
        )
    )
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    incoming_rooms = [
        (1, 1, None, 1, "r77"),
        (2, 1, None, 8, "New"),
        (3, 1, None, 10**9, "New"),
    ]
    incoming_students = [
        (1, 1, None, 1_500_000, "T", "2001-01-01", "M", 4),
        (2, 1, None, 10**9, "T", "2001-01-01", "M", 6),
    ]
    added = students_to_add(
        database, make_df(spark, incoming_students, "student_records")
    )
    lookups = [
        exclude_existing_rooms(
            make_df(spark, incoming_rooms, "room_records"), database.rooms(), 3
        ),
        added,
        rooms_turning_mixed(
            materialize(added), database.rooms(), database.students(), 1
        ),
        rows_to_remove(
            make_df(spark, [(6,)], "room_id bigint"),
            database.rooms(),
            database.students(),
        ).where("id != 6"),
    ]
    for df in lookups:
        assert len(df.collect()) == 1
        assert 0 < max(plan_metric(df, "Scan parquet", "numOutputRows")) < 150_000


def test_occupancy_reads_one_student_column_and_aggregates_before_joining(
    spark, data_dir
):
    plan = final_plan(reports.room_occupancy(spark, data_dir))
    assert "ReadSchema: struct<room:bigint>" in plan
    assert plan.index("Join") < plan.index("HashAggregate")


@pytest.mark.parametrize("report", [reports.youngest_rooms, reports.widest_age_spread])
def test_top_n_reports_avoid_global_sort(spark, data_dir, report):
    plan = final_plan(report(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_required_field_filters_are_pushed_down(spark, data_dir):
    plan = final_plan(feeds.complete_student_records(spark, data_dir))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(name)" in plan


def test_json_is_parsed_once_and_inside_the_jvm(spark, data_dir, tmp_path):
    (tmp_path / "1.jsonl").write_text('{"id": 1}')
    lines = read_json_lines(spark, str(tmp_path), "id int")
    for df in (lines, deliveries.coerce_delivered_students(spark, data_dir)):
        plan = final_plan(df.where("id > 0"))
        assert plan.count("from_json") == 1
        assert not re.search("Python|Arrow|Pandas", plan)
