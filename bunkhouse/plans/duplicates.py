"""Deduplicate feed records, and detect key conflicts and duplicate stored students."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.functions.names import with_name_key
from bunkhouse.operators.conflicts import find_conflict_groups
from bunkhouse.operators.constraints import (
    drop_incomplete_records,
    first_per_key,
    drop_orphans,
)
from bunkhouse.operators.first_wins import deduplicate_by_keys
from bunkhouse.operators.joins import aggregate_for_join
from bunkhouse.plans.loading import ROOM_KEYS
from bunkhouse.schema import ROOMS, STUDENTS


def first_room_records(room_records: DataFrame) -> DataFrame:
    """Deduplicate the feed's complete room records in `seq` order so that ids and names are each unique."""
    return deduplicate_by_keys(
        _select_room_keys(room_records), ROOM_KEYS, "seq"
    ).select("id", "name", "seq")


def first_student_records(student_records: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return each id's earliest complete record that references a stored room, with its `later_copies` count."""
    complete_records = drop_incomplete_records(student_records, STUDENTS).select(
        *STUDENTS.field_names, "seq"
    )
    eligible_records = drop_orphans(complete_records, "room", rooms)
    return first_per_key(
        eligible_records, ["id"], "seq", F.expr("count(*) - 1 AS later_copies")
    )


def find_room_conflict_groups(room_records: DataFrame) -> DataFrame:
    """Return room records connected by shared ids or names, with their group's lowest `seq` and size."""
    members = find_conflict_groups(_select_room_keys(room_records), ROOM_KEYS, "seq")
    groups = aggregate_for_join(
        members,
        ["group"],
        F.expr("min(seq) AS group_seq"),
        F.expr("count(*) AS group_size"),
    )
    return members.join(groups, "group").select(
        "seq", "id", "name", "group_seq", "group_size"
    )


def find_room_name_collisions(rooms: DataFrame, room_records: DataFrame) -> DataFrame:
    """Return names shared by multiple ids, with the spelling that sorts first and the stored room's id, if any."""
    stored = rooms.selectExpr("id", "name", "id AS stored_id")
    all_rooms = stored.unionByName(
        room_records.select("id", "name"), allowMissingColumns=True
    )
    return (
        with_name_key(drop_incomplete_records(all_rooms, ROOMS))
        .groupBy("name_key")
        .agg(
            F.expr("min(name) AS name"),
            F.expr("count(DISTINCT id) AS id_count"),
            F.expr("count(DISTINCT name) AS spelling_count"),
            F.expr("min(stored_id) AS stored_room_id"),
        )
        .where("id_count > 1")
        .drop("name_key")
    )


def find_duplicate_students(students: DataFrame) -> DataFrame:
    """Return students duplicated on name, birthday and sex, with each group's lowest id and id count."""
    match_keys = ["name_key", "birthday", "sex"]
    keyed_students = with_name_key(students)
    id_stats = aggregate_for_join(
        keyed_students,
        match_keys,
        F.expr("min(id) AS first_id"),
        F.expr("count(*) AS id_count"),
    )
    return keyed_students.join(id_stats.where("id_count > 1"), match_keys).select(
        "id", "room", "first_id", "id_count"
    )


def _select_room_keys(room_records: DataFrame) -> DataFrame:
    return with_name_key(
        drop_incomplete_records(room_records, ROOMS).select("seq", "id", "name")
    )
