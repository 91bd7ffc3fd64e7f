"""Determine which records a load inserts.

The result is equivalent to inserting records one at a time and skipping any that violate a
constraint. A skipped record reserves no key, so invalid records are dropped before deduplication.

`records` are complete, typed and have a `turn` (load order), as returned by `ValidatedInput.accepted`.
`max_rows` is an upper bound on their count; when it is given, a load shuffles little or none of the
stored tables. Keys are unique only within the `scope` columns, so one plan can serve many databases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bunkhouse.functions.names import with_name_key
from bunkhouse.operators.constraints import first_per_key
from bunkhouse.operators.first_wins import deduplicate_by_keys
from bunkhouse.operators.joins import prepare_lookup
from bunkhouse.plans.intake import ValidatedInput
from bunkhouse.schema import ROOMS, STUDENTS

ROOM_KEYS = (["id"], ["name_key"])


def find_new_rooms(
    records: DataFrame,
    rooms: DataFrame,
    max_rows: int | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return records whose id and name are not used by a stored room or an earlier insert."""
    keys = [[*scope, *key] for key in ROOM_KEYS]
    return deduplicate_by_keys(
        exclude_existing_rooms(records, rooms, max_rows, scope), keys, "turn"
    ).select(*records.columns)


def exclude_existing_rooms(
    records: DataFrame,
    rooms: DataFrame,
    max_rows: int | None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add `name_key` and drop records whose id or name already exists in `rooms`."""
    unmatched_records = keyed_records = with_name_key(records)
    for key, stored in (("id", rooms), ("name_key", _ensure_name_keys(rooms))):
        existing_keys = prepare_lookup(
            stored.select(*scope, key), keyed_records.select(*scope, key), max_rows
        )
        unmatched_records = unmatched_records.join(
            existing_keys, [*scope, key], "left_anti"
        )
    return unmatched_records


def find_new_students(
    records: DataFrame,
    rooms: DataFrame,
    students: DataFrame,
    max_rows: int | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return records whose room exists and whose id is still unused at their position in the load order.

    `rooms` holds each room's `id` and `since`, the first delivery that may reference it. `since` is
    null for a room that predates all deliveries.
    """
    room_key = [*scope, "room"]
    student_key = [*scope, "id"]
    room_lookup = prepare_lookup(
        rooms.selectExpr(*scope, "id AS room", "since"),
        records.select(*room_key),
        max_rows,
    )
    eligible_records = (
        records.join(room_lookup, room_key)
        .where("(since > delivery_id) IS NOT TRUE")
        .drop("since")
    )
    existing_keys = prepare_lookup(
        students.select(*student_key), records.select(*student_key), max_rows
    )
    return (
        first_per_key(eligible_records, student_key, "turn")
        .join(existing_keys, student_key, "left_anti")
        .select(*records.columns)
    )


def compute_inserts(
    validated: ValidatedInput, rooms: DataFrame, students: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rooms and students that loading `validated` would insert, without writing them."""
    new_rooms = find_new_rooms(validated.accepted(ROOMS), rooms, validated.size(ROOMS))
    new_room_ids = new_rooms.selectExpr("id", "delivery_id AS since")
    all_room_ids = new_room_ids.unionByName(
        rooms.select("id"), allowMissingColumns=True
    )
    return new_rooms, find_new_students(
        validated.accepted(STUDENTS), all_room_ids, students, validated.size(STUDENTS)
    )


def _ensure_name_keys(rooms: DataFrame) -> DataFrame:
    """Compute `name_key` where missing. A database stores it, but other tables and files written before 0.2 do not."""
    if "name_key" not in rooms.columns:
        return with_name_key(rooms)
    return rooms.where("name_key IS NOT NULL").union(
        with_name_key(rooms.where("name_key IS NULL"))
    )
