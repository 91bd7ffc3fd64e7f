"""Load validated input into a database: record rejected files, then insert rooms, then students.

Loads are insert-only, and each step is a single atomic write. Rerunning after a failure at any
point produces the same tables as an uninterrupted run.
"""

import logging
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bunkhouse.plans.intake import ValidatedInput
from bunkhouse.plans.loading import find_new_rooms, find_new_students
from bunkhouse.plans.validation import PARTNER_REJECTED
from bunkhouse.schema import ROOMS, STUDENTS
from bunkhouse.storage.database import Database
from bunkhouse.storage.scratch import released

log = logging.getLogger(__name__)

# Label prefix for a rooms batch that will not be followed by a students batch.
_ROOMS_ONLY_PREFIX = "alone-"


@dataclass(frozen=True)
class Loaded:
    """The files rejected and the rooms and students inserted by one load."""

    refused: DataFrame
    rooms: DataFrame
    students: DataFrame


def load(database: Database, validated: ValidatedInput, label: str = "") -> Loaded:
    """Insert the new records in `validated` into the tables it covers. Each step is idempotent for a given `label`."""
    validated = record_rejected_files(database, validated, label)
    rooms_df = (
        store_rooms(database, validated, label)
        if validated.covers(ROOMS)
        else database.room_rows.scan([])
    )
    students_df = (
        store_students(database, validated, label)
        if validated.covers(STUDENTS)
        else database.student_rows.scan([])
    )
    return Loaded(validated.refused, rooms_df, students_df)


def record_rejected_files(
    database: Database, validated: ValidatedInput, label: str = ""
) -> ValidatedInput:
    """Upsert the rejected files into the database. The returned input reads the stored rows to avoid revalidating."""
    table = database.refused_files
    observation = Observation()
    is_replay = table.rows.labelled(label)
    first_rejection = f"min(if(reason = '{PARTNER_REJECTED}', NULL, struct(file_id, table_name, reason))) AS first"
    rejected_df = table.upsert(
        validated.refused.observe(
            observation, F.expr("count(*) AS files"), F.expr(first_rejection)
        ),
        label=label,
    )
    if not is_replay and (example := observation.get.get("first")):
        description = f"{example.table_name} file {example.file_id} ({example.reason})"
        log.warning(
            "Refused %s and %d more; %s lists them all",
            description,
            observation.get["files"] - 1,
            table.name,
        )
    return replace(validated, refused=rejected_df)


def store_rooms(
    database: Database, validated: ValidatedInput, label: str = ""
) -> DataFrame:
    """Append the new rooms and return them."""
    if not validated.covers(STUDENTS):
        label = _ROOMS_ONLY_PREFIX + (label or uuid4().hex)
    with released(database.spark):
        inserted_df = database.add_rooms(
            find_new_rooms(
                validated.accepted(ROOMS), database.rooms(), validated.size(ROOMS)
            ),
            label,
        )
    log.info("Stored the new rooms in %s", database.name)
    return inserted_df


def store_students(
    database: Database, validated: ValidatedInput, label: str = ""
) -> DataFrame:
    """Append the new students and return them. This write, even if empty, marks the load as complete."""
    rooms_df = get_available_rooms(database)
    if not validated.covers(ROOMS):
        rooms_df = rooms_df.withColumn("since", F.lit(None).cast("bigint"))
    new_students_df = find_new_students(
        validated.accepted(STUDENTS),
        rooms_df,
        database.students(),
        validated.size(STUDENTS),
    )
    inserted_df = database.add_students(new_students_df, label)
    log.info("Stored the new students in %s", database.name)
    return inserted_df


def get_available_rooms(database: Database) -> DataFrame:
    """Return each stored room's `id` and `since`, the first delivery whose students may reference it."""
    rooms_only_batches = (
        batch.number
        for batch in database.room_rows.batches()
        if batch.label.startswith(_ROOMS_ONLY_PREFIX)
    )
    last_completed_batch = max(
        [database.student_rows.last_batch(), *rooms_only_batches]
    )
    return database.rooms().select(
        "id", room_available_since(F.lit(last_completed_batch)).alias("since")
    )


def room_available_since(last_completed_batch: Column) -> Column:
    """Return the first delivery whose students may reference a stored room, or null if any delivery may.

    Rooms written after `last_completed_batch` belong to a load that is still running or was
    interrupted. They are not yet visible to deliveries earlier than their own.
    """
    return F.when(F.col("batch") > last_completed_batch, F.col("delivery_id"))
