"""Pure-Python, row-by-row reference implementation of the business rules, used to verify the Spark jobs."""

import json
import re
import unicodedata
from datetime import datetime, timedelta

ROOM_FIELDS = ("id", "name")
STUDENT_FIELDS = ("id", "name", "birthday", "sex", "room")


class Refused(Exception):
    """Raised when a file is rejected and none of its records are loaded."""


def name_key(name):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", name.casefold())
        if not unicodedata.combining(c)
    )


def age(birthday, as_of):
    as_of_midnight = datetime(as_of.year, as_of.month, as_of.day)
    earlier, later = sorted([birthday, as_of_midnight])
    years = (
        later.year - earlier.year - (later.timetuple()[1:6] < earlier.timetuple()[1:6])
    )
    return years if birthday <= as_of_midnight else -years


def first_wins(records, *key_funcs):
    """Deduplicate records in input order, dropping any that share a key with an earlier retained record.

    Each function in `key_funcs` extracts one unique key from a record.
    """
    seen_keys, unique_records = set(), []
    for record in records:
        record_keys = {
            (index, key_func(record)) for index, key_func in enumerate(key_funcs)
        }
        if not record_keys & seen_keys:
            seen_keys |= record_keys
            unique_records.append(record)
    return unique_records


def to_bigint(text):
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def to_datetime(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", text, re.ASCII
    ):
        return None
    try:
        timestamp = (
            datetime.fromisoformat(text) + timedelta(milliseconds=500)
        ).replace(microsecond=0)
    except (ValueError, OverflowError):
        return None
    return timestamp if timestamp.year >= 1000 else None


class _Number(str):
    """A JSON number stored as its original source text."""


def _as_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_as_json(name)}:{_as_json(member)}" for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return (
        value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)
    )


def parse(text, fields):
    """Parse a JSON array of records into tuples of nullable strings."""

    def reject_constant(_):
        raise Refused

    def to_string(value):
        return value if value is None or isinstance(value, str) else _as_json(value)

    try:
        records = json.loads(
            text, parse_constant=reject_constant, parse_int=_Number, parse_float=_Number
        )
    except (TypeError, ValueError) as error:
        raise Refused from error
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        raise Refused
    return [
        tuple(to_string(record.get(field)) for field in fields) for record in records
    ]


def typed(record):
    """Cast a raw room or student record to the table's types, raising `Refused` on invalid values."""
    max_name_length = 10 if len(record) == len(ROOM_FIELDS) else 100
    converters = (
        to_bigint,
        lambda name: name if len(name) <= max_name_length else None,
        to_datetime,
        {"M": "M", "m": "M", "F": "F", "f": "F"}.get,
        to_bigint,
    )
    values = tuple(
        None if text is None else convert(str(text))
        for text, convert in zip(record, converters)
    )
    if values.count(None) != record.count(None):
        raise Refused
    return values


class Tables:
    """In-memory rooms and students tables, each stored as a dict of rows keyed by id."""

    def __init__(self, rooms=(), students=()):
        self.rooms = {row[0]: row for row in rooms}
        self.students = {row[0]: row for row in students}

    def add_room(self, row):
        existing_names = {name_key(name) for _, name in self.rooms.values()}
        can_insert = (
            None not in row
            and row[0] not in self.rooms
            and name_key(row[1]) not in existing_names
        )
        if can_insert:
            self.rooms[row[0]] = row
        return can_insert

    def add_student(self, row):
        can_insert = (
            None not in row and row[0] not in self.students and row[4] in self.rooms
        )
        if can_insert:
            self.students[row[0]] = row
        return can_insert

    def deliver(self, rooms_json, students_json):
        try:
            rooms = parse(rooms_json, ROOM_FIELDS)
            students = parse(students_json, STUDENT_FIELDS)
            for row in list(map(typed, rooms)):
                self.add_room(row)
            for row in list(map(typed, students)):
                self.add_student(row)
        except Refused:
            pass

    def reports(self, as_of):
        """Return the four reports in the same structure as the JSON output."""
        student_counts = []
        average_ages = []
        age_differences = []
        mixed_sex_rooms = []
        for room_id, name in sorted(self.rooms.values()):
            room_students = [row for row in self.students.values() if row[4] == room_id]
            ages = [age(row[2], as_of) for row in room_students]
            sexes = [row[3] for row in room_students]
            room = {"room_id": room_id, "room_name": name}
            student_counts.append(room | {"number_of_students": len(ages)})
            age_differences.append(
                room | {"age_difference": max(ages) - min(ages) if ages else None}
            )
            if ages:
                rounded_abs_mean = (2 * abs(sum(ages)) + len(ages)) // (2 * len(ages))
                average_ages.append(
                    room
                    | {
                        "average_age": (
                            rounded_abs_mean if sum(ages) > 0 else -rounded_abs_mean
                        )
                    }
                )
            if {"F", "M"} <= set(sexes):
                female_count = f"{sexes.count('F'):,}"
                male_count = f"{sexes.count('M'):,}"
                mixed_sex_rooms.append(
                    student_counts[-1]
                    | {
                        "female_students_number": female_count,
                        "male_students_number": male_count,
                    }
                )
        average_ages.sort(key=lambda row: row["average_age"])
        age_differences.sort(
            key=lambda row: (
                1 if row["age_difference"] is None else -row["age_difference"]
            )
        )
        return [
            {"by_students": student_counts},
            {"by_minimal_average_age": average_ages[:6]},
            {"by_age_difference": age_differences[:5]},
            {"that_have_both_sex_students": mixed_sex_rooms},
        ]
