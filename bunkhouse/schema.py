"""Schemas and field constraints for the rooms and students tables.

Every field is required. Both tables have the primary key `id`, room names are unique (ignoring
case and accents), and `students.room` is a foreign key with a cascading delete.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column

from bunkhouse.functions.domains import to_bigint, to_bounded_text, to_datetime, to_sex


@dataclass(frozen=True)
class Field:
    """A column definition. `convert` returns a value in its stored form, or null if it is invalid."""

    name: str
    type: str
    convert: Callable[[Column], Column]


@dataclass(frozen=True)
class TableSpec:
    """A table's name and fields."""

    name: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> str:
        """The fields as a DDL column list."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


ROOMS = TableSpec(
    "rooms",
    (
        Field("id", "bigint", to_bigint),
        Field("name", "string", partial(to_bounded_text, length=10)),
    ),
)

STUDENTS = TableSpec(
    "students",
    (
        Field("id", "bigint", to_bigint),
        Field("name", "string", partial(to_bounded_text, length=100)),
        Field("birthday", "timestamp_ntz", to_datetime),
        Field("sex", "string", to_sex),
        Field("room", "bigint", to_bigint),
    ),
)

TABLES = {spec.name: spec for spec in (ROOMS, STUDENTS)}
