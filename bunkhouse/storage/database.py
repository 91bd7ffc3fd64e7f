"""A named database of rooms and students that persists across Spark sessions."""

import logging
import re
from collections.abc import Sequence
from functools import cached_property
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.functions.names import with_name_key
from bunkhouse.schema import ROOMS, STUDENTS, TableSpec
from bunkhouse.session import warn_about_settings
from bunkhouse.storage.files import FileSystem
from bunkhouse.storage.keyed import KeyedTable
from bunkhouse.storage.table import REWRITTEN, Table, sql_string

log = logging.getLogger(__name__)

# The source of a stored row: a delivery id or a feed sequence number.
_LINEAGE_COLUMNS = "delivery_id bigint, seq bigint"

# Files are sorted by id range and then by a secondary key, so a lookup on either skips most pages.
_ID_RANGE_BUCKET = "shiftright(id, 18)"

# A removal is a tombstone that hides only rows from earlier batches, so the same id can be reloaded later.
_NOT_REMOVED = "{rows} AS t ANTI JOIN {removals} AS r ON t.{room} = r.room_id AND t.batch < r.batch"


def exclude_removed(
    df: DataFrame, removals_df: DataFrame, room_col: str, *scope_cols: str
) -> DataFrame:
    """Drop rows whose `room_col` refers to a room removed in a later batch. `scope_cols` are additional join keys."""
    join_clause = _NOT_REMOVED.format(
        rows="{rows}", removals="{removals}", room=room_col
    )
    scope_condition = "".join(f" AND t.{name} = r.{name}" for name in scope_cols)
    return df.sparkSession.sql(
        f"SELECT * FROM {join_clause}{scope_condition}", rows=df, removals=removals_df
    )


def validate_database_name(name: str) -> None:
    """Raise `ValueError` unless `name` is a valid database name in every catalog."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"A database name has only ASCII letters, digits and underscores, not {name!r}"
        )


def _get_database_path(spark: SparkSession, name: str, warehouse: str | None) -> str:
    validate_database_name(name)
    warehouse = warehouse or spark.conf.get("spark.sql.warehouse.dir")
    return FileSystem(spark, warehouse).absolute(f"{warehouse}/{name.lower()}.db")


class Database:
    """The database `name` in the `warehouse` directory, created with its tables if it does not exist.

    All state is stored in files, so a later session can reopen it with the same two arguments. It is
    exposed in the Spark catalog as `<name>.rooms` and `<name>.students`, which are views over the
    `room_rows` and `student_rows` tables that exclude the rooms listed in `room_removals`.

    Only one writer is supported at a time. Threads that share this object synchronize on `write_lock`.
    """

    def __init__(self, spark: SparkSession, name: str, warehouse: str | None = None):
        warn_about_settings(spark)
        self.spark = spark
        self.name = name.lower()
        self.folder = _get_database_path(spark, name, warehouse)
        self.warehouse = self.folder.rpartition("/")[0]
        self.write_lock = Lock()
        self._create_namespace()
        room_schema = f"{ROOMS.columns}, {_LINEAGE_COLUMNS}, name_key string"
        self.room_rows = self.table(
            "room_rows",
            room_schema,
            order=[_ID_RANGE_BUCKET, "name_key"],
            derive=with_name_key,
        )
        self.student_rows = self.table(
            "student_rows",
            f"{STUDENTS.columns}, {_LINEAGE_COLUMNS}",
            order=[_ID_RANGE_BUCKET, "room"],
        )
        self.room_removals = self.table("room_removals", "room_id bigint")
        self._create_view(ROOMS, self.room_rows, "id")
        self._create_view(STUDENTS, self.student_rows, "room")
        log.info("Opened database %s at %s", self.name, self.folder)

    @classmethod
    def existing(
        cls, spark: SparkSession, name: str, warehouse: str | None = None
    ) -> "Database":
        """Open an existing database. Raise if it is missing, so that a mistyped name does not create one."""
        database_dir = _get_database_path(spark, name, warehouse)
        if not FileSystem(spark, database_dir).exists(database_dir):
            raise FileNotFoundError(f"No database at {database_dir}")
        return cls(spark, name, warehouse)

    def table(self, name: str, schema: str, **table_options) -> Table:
        """Get or create a table in this database, such as a summary table."""
        return Table(
            self.spark,
            f"`{self.name}`.`{name}`",
            f"{self.folder}/{name}",
            schema,
            **table_options,
        )

    def keyed_table(self, name: str, key: Sequence[str], schema: str) -> KeyedTable:
        """Get or create the table `<name>_rows` and a view `name` of its latest row for each `key`."""
        return KeyedTable(
            f"`{self.name}`.`{name}`", self.table(f"{name}_rows", schema), key
        )

    @cached_property
    def refused_files(self) -> KeyedTable:
        """The files rejected during loading, one row per file with its latest rejection reason."""
        schema = "table_name string, file_id bigint, reason string"
        return self.keyed_table("refused_files", ["table_name", "file_id"], schema)

    def rooms(self) -> DataFrame:
        """Return the current rooms."""
        return self._current(self.room_rows, "id")

    def students(self) -> DataFrame:
        """Return the current students."""
        return self._current(self.student_rows, "room")

    def last_batch(self) -> int:
        """Return the latest batch number. Rooms, students and removals share one sequence."""
        return max(
            table.last_batch()
            for table in (self.room_rows, self.student_rows, self.room_removals)
        )

    def add_rooms(self, rooms_df: DataFrame, label: str = "") -> DataFrame:
        """Append rooms that already meet the constraints, and return them as stored."""
        return self.room_rows.append(rooms_df, self.last_batch() + 1, label)

    def add_students(self, students_df: DataFrame, label: str = "") -> DataFrame:
        """Append students who already meet the constraints, and return them as stored."""
        return self.student_rows.append(students_df, self.last_batch() + 1, label)

    def remove_rooms(self, room_ids_df: DataFrame, label: str = "") -> None:
        """Soft-delete the rooms in the `room_id` column and their students with one small tombstone write."""
        self.room_removals.append(
            room_ids_df.select("room_id").dropna().distinct(),
            self.last_batch() + 1,
            label,
        )

    def compact(self) -> None:
        """Rewrite both tables to purge removed rows and merge small files.

        Readers see the same rows before, between and after the steps, so it is safe to interrupt.
        """
        self.student_rows.rewrite(self.students())
        self.room_rows.rewrite(self.rooms())
        self.room_removals.rewrite(self.room_removals.read().limit(0))

    def has_removals(self) -> bool:
        """Return whether rooms have been removed since the last compaction."""
        return any(batch.label != REWRITTEN for batch in self.room_removals.batches())

    def _current(self, table: Table, room_col: str) -> DataFrame:
        return (
            exclude_removed(table.read(), self.room_removals.read(), room_col)
            if self.has_removals()
            else table.read()
        )

    def _create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {sql_string(self.folder)}"
        )
        location = self.spark.catalog.getDatabase(f"`{self.name}`").locationUri
        if self.folder not in (location, unquote(location)):
            raise ValueError(
                f"The catalog already has a database {self.name} at {location}"
            )

    def _create_view(self, spec: TableSpec, table: Table, room_col: str) -> None:
        join_clause = _NOT_REMOVED.format(
            rows=table.name, removals=self.room_removals.name, room=room_col
        )
        select_list = ", ".join(spec.field_names)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{self.name}`.{spec.name} AS SELECT {select_list} FROM {join_clause}"
        )
