"""Combined reads and writes across per-campus databases."""

import hashlib
import re
from collections.abc import Callable, Sequence
from functools import partial
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.session import run_concurrently
from bunkhouse.storage.database import Database, exclude_removed
from bunkhouse.storage.files import FileSystem
from bunkhouse.storage.table import WRITE_OPTIONS, Table


def database_name(prefix: str, campus: str) -> str:
    """Build a valid database name for `campus`. The hash prevents collisions between campuses with the same slug."""
    slug = re.sub(r"[^a-z0-9]+", "_", campus.lower())[:40]
    return f"{prefix}_{slug}_{hashlib.sha256(campus.encode()).hexdigest()[:16]}"


class CampusDatabases:
    """The `databases` of one or more campuses, created if missing. Inputs and outputs have a `campus` column.

    Each table is read across all databases in one scan and written in one job, so a large campus
    is distributed over the whole cluster and a small one needs no separate jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        campuses: Sequence[str],
        prefix: str,
        warehouse: str | None = None,
    ):
        open_tasks = (
            partial(Database, spark, database_name(prefix, campus), warehouse)
            for campus in campuses
        )
        self._spark = spark
        self._members = run_concurrently(spark, *open_tasks)
        self.databases = dict(zip(campuses, self._members))

    def rooms(self) -> DataFrame:
        return self._current(attrgetter("room_rows"), "id")

    def students(self) -> DataFrame:
        return self._current(attrgetter("student_rows"), "room")

    def add_refusals(self, rejected_df: DataFrame) -> None:
        self._append(attrgetter("refused_files.rows"), rejected_df)

    def add_rooms(self, rooms_df: DataFrame) -> None:
        self._append(attrgetter("room_rows"), rooms_df)

    def add_students(self, students_df: DataFrame) -> None:
        self._append(attrgetter("student_rows"), students_df)

    def describe(
        self, col_name: str, get_value: Callable[[Database], object]
    ) -> DataFrame:
        """Return a lookup table with one row per `campus` and `get_value(database)` in the column `col_name`."""
        lookup = pa.table(
            {
                "campus": list(self.databases),
                col_name: list(map(get_value, self._members)),
            }
        )
        return broadcast_if_small(self._spark.createDataFrame(lookup), lookup.num_rows)

    def _current(
        self, get_table: Callable[[Database], Table], room_col: str
    ) -> DataFrame:
        if not any(database.has_removals() for database in self._members):
            return self._read(get_table)
        return exclude_removed(
            self._read(get_table),
            self._read(attrgetter("room_removals")),
            room_col,
            "campus",
        )

    def _read(self, get_table: Callable[[Database], Table]) -> DataFrame:
        batches = [
            batch
            for database in self._members
            for batch in get_table(database).batches()
        ]
        # The path layout is <database>.db/<table>/<version>/<batch>/<file>.
        database_dir = (
            F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-5))
            if batches
            else F.lit("")
        )
        df = (
            get_table(self._members[0]).scan(batches).withColumn("folder", database_dir)
        )
        return df.join(
            self.describe("folder", lambda database: f"{database.name}.db"), "folder"
        ).drop("folder")

    def _append(self, get_table: Callable[[Database], Table], df: DataFrame) -> None:
        """Write `df` once, partitioned by database, and move each partition into its table."""
        first_database = self._members[0]
        batch_number = 1 + max(
            max(database.last_batch(), get_table(database).last_batch())
            for database in self._members
        )
        routed_df = df.join(self.describe("database", attrgetter("name")), "campus")
        fs = FileSystem(self._spark, first_database.warehouse)
        with fs.work_folder(first_database.warehouse) as staging_dir:
            writer = (
                get_table(first_database)
                .conform(routed_df, batch_number, "database")
                .write.options(**WRITE_OPTIONS)
            )
            writer.partitionBy("database").parquet(f"{staging_dir}/rows")
            for database in self._members:
                fs.make_folder(f"{staging_dir}/rows/database={database.name}")
                get_table(database).attach(
                    f"{staging_dir}/rows/database={database.name}", batch_number
                )
