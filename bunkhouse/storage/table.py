"""An external Parquet table with atomic writes."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bunkhouse.operators.constraints import project_to_schema
from bunkhouse.storage.files import FileSystem

REWRITTEN = "rewritten"

# A Parquet page is the smallest unit a scan can skip, so limit pages to a fifth of the default row count.
WRITE_OPTIONS = {"parquet.page.row.count.limit": "4096"}


def sql_string(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Batch:
    """Metadata for one committed write to a table."""

    number: int
    label: str
    path: str


def _batch_name(batch_number: int, label: str) -> str:
    return f"{batch_number:010d}-{label}" if label else f"{batch_number:010d}"


class Table:
    """A catalog table stored at `<path>/<version>/<batch>/*.parquet`, created if it does not exist.

    A plain append exposes files one at a time, so a failure could leave a partial write. Instead, rows
    are written to a hidden staging directory and committed with a single rename. The `batch` column
    holds each row's batch number. Concurrent writers are not supported.

    Incoming rows are transformed by `derive`, which may add columns, and each file is sorted by `order`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        columns: str,
        order: Sequence[str] = (),
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.name = name
        self._folder = path
        self._order = order
        self._derive = derive
        self._files = FileSystem(spark, path)
        self._schema = StructType.fromDDL(f"{columns}, batch bigint")
        if not (self._files.exists(path) and self._versions()):
            self._files.make_folder(self._version(0))
        version_paths = self._versions()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, batch bigint) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {sql_string(version_paths[-1])}"
        )
        if len(version_paths) > 1:
            self._point_at(version_paths[-1])

    def batches(self) -> list[Batch]:
        """List the batches in the current table version, oldest first."""
        return self._batches_in(self._versions()[-1])

    def last_batch(self) -> int:
        """Return the latest batch number, or 0 if there are no batches."""
        return max((batch.number for batch in self.batches()), default=0)

    def read(self, after: int = 0) -> DataFrame:
        """Read a snapshot, optionally only the rows written after batch `after`. Later writes are not visible."""
        df = self.scan([batch for batch in self.batches() if batch.number > after])
        return df.where(f"batch > {after:d}") if after else df

    def scan(self, batches: Sequence[Batch]) -> DataFrame:
        """Read the given batches, which may belong to any table with the same schema."""
        if not batches:
            return project_to_schema(
                self.spark.range(0).limit(0).select(), self._schema
            )
        return self.spark.read.schema(self._schema).parquet(
            *(batch.path for batch in batches)
        )

    def append(
        self, df: DataFrame, batch_number: int | None = None, label: str = ""
    ) -> DataFrame:
        """Append `df` as one batch and return the stored rows.

        A `label` makes the write idempotent: it is skipped if that label is already committed.
        """
        batch = self.labelled(label)
        if not batch:
            batch_number = batch_number or self.last_batch() + 1
            with self._files.work_folder(self._folder) as staging_dir:
                self.conform(df, batch_number).write.options(**WRITE_OPTIONS).parquet(
                    f"{staging_dir}/batch"
                )
                batch = self.attach(f"{staging_dir}/batch", batch_number, label)
        return self.scan([batch])

    def attach(self, staging_dir: str, batch_number: int, label: str = "") -> Batch:
        """Commit a staging directory by moving it into the table. Its files must match the table schema."""
        batch = Batch(
            batch_number,
            label,
            f"{self._versions()[-1]}/{_batch_name(batch_number, label)}",
        )
        self._files.rename(staging_dir, batch.path)
        self.spark.catalog.refreshTable(self.name)
        return batch

    def replace(
        self, df: DataFrame, batch_number: int | None = None, label: str = ""
    ) -> None:
        """Like `append`, but overwrite the table with `df`. The previous version stays on disk for active readers."""
        if not self.labelled(label):
            batch_number = batch_number or self.last_batch() + 1
            self._add_version(self.conform(df, batch_number), batch_number, label)

    def rewrite(self, df: DataFrame) -> None:
        """Rewrite the table to contain only `df`, which must have been read from it, preserving batch numbers."""
        if self.batches():
            df = project_to_schema(self._derive(df), self._schema)
            df = df.orderBy(*map(F.expr, self._order)) if self._order else df
            self._add_version(df, self.last_batch(), REWRITTEN)

    def labelled(self, label: str) -> Batch | None:
        """Return the batch committed with `label` since the table was last replaced, if any."""
        if label == REWRITTEN or not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"{label!r} cannot label a write; use letters, digits, underscores and hyphens"
            )
        for version_path in reversed(self._versions() if label else []):
            batches_by_label = {
                batch.label: batch for batch in self._batches_in(version_path)
            }
            if label in batches_by_label or REWRITTEN not in batches_by_label:
                return batches_by_label.get(label)
        return None

    def conform(self, df: DataFrame, batch_number: int, *extra_cols: str) -> DataFrame:
        """Tag `df` with `batch_number` and project it to the table schema, followed by `extra_cols`."""
        df = project_to_schema(
            self._derive(df).withColumn("batch", F.lit(batch_number)),
            self._schema,
            *extra_cols,
        )
        return (
            df.sortWithinPartitions(*extra_cols, *map(F.expr, self._order))
            if self._order
            else df
        )

    def _versions(self) -> list[str]:
        return [f"{self._folder}/{name}" for name in self._files.names(self._folder)]

    def _version(self, version_number: int) -> str:
        return f"{self._folder}/v{version_number:010d}"

    def _batches_in(self, version_path: str) -> list[Batch]:
        parts = (name.partition("-") for name in self._files.names(version_path))
        return [
            Batch(int(number), label, f"{version_path}/{number}{sep}{label}")
            for number, sep, label in parts
        ]

    def _add_version(self, df: DataFrame, batch_number: int, label: str) -> None:
        version_path = self._version(int(self._versions()[-1].rpartition("/v")[2]) + 1)
        with self._files.work_folder(self._folder) as staging_dir:
            df.write.options(**WRITE_OPTIONS).parquet(
                f"{staging_dir}/version/{_batch_name(batch_number, label)}"
            )
            self._files.rename(f"{staging_dir}/version", version_path)
        self._point_at(version_path)

    def _point_at(self, version_path: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_string(version_path)}"
        )
