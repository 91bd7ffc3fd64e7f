"""Input file discovery for a single file or a directory of numbered files, such as `17.json`."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.storage.files import FileSystem

JSON_LINES_SUFFIX = ".jsonl"

_NUMBERED_FILE_PATTERN = r"(-?[0-9]+)\.jsonl?$"
_FILE_STATUS_PATTERN = re.compile(
    r"\{path=([^\0]*); isDirectory=false; length=([0-9]+);"
)
_FILES_PER_CALL = 10_000


class InputFile(NamedTuple):
    number: int
    path: str
    size: int


@dataclass(frozen=True)
class NumberedFiles:
    """The files at `path` and a `scan` of their contents. A single-file input is numbered 0 regardless of its name."""

    spark: SparkSession
    path: str
    is_folder: bool
    scan: DataFrame
    arrays: list[InputFile]
    lines: list[InputFile]

    def file_id(self, file_path: Column) -> Column:
        """Return the file number for `file_path`."""
        return (
            F.regexp_extract(file_path, _NUMBERED_FILE_PATTERN, 1)
            if self.is_folder
            else F.lit(0)
        ).cast("bigint")

    def ids_of(self, files: Sequence[InputFile]) -> DataFrame:
        """Return a DataFrame with one `file_id` row per file in `files`."""
        return self.spark.createDataFrame(
            pa.table({"file_id": pa.array([file.number for file in files], pa.int64())})
        )


def find_files(spark: SparkSession, path: str) -> NumberedFiles:
    """List `path` once, separating JSON arrays from JSON Lines. Raise on a missing path, bad name or duplicate number."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    is_folder = fs.is_folder(path)
    dir_prefix = f"{fs.absolute(path)}/"
    scan_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)

    array_files, jsonl_files = [], []
    for file_path, size in _list_input_files(scan_df):
        name_match = re.match(
            _NUMBERED_FILE_PATTERN, file_path.removeprefix(dir_prefix)
        )
        if is_folder and not name_match:
            raise ValueError(
                f"{file_path} is not named <number>.json or <number>.jsonl"
            )
        file = InputFile(
            int(name_match[1]) if is_folder else 0,
            file_path if is_folder else path,
            size,
        )
        (jsonl_files if file_path.endswith(JSON_LINES_SUFFIX) else array_files).append(
            file
        )
    for number, count in Counter(
        file.number for file in array_files + jsonl_files
    ).most_common(1):
        if count > 1:
            raise ValueError(f"{path} has {count} files with the number {number}")
    return NumberedFiles(spark, path, is_folder, scan_df, array_files, jsonl_files)


def _list_input_files(scan_df: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each file in the file index of `scan_df`, including empty files that Spark skips."""
    batches = (
        scan_df._jdf.queryExecution()
        .analyzed()
        .relation()
        .location()
        .allFiles()
        .grouped(_FILES_PER_CALL)
    )
    while batches.hasNext():
        yield from (
            (path, int(size))
            for path, size in _FILE_STATUS_PATTERN.findall(
                batches.next().mkString("\0")
            )
        )
