"""Readers for files that each contain a single JSON array of records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.functions.strict_json import parse_objects
from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.sources.large_arrays import parse_in_segments
from bunkhouse.sources.numbered_files import NumberedFiles, find_files
from bunkhouse.storage.scratch import materialize_counted, generate_scratch_path

log = logging.getLogger(__name__)

MISSING = "missing_file"
MALFORMED = "malformed_file"

# Maximum bytes of JSON that a task parses as a single chunk.
TASK_BYTES = 4 << 20
_CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class ArrayFiles:
    """The `records` from well-formed files and the IDs of `malformed` files. The IDs are stored at `malformed_path`."""

    records: DataFrame
    malformed: DataFrame
    malformed_path: str


def read_json_arrays(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    task_bytes: int = TASK_BYTES,
    malformed_path: str | None = None,
) -> ArrayFiles:
    """Read the UTF-8 files at `path` into rows of `file_id`, 1-based `pos`, and `fields` as strings.

    A malformed file is rejected entirely, including any records before the error. The IDs of these files are
    written to a new Parquet table at `malformed_path`, by default in the shared scratch directory.
    """
    files = find_files(spark, path)
    if files.lines:
        raise ValueError(f"{path} has JSON Lines, not only JSON arrays")
    parsed, error_count = materialize_counted(
        parse_array_files(files, fields, task_bytes), F.isnotnull("fault")
    )

    malformed_path = malformed_path or generate_scratch_path(spark, "malformed-files")
    parsed.where("fault IS NOT NULL").select("file_id").distinct().write.parquet(
        malformed_path
    )
    malformed = spark.read.schema("file_id bigint").parquet(malformed_path)
    if error_count:
        log.warning(
            "%s has malformed files, which are all named in %s", path, malformed_path
        )
    records = parsed.where("pos IS NOT NULL").join(
        broadcast_if_small(malformed, error_count), "file_id", "left_anti"
    )
    return ArrayFiles(records.drop("fault"), malformed, malformed_path)


def parse_array_files(
    files: NumberedFiles, fields: Sequence[str], task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Parse JSON array files like `parse_arrays`, adding a `file_id` column.

    Files larger than `task_bytes` are split across tasks. They get the same validation result as small files,
    but a malformed one may return some records alongside its `fault` rows.
    """
    small_files = [file for file in files.arrays if file.size <= task_bytes]
    # Spark assigns only a few dozen small files to each partition, so coalesce to give each task enough to parse.
    num_partitions = sum(file.size for file in small_files) // (
        task_bytes * _CHUNKS_PER_TASK
    )
    scan = files.scan.coalesce(
        max(files.spark.sparkContext.defaultParallelism, num_partitions)
    )
    text_df = scan.where(
        f"length <= {task_bytes:d} AND NOT endswith(path, '.jsonl')"
    ).select(
        files.file_id(F.col("path")).alias("file_id"), F.expr("string(content) AS text")
    )
    records = parse_arrays(text_df, fields)

    if empty_files := [file for file in small_files if not file.size]:
        errors = files.ids_of(empty_files).withColumn("fault", F.lit(MALFORMED))
        records = records.unionByName(errors, allowMissingColumns=True)
    if large_files := [file for file in files.arrays if file.size > task_bytes]:
        segments = parse_in_segments(files, large_files, fields).withColumn(
            "absent", F.lit(False)
        )
        records = records.unionByName(_explode_records(segments, ["file_id"]))
    return records


def parse_arrays(text_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse and explode the `text` column into one row per record, with a 1-based `pos` and `fields` as strings.

    Each file without records produces a placeholder row with a null `pos`, whose `fault`
    is set if the file is missing (null text) or malformed.
    """
    passthrough_cols = [name for name in text_df.columns if name != "text"]
    parsed_cols = {
        "absent": F.isnull("text"),
        "objects": parse_objects("text", fields),
        "before": F.lit(0),
    }
    return _explode_records(text_df.withColumns(parsed_cols), passthrough_cols)


def _explode_records(parsed: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    fault_expr = f"CASE WHEN absent THEN '{MISSING}' WHEN objects IS NULL THEN '{MALFORMED}' END AS fault"
    return (
        parsed.selectExpr(*passthrough_cols, fault_expr, "before", "objects")
        .selectExpr(
            *passthrough_cols,
            "fault",
            "before",
            "posexplode_outer(objects) AS (index, record)",
        )
        .selectExpr(
            *passthrough_cols, "fault", "before + index + 1L AS pos", "record.*"
        )
    )
