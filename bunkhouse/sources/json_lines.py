"""Readers for JSON Lines, the most efficient format for large inputs because it is splittable at any line break."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bunkhouse.functions.strict_json import parse_objects
from bunkhouse.sources.json_arrays import MALFORMED
from bunkhouse.sources.lines import read_numbered_lines
from bunkhouse.sources.numbered_files import (
    JSON_LINES_SUFFIX,
    NumberedFiles,
    find_files,
)


def parse_lines(files: NumberedFiles, fields: Sequence[str]) -> DataFrame:
    """Parse each non-blank line into a row of `file_id`, `pos` (the line number) and `fields` as strings.

    `fault` is set if the line is not exactly one standards-compliant JSON object.
    """
    lines = read_numbered_lines(
        files.spark, files.path, f"*{JSON_LINES_SUFFIX}", files.file_id
    )
    objects = parse_objects("concat('[', line, ']')", fields)
    # The explode ensures each line is parsed once. Predicate pushdown would otherwise copy the parse into every filter.
    parsed = lines.where(F.col("line").rlike(r"\S")).withColumn(
        "objects", F.explode_outer(F.array(objects))
    )
    record_expr = "if(size(objects) = 1, objects[0], NULL) AS record"
    records = parsed.selectExpr("file AS file_id", "line_no AS pos", record_expr)
    return records.select(
        "file_id",
        F.when(F.isnull("record"), MALFORMED).alias("fault"),
        "pos",
        "record.*",
    )


def read_json_lines(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """Read the `.jsonl` files at `path` into rows of `file_id`, `line_no` and the typed `columns`.

    A malformed line or a value that cannot be cast fails the job with an error identifying the file and line.
    """
    files = find_files(spark, path)
    schema = StructType.fromDDL(columns)
    if files.arrays:
        raise ValueError(f"Not every file at {path} is named *{JSON_LINES_SUFFIX}")
    records = parse_lines(files, schema.names)
    typed_cols = {
        field.name: F.col(field.name).try_cast(field.dataType) for field in schema
    }
    is_valid = F.isnull("fault")
    for name, typed_col in typed_cols.items():
        is_valid &= F.isnull(name) | F.isnotnull(typed_col)
    error_message = F.format_string(
        "Malformed line %d in file %d of %s", "pos", "file_id", F.lit(path)
    )
    validated = records.where(F.assert_true(is_valid, error_message).isNull())
    return validated.withColumns(typed_cols).select(
        "file_id", F.col("pos").alias("line_no"), *schema.names
    )
