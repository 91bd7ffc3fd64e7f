"""Read text files in parallel with per-file line numbers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.storage.scratch import materialize_counted


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read each `line` of the files at `path` that match `pattern`, with its file `name` and `split` offset.

    `scan_id` is consecutive within a split and stable across evaluations of the result.
    """
    text_df = spark.read.option("pathGlobFilter", pattern).text(path, lineSep="\n")
    lines_jdf = text_df.selectExpr(
        "_metadata.file_name AS name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS scan_id",
        "value AS line",
    )._jdf
    # Spark would recompute the splits for each query from the available cores. Planning the scan once pins them.
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines_jdf.rdd(), lines_jdf.schema()), spark
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    pattern: str,
    get_file_id: Callable[[Column], Column],
) -> DataFrame:
    """Read each `line` with its 1-based `line_no` and a `file` column derived from the file name by `get_file_id`.

    Scan ids are converted to line numbers using the cumulative line counts of a file's splits, so no task
    needs more than one split of a file.
    """
    lines_df = read_lines(spark, path, pattern)
    splits_df = lines_df.groupBy("name", "split").agg(
        F.max("scan_id").alias("last_id"), F.count("scan_id").alias("lines")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("name").orderBy("split"))
    offsets_df, split_count = materialize_counted(
        splits_df.withColumns(
            {
                "file": get_file_id(F.col("name")),
                "shift": last_line_no - F.col("last_id"),
            }
        )
    )
    joined_df = lines_df.join(
        broadcast_if_small(offsets_df, split_count), ["name", "split"]
    )
    return joined_df.selectExpr("file", "scan_id + shift AS line_no", "line")
