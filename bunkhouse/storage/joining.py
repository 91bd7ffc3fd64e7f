"""Concatenate files, either natively in the file system or on executors."""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.storage.files import FileSystem

_COPY_BYTES = 1 << 20
_TASK_BYTES = 128 << 20


def concat_files(
    spark: SparkSession, pieces: Sequence[str | bytes], target: str
) -> None:
    """Concatenate `pieces` (temporary file paths or bytes) into a new file `target`. Source files may be consumed.

    Each file, and the last piece, must end with a newline. HDFS concatenates the files' blocks without
    moving data. On a mounted file system, tasks write the pieces at their offsets in parallel. Other file
    systems support only sequential writes, so a single task writes the output.
    """
    files = FileSystem(spark, target)
    if files.can_link(target):
        files.link(pieces, target)
    elif files.mounted(target):
        _write_in_place(spark, files, pieces, target)
    else:
        _write_as_stream(spark, files, pieces, target)


def _write_in_place(
    spark: SparkSession, files: FileSystem, pieces: Sequence[str | bytes], target: str
) -> None:
    """Write the pieces in parallel at fixed offsets, which makes task retries idempotent."""
    sizes = [
        len(piece) if isinstance(piece, bytes) else files.size(piece)
        for piece in pieces
    ]
    sources = [
        piece if isinstance(piece, bytes) else files.mounted(piece) for piece in pieces
    ]
    offsets = [0, *accumulate(sizes)]
    output_path = files.mounted(target)

    def copy_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(output_path, "r+b") as output_file:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                output_file.seek(offsets[index])
                if isinstance(sources[index], bytes):
                    output_file.write(sources[index])
                    continue
                with open(sources[index], "rb") as source_file:
                    output_file.writelines(
                        iter(lambda: source_file.read(_COPY_BYTES), b"")
                    )
        return iter(())

    Path(output_path).touch(exist_ok=False)
    indices_df = spark.range(
        0, len(pieces), numPartitions=min(1 + offsets[-1] // _TASK_BYTES, len(pieces))
    )
    indices_df.mapInArrow(copy_pieces, indices_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _write_as_stream(
    spark: SparkSession, files: FileSystem, pieces: Sequence[str | bytes], target: str
) -> None:
    """Write the pieces in one task. Spark ends every row with a newline, so literal bytes prefix the next line."""
    with files.work_folder(target.rpartition("/")[0]) as staging_dir:
        files.make_folder(f"{staging_dir}/parts")
        prefixes = [b""]
        for piece in pieces:
            if isinstance(piece, bytes):
                prefixes[-1] += piece
            else:
                files.rename(piece, f"{staging_dir}/parts/{len(prefixes) - 1}")
                prefixes.append(b"")
        if suffix := prefixes.pop():
            files.write(f"{staging_dir}/parts/{len(prefixes)}", suffix)

        lines_df = spark.read.text(f"{staging_dir}/parts", lineSep="\n").selectExpr(
            "bigint(_metadata.file_name) AS part",
            "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
            "value",
        )
        prefix_table = pa.table(
            {"part": range(len(prefixes) + 1), "front": [*prefixes, b""]}
        )
        is_part_start = (
            ~F.lag("part")
            .over(Window.orderBy("part", "place"))
            .eqNullSafe(F.col("part"))
        )
        text = F.concat_ws(
            "", F.when(is_part_start, F.col("front").cast("string")), "value"
        )
        output_df = lines_df.join(
            broadcast_if_small(spark.createDataFrame(prefix_table), len(prefix_table)),
            "part",
        ).select(text)
        output_df.write.option("maxRecordsPerFile", 0).text(
            f"{staging_dir}/whole", compression="none"
        )
        files.rename(
            f"{staging_dir}/whole/{files.names(f'{staging_dir}/whole')[0]}", target
        )
