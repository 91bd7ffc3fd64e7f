"""Split JSON array files that are too large for one task into smaller arrays.

A scan can split a file at every closing brace, but a brace may also be inside a string or close a
nested object. Each task therefore computes a structural outline of its blocks for both starting states.
Merging a file's outlines validates its structure and locates the record boundaries in each block.
Records contained in a single block are parsed in place. Only records that span blocks are reassembled,
and nothing is reassembled for a structurally invalid file.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bunkhouse.functions.strict_json import parse_objects
from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.sources.numbered_files import InputFile, NumberedFiles
from bunkhouse.sources.outlines import (
    ARRAY,
    BlockScan,
    reduce_outline,
    scan_both_states,
)
from bunkhouse.storage.scratch import materialize, materialize_counted

BLOCK_BYTES = 1 << 20

# The reader buffers all text between two closing braces. It skips runs longer than this limit (e.g. gigabytes
# of trailing zeros), and the file is then treated as malformed because the bytes read do not match its size.
BRACELESS_BYTES = 128 << 20

_BLOCK_KEY = ["file_id", "split", "block"]
_BLOCK_SCAN_SCHEMA = "struct<outline: binary, ends_in_string: boolean, lowest: bigint, ends: bigint, first: int, last: int>"


def parse_in_segments(
    files: NumberedFiles,
    large_files: Sequence[InputFile],
    fields: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Parse `large_files` into one row per segment: `file_id`, `objects` and the record offset `before`.

    A file is malformed if and only if `objects` is null for one of its segments.
    """
    parsed_df = read_segments(files, large_files, block_bytes).withColumn(
        "parsed", parse_objects("text", fields)
    )
    objects_expr = "slice(parsed, if(before = 0, 1, 2), array_size(parsed)) AS objects"
    return parsed_df.selectExpr("file_id", objects_expr, "before")


def read_segments(
    files: NumberedFiles,
    large_files: Sequence[InputFile],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per segment: `file_id`, its `text` wrapped as a JSON array and the record offset `before`.

    Every array except a file's first starts with an empty placeholder object. A structurally invalid file
    yields a single segment with null text.
    """
    blocks_df, block_count = materialize_counted(
        _read_blocks(files, large_files, block_bytes)
    )
    offsets_df = materialize(_compute_block_offsets(blocks_df.drop("data")))
    joined_df = blocks_df.select(*_BLOCK_KEY, "data").join(
        broadcast_if_small(offsets_df, block_count), _BLOCK_KEY
    )

    interior_expr = (
        "concat('[{}', string(substring(data, first + 1, last - first)), ']') AS text"
    )
    interior_df = joined_df.where("ends > 1").selectExpr(
        "file_id", "before + 1 AS before", interior_expr
    )

    fragments_expr = "stack(2, before, substring(data, 1, first), before + ends, substring(data, last + 1, size - last))"
    fragments_df = joined_df.selectExpr(
        *_BLOCK_KEY, "records", f"{fragments_expr} AS (seam, data)"
    )
    merged_text = F.expr(
        "array_join(sort_array(collect_list(struct(split, block, string(data) AS text))).text, '') AS text"
    )
    array_expr = (
        "concat(if(seam = 0, '', '[{}'), text, if(seam = records, '', ']')) AS text"
    )
    boundary_df = (
        fragments_df.groupBy("file_id", "records", "seam")
        .agg(merged_text)
        .selectExpr("file_id", "seam AS before", array_expr)
    )

    malformed_df = files.ids_of(large_files).join(
        offsets_df.select("file_id").distinct(), "file_id", "left_anti"
    )
    return interior_df.unionByName(boundary_df).unionByName(
        malformed_df, allowMissingColumns=True
    )


def _read_blocks(
    files: NumberedFiles, large_files: Sequence[InputFile], block_bytes: int
) -> DataFrame:
    """Return each block's `data` and both scans (`readings`). Blocks end with a brace, synthetic at end of file."""
    schema = StructType.fromDDL(
        "file_id bigint, split bigint, file_size bigint, block bigint, data binary, size int, "
        f"readings array<{_BLOCK_SCAN_SCHEMA}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_block_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, bytes]]:
        """Concatenate each batch's fragments by block, numbering blocks by the task's running byte count."""
        bytes_read = 0
        for batch in batches:
            sizes = pc.binary_length(batch["piece"]).to_numpy().astype(np.int64) + 1
            block_ids = (bytes_read + np.cumsum(sizes) - sizes) // block_bytes
            keys = np.column_stack(
                [
                    *(
                        batch[name].to_numpy()
                        for name in ("file_id", "split", "file_size")
                    ),
                    block_ids,
                ]
            )
            bytes_read += int(sizes.sum())
            for start, end in pairwise(
                [
                    0,
                    *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1),
                    len(batch),
                ]
            ):
                fragments = batch["piece"][start:end].to_numpy(zero_copy_only=False)
                yield tuple(keys[start].tolist()), b"}".join([*fragments, b""])

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunks in groupby(iter_block_chunks(batches), lambda item: item[0]):
            data = b"".join(chunk for _, chunk in chunks)
            yield pa.record_batch(
                [[value] for value in (*key, data, len(data), scan_both_states(data))],
                arrow_schema,
            )

    reader = files.spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", BRACELESS_BYTES
    )
    fragments_df = reader.text([file.path for file in large_files], lineSep="}").select(
        files.file_id(F.col("_metadata.file_name")).alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").cast("binary").alias("piece"),
    )
    return fragments_df.mapInArrow(scan_blocks, schema)


def _compute_block_offsets(blocks_df: DataFrame) -> DataFrame:
    """Return the record offset (`before`), count (`ends`) and file total (`records`) per block of each valid file."""
    schema = StructType.fromDDL(
        "file_id bigint, split bigint, block bigint, size int, before bigint, ends bigint, first int, last int, "
        "records bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def merge_block_scans(file_blocks: pa.Table) -> pa.Table:
        rows = file_blocks.sort_by(
            [("split", "ascending"), ("block", "ascending")]
        ).to_pylist()
        outline, in_string, record_count = b"", False, 0
        for row in rows:
            scan = BlockScan(**row["readings"][in_string])
            if outline.count(b"{") + scan.lowest:
                scan = scan._replace(ends=0, first=0, last=0)
            row.update(
                before=record_count, ends=scan.ends, first=scan.first, last=scan.last
            )
            outline = (
                None if scan.outline is None else reduce_outline(outline + scan.outline)
            )
            in_string, record_count = scan.ends_in_string, record_count + scan.ends
            if outline is None:
                break
        rows[-1]["size"] -= 1
        is_valid = (
            outline == ARRAY + b"}"
            and sum(row["size"] for row in rows) == rows[0]["file_size"]
        )
        return pa.Table.from_pylist(
            [row | {"records": record_count} for row in rows if is_valid], arrow_schema
        )

    return blocks_df.groupBy("file_id").applyInArrow(merge_block_scans, schema)
