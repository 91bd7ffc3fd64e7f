"""Parallel reader for WARC archives of any size, either uncompressed or gzipped per record.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it
only lists each candidate's offset and the offset of its successor. The real records are those on the
chain starting at offset 0. Pointer jumping finds them in three steps: within each split to find where
each candidate chain exits, across a file's splits to find where the real chain enters each one, and
within each split again to mark the records.

Executors open the files with Arrow, so the filesystem must be one it supports: local, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.llm.arrays import slice_by_size
from bunkhouse.llm.warc_framing import find_candidates, parse_record
from bunkhouse.storage.scratch import materialize, materialize_counted
from bunkhouse.storage.steps import shuffles_released

SPLIT_BYTES = 16 << 20

_GZIP_SUFFIX = ".gz"
_SPLITS_PER_TASK = 8
_READ_BYTES = 2 << 20

_CANDIDATES_SCHEMA = (
    "offsets array<bigint>, successors array<bigint>, exits array<bigint>"
)
_SPLIT_KEY = ["path", "split"]
_HEADER_MAP = pa.map_(pa.string(), pa.string())


@dataclass(frozen=True)
class WarcReadResult:
    """The parsed `records`, plus the `path` and `offset` of any `breaks` in an archive's record chain.

    Each record has its file `path`, byte `offset`, a `headers` map keyed by lowercase name, and its
    binary content `block`. For duplicate headers, the first value is kept. Reading stops at a break,
    because records after it cannot be distinguished from payload data.
    """

    records: DataFrame
    breaks: DataFrame


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> WarcReadResult:
    """Read the archive at `path`, or every file in that directory. Empty files yield no records."""
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    splits = files.selectExpr(
        "path",
        "length",
        f"explode(sequence(0L, (length - 1) div {split_bytes:d})) AS split",
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            offsets, successors = _candidates(
                split["path"], split["split"] * split_bytes, split_bytes
            )
            arrays = {
                "offsets": offsets,
                "successors": successors,
                "exits": _find_chain_exits(offsets, successors),
            }
            yield pa.record_batch(
                {name: [value] for name, value in (split | arrays).items()}
            )

    with shuffles_released(spark):
        splits, num_splits = materialize_counted(splits)
        num_tasks = max(
            min(num_splits, 4 * spark.sparkContext.defaultParallelism),
            num_splits // _SPLITS_PER_TASK,
            1,
        )
        scanned = splits.repartition(num_tasks).mapInArrow(
            scan_splits, f"{splits.schema.toDDL()}, {_CANDIDATES_SCHEMA}"
        )
        candidates = materialize(scanned)
        chains = materialize(_resolve_record_chains(candidates, split_bytes))

    split_entries = candidates.join(
        chains.where("exit IS NOT NULL").select(*_SPLIT_KEY, "entry"), _SPLIT_KEY
    )
    record_schema = (
        "path string, offset bigint, headers map<string, string>, block binary"
    )
    chain_ends = chains.groupBy("path", "length").agg(
        F.expr("coalesce(max(exit), 0) AS offset")
    )
    return WarcReadResult(
        records=split_entries.repartition(num_tasks).mapInArrow(
            _read_records, record_schema
        ),
        breaks=chain_ends.where("offset != length").drop("length"),
    )


def _resolve_record_chains(candidates: DataFrame, split_bytes: int) -> DataFrame:
    """Return the `entry` and `exit` offsets of each file's real record chain in every split it visits.

    A chain enters a split only at the start of the file or at another split's exit, so there are only a
    few candidate hops per split. A file that does not start with a record gets one hop with a null exit.
    """
    split_exits_sql = f"filter(exits, exit -> exit div {split_bytes:d} > split)"
    entries = candidates.selectExpr(
        "path", f"explode(array_union({split_exits_sql}, array(0L))) AS entry"
    ).distinct()
    hops = entries.withColumn("split", F.expr(f"entry div {split_bytes:d}")).join(
        candidates, _SPLIT_KEY
    )
    hops = hops.selectExpr(
        *_SPLIT_KEY,
        "length",
        "entry",
        "get(exits, int(array_position(offsets, entry)) - 1) AS exit",
    )
    return (
        hops.where("exit IS NOT NULL OR entry = 0")
        .groupBy("path")
        .applyInArrow(_filter_reachable_hops, hops.schema)
    )


def _reachable_mask(
    offsets: np.ndarray, successors: np.ndarray, start: int
) -> np.ndarray:
    """Return a mask of the ascending `offsets` reachable from `start`. Each iteration doubles the distance covered."""
    pointers = _successor_indices(offsets, successors)
    reachable = offsets == start
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return reachable


def _find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each of the ascending `offsets`, return the first offset on its chain that is not in `offsets`."""
    pointers = _successor_indices(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor. The last candidate in a chain points to itself."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _open(path: str) -> pa.NativeFile:
    filesystem, file_path = FileSystem.from_uri(
        quote(path.replace("s3a:", "s3:", 1), safe="/:@")
    )
    return filesystem.open_input_file(file_path)


def _candidates(path: str, start: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    with _open(path) as file:
        candidates = list(
            find_candidates(file, start, size, path.endswith(_GZIP_SUFFIX))
        )
    return tuple(np.array(candidates, np.int64).reshape(-1, 2).T.copy())


def _filter_reachable_hops(hops: pa.Table) -> pa.Table:
    hops = hops.sort_by("entry")
    return hops.filter(
        _reachable_mask(
            hops["entry"].to_numpy(), hops["exit"].fill_null(-1).to_numpy(), 0
        )
    )


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        offsets = np.array(split["offsets"])
        ends = np.array(split["successors"])
        reachable = _reachable_mask(offsets, ends, split["entry"])
        offsets, ends, is_gzip = (
            offsets[reachable],
            ends[reachable],
            split["path"].endswith(_GZIP_SUFFIX),
        )
        with _open(split["path"]) as file:
            for chunk in slice_by_size(ends - offsets, _READ_BYTES):
                base_offset = int(offsets[chunk.start])
                data = file.read_at(
                    int(ends[chunk.stop - 1]) - base_offset, base_offset
                )
                bounds = zip(
                    (offsets[chunk] - base_offset).tolist(),
                    (ends[chunk] - base_offset).tolist(),
                )
                headers, blocks = zip(
                    *(parse_record(data[start:end], is_gzip) for start, end in bounds)
                )
                locations = {
                    "path": [split["path"]] * len(blocks),
                    "offset": offsets[chunk],
                }
                yield pa.record_batch(
                    locations
                    | {"headers": pa.array(headers, _HEADER_MAP), "block": blocks}
                )
