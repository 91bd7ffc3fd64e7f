"""Aggregate all rows of a DataFrame into a fixed-size array of sums, such as feature counts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK_SIZE = 4096
_CHUNK_SCHEMA = "chunk bigint, totals binary"


def sum_batches(
    df: DataFrame, size: int, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Return an array of `size` totals, computed by calling `accumulate(totals, batch)` on every batch of `df`.

    Each task emits its partial sums as serialized chunks, which are then merged in parallel. The driver
    therefore collects only `size` values, regardless of the number of tasks.
    """
    shape = -(-size // _CHUNK_SIZE), _CHUNK_SIZE

    def serialize_chunks(totals: np.ndarray) -> pa.RecordBatch:
        chunk_ids = np.flatnonzero(totals.any(axis=1))
        return pa.record_batch(
            {
                "chunk": chunk_ids,
                "totals": pa.array(map(bytes, totals[chunk_ids]), pa.binary()),
            }
        )

    def sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            accumulate(totals.reshape(-1)[:size], batch)
        yield serialize_chunks(totals)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for batch in batches:
            for chunk_id, serialized in zip(
                batch["chunk"].to_pylist(), batch["totals"]
            ):
                totals[chunk_id] += np.frombuffer(serialized.as_buffer())
        return totals

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_chunks(merge_chunks(batches))

    totals_df = (
        df.mapInArrow(sum_rows, _CHUNK_SCHEMA)
        .repartition("chunk")
        .mapInArrow(sum_chunks, _CHUNK_SCHEMA)
    )
    return merge_chunks(totals_df.toArrow().to_batches()).reshape(-1)[:size]
