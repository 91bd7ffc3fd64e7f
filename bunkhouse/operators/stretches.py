"""Resolve key conflicts locally within each chunk of the input, processing chunks in parallel."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Maximum number of records a task resolves at once (tens of megabytes).
CHUNK_ROWS = 1_000_000

# A conflict chain takes one round per kept record, so limit the number of records each round scans.
_ROUND_ROWS = 512


def resolve_conflicts_in_chunks(
    df: DataFrame, sort_cols: Sequence[str], chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return each record's `sort_cols` and `first_claims` with a `kept` flag, which is null if unresolved.

    The last of `sort_cols` defines record order, and any others must be equal for conflicting records.
    Spark range-partitions evenly on `sort_cols`, so hot keys do not cause skew. If a key first occurs in a
    record's own chunk, all earlier conflicts on that key are there too. Otherwise the record stays pending.
    """

    def resolve_chunk(chunk: pa.Table) -> pa.Table:
        first_orders = pc.list_flatten(chunk["first_claims"])
        key_count = len(first_orders) // len(chunk)
        flat_indices = np.arange(len(first_orders))
        first_rows = (
            pc.index_in(first_orders, chunk[sort_cols[-1]])
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        key_ids = np.where(
            first_rows < 0,
            flat_indices,
            first_rows * key_count + flat_indices % key_count,
        ).reshape(-1, key_count)
        # A key is reserved once a kept record holds it, and pending once an unresolved record holds it.
        reserved = np.zeros(len(first_orders), bool)
        pending = (first_rows < 0) & first_orders.is_valid().to_numpy()
        is_kept = np.zeros(len(chunk), bool)
        earliest_row = np.empty(len(first_orders), np.int64)
        for start in range(0, len(chunk), _ROUND_ROWS):
            rows = np.arange(start, min(start + _ROUND_ROWS, len(chunk)))
            while len(rows := rows[~reserved[key_ids[rows]].any(axis=1)]):
                row_keys = key_ids[rows]
                earliest_row[row_keys] = len(chunk)
                np.minimum.at(
                    earliest_row, row_keys.ravel(), np.repeat(rows, key_count)
                )
                is_first = (earliest_row[row_keys] == rows[:, None]).all(axis=1)
                is_blocked = pending[row_keys].any(axis=1)
                is_kept[rows[is_first & ~is_blocked]] = reserved[
                    row_keys[is_first & ~is_blocked]
                ] = pending[row_keys[is_first & is_blocked]] = True
                rows = rows[~is_first]
        return chunk.append_column(
            "kept", pa.array(is_kept, mask=~reserved[key_ids].any(axis=1))
        )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            table = pa.Table.from_batches([*buffer, batch])
            while len(table) > chunk_rows:
                yield from resolve_chunk(table[:chunk_rows]).to_batches()
                table = table[chunk_rows:]
            buffer = table.to_batches()
        if buffer:
            yield from resolve_chunk(pa.Table.from_batches(buffer)).to_batches()

    sorted_df = df.select(*sort_cols, "first_claims").orderBy(*sort_cols)
    return sorted_df.mapInArrow(
        resolve_partition, f"{sorted_df.schema.toDDL()}, kept boolean"
    )
