"""Select candidates for multiple top-N rankings in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# (column, direction) pairs, where direction is `ascending` or `descending`. Nulls always sort last.
SortOrder = Sequence[tuple[str, str]]


def select_top_n_candidates(
    df: DataFrame, sort_orders: Sequence[SortOrder], length: int
) -> DataFrame:
    """Return each partition's top `length` rows for each of `sort_orders`, a superset of the global top rows.

    A window function would need a copy of every row per ranking, and would sort them all.
    """

    def select_top_rows(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        top_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*top_batches, batch]).combine_chunks()
            indices = pa.concat_arrays(
                [
                    pc.sort_indices(table, sort_order)[:length]
                    for sort_order in sort_orders
                ]
            )
            top_batches = table.take(pc.unique(indices)).to_batches()
        yield from top_batches

    return df.mapInArrow(select_top_rows, df.schema)
