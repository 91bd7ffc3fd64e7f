"""Join helpers for skewed keys and for joins with one small side."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.filters import (
    KEYS_PER_BLOCK,
    apply_bloom_filter,
    build_range_predicate,
)

# Maximum number of rows to broadcast. Rows hold a few ids or short names, so this is tens of megabytes.
BROADCAST_ROWS = 500_000
# Maximum number of keys for which a Bloom filter of BROADCAST_ROWS rows is still selective.
BLOOM_FILTER_MAX_ROWS = BROADCAST_ROWS * KEYS_PER_BLOCK
# Maximum number of keys to collect to the driver to build a range predicate.
PUSHDOWN_MAX_ROWS = 100_000

_KEY_BYTES = 8


def aggregate_for_join(
    rows: DataFrame, key: Sequence[str], *totals: Column
) -> DataFrame:
    """Aggregate by `key` for a join back to rows that may be skewed on that key.

    After a plain `groupBy`, Spark would run the join in the same stage as the aggregation, where it can
    neither split a skewed partition nor see how small the result is. Grouping by a struct of the
    key forces a separate shuffle of the result, which enables both optimizations.
    """
    grouped = rows.groupBy(F.struct(*key).alias("_key")).agg(*totals)
    return grouped.select("_key.*", *grouped.columns[1:])


def distinct_keys_for_join(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct values of `key`, prepared for a join as in `aggregate_for_join`."""
    return aggregate_for_join(rows, key, F.count("*")).select(*key)


def left_join_skewed(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute `parents LEFT JOIN children`, where `children` may be skewed on the join key.

    Spark cannot split a skewed partition on the right side of a left join, but it can in an inner
    join, so matched and unmatched parents are computed separately and unioned.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def broadcast_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint to `rows` if the upper bound `max_rows` is known and at most `BROADCAST_ROWS`."""
    return F.broadcast(rows) if _is_broadcastable(max_rows) else rows


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_keys: int | None
) -> DataFrame:
    """Reduce a large table's shuffle size by first dropping rows with no match in `keys_df`.

    The strategy depends on `max_keys`, an upper bound on the rows in `keys_df`. Up to `BROADCAST_ROWS`, the
    keys are broadcast. Up to `PUSHDOWN_MAX_ROWS`, a range predicate on their last column is also pushed down,
    so the scan skips the rest of a sorted table. Larger key sets, up to `BLOOM_FILTER_MAX_ROWS`, use a
    broadcast Bloom filter. Above that, or if the bound is unknown, the table is returned unfiltered.
    """
    if max_keys is None or max_keys > BLOOM_FILTER_MAX_ROWS:
        return df
    if max_keys > BROADCAST_ROWS:
        return apply_bloom_filter(
            df,
            keys_df,
            math.ceil(min(4 * max_keys, BLOOM_FILTER_MAX_ROWS) / KEYS_PER_BLOCK),
        )
    key_col, key_type = keys_df.dtypes[-1]
    if (
        max_keys <= PUSHDOWN_MAX_ROWS
        and key_type in ("int", "bigint", "string")
        and _exceeds_one_partition(df)
    ):
        df = df.where(
            build_range_predicate(key_col, keys_df.select(key_col).toArrow()[key_col])
        )
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def semi_join_by_keys(
    df: DataFrame, keys_df: DataFrame, max_keys: int | None
) -> DataFrame:
    """Return exactly the rows of a large table that match `keys_df`, applying `prefilter_by_keys` first."""
    prefiltered = prefilter_by_keys(df, keys_df, max_keys)
    return (
        prefiltered
        if _is_broadcastable(max_keys)
        else prefiltered.join(keys_df, keys_df.columns, "left_semi")
    )


def prepare_lookup(
    df: DataFrame, keys_df: DataFrame, max_keys: int | None
) -> DataFrame:
    """Prepare a large table for a lookup join on the columns of `keys_df`, which must be a unique key of the table.

    A small key set matches equally few rows, so one scan finds them and neither side of the join is shuffled.
    Prefiltering is not worthwhile if the table is no larger than the keys themselves.
    """
    is_small = (
        max_keys is not None and _estimate_size_bytes(df) <= _KEY_BYTES * max_keys
    )
    return broadcast_if_small(
        df if is_small else prefilter_by_keys(df, keys_df, max_keys), max_keys
    )


def _is_broadcastable(rows: int | None) -> bool:
    return rows is not None and rows <= BROADCAST_ROWS


def _exceeds_one_partition(rows: DataFrame) -> bool:
    """Return whether the estimated size exceeds one scan partition. Below that, a full scan is faster than pruning."""
    return (
        _estimate_size_bytes(rows)
        > rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
