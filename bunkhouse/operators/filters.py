"""Cheap key prefilters for large tables, with no false negatives and few false positives."""

from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each Bloom filter block has eight 64-bit words. At this many keys per block, the false positive rate is about 3%.
KEYS_PER_BLOCK = 64
_WORDS = range(8)

# Keep this small, because every scanned row is compared against each range.
_RANGES = 32


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, num_blocks: int) -> DataFrame:
    """Filter `df` with a split-block Bloom filter built from `keys_df` and broadcast as at most `num_blocks` rows."""
    key_sql = ", ".join(f"`{name}`" for name in keys_df.columns)
    block_id = F.expr(f"pmod(xxhash64({key_sql}), {num_blocks:d})")
    bit_masks = [
        f"shiftleft(1L, int(shiftright(xxhash64(0, {key_sql}), {6 * word}) & 63))"
        for word in _WORDS
    ]
    word_aggs = (
        F.expr(f"bit_or({bit_masks[word]}) AS _word_{word}") for word in _WORDS
    )
    all_bits_set = F.expr(
        " AND ".join(f"(_word_{word} & {bit_masks[word]}) != 0" for word in _WORDS)
    )
    bloom_filter = keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs)
    return df.join(
        F.broadcast(bloom_filter),
        (block_id == F.col("_block")) & all_bits_set,
        "left_semi",
    )


def build_range_predicate(col_name: str, keys: pa.ChunkedArray) -> Column:
    """Build a predicate on `col_name` from a few ranges that cover `keys` and exclude the widest gaps.

    Predicate pushdown lets a Parquet scan skip row groups and pages that fall entirely within a gap.
    """
    keys = pc.unique(keys.drop_null()).sort()
    if pa.types.is_integer(keys.type):
        numeric_keys = keys.to_numpy().astype(float)
    else:
        numeric_keys = np.array(keys.cast(pa.binary()).to_pylist(), "S8").view(">u8")
    range_ends = sorted(np.argsort(np.diff(numeric_keys))[1 - _RANGES :].tolist())
    ranges = (
        zip([0, *(end + 1 for end in range_ends)], [*range_ends, len(keys) - 1])
        if len(keys)
        else []
    )
    conditions = (
        F.col(col_name).between(keys[start].as_py(), keys[end].as_py())
        for start, end in ranges
    )
    return reduce(or_, conditions, F.lit(False))
