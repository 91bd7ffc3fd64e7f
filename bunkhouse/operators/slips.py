"""Find single-character deletions for fuzzy name matching, without shuffling one row per character.

Blocking keys ensure that two people with the same birthday and names one edit apart share a block.
Each task hashes the deletion variants of a few blocks at a time and keeps those found on both sides.
Oversized blocks are split with a finer blocking key. If a block is still oversized, all its variants are kept.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.storage.scratch import materialize, materialize_observed

# Maximum number of people in a searched block. Each name character takes tens of bytes of task memory.
BLOCK_PEOPLE = 30_000

# Larger inputs are shuffled in several passes. Each pass rescans the input, so the number of passes is capped.
_TURN_PEOPLE = 2_000_000
_MAX_PASSES = 4

# A single edit leaves one half of a name intact. Halves are also sized to match a name one character shorter.
_NAME_HALF_HASHES = [
    f"xxhash64(birthday, {side}(name_key, (length(name_key) - {length_offset}) div 2))"
    for side in ("left", "right")
    for length_offset in (1, 2)
]
_BLOCKING_KEYS = [
    "xxhash64(birthday)",
    f"explode(array_distinct(array({', '.join(_NAME_HALF_HASHES)})))",
]


def with_deletion_positions(people: DataFrame) -> DataFrame:
    """Return a row per person and deletion position (`gap`) that may produce a match on the other side.

    `people` must have non-null `name_key`, `birthday` and boolean `is_stored` columns, the last marking the side.
    A position equal to the name's length deletes nothing. Any pair with the same birthday and names at most one
    edit apart gets positions that make the names equal. The result may contain duplicates and false positives.
    """
    results = []
    for blocking_key in _BLOCKING_KEYS:
        blocked = people.selectExpr("*", f"{blocking_key} AS block")
        is_oversized = F.col("count") > BLOCK_PEOPLE
        block_sizes, metrics = materialize_observed(
            blocked.groupBy("block").count(),
            "sum(count) AS people",
            F.count_if(is_oversized).alias("crowded"),
        )
        oversized_blocks = broadcast_if_small(
            block_sizes.where(is_oversized).select("block"), metrics["crowded"]
        )
        results += _search_in_passes(
            blocked.join(oversized_blocks, "block", "left_anti"), metrics["people"] or 0
        )
        if not metrics["crowded"]:
            break
        people = materialize(
            blocked.join(oversized_blocks, "block", "left_semi")
            .drop("block")
            .distinct()
        )
    else:
        results.append(
            people.selectExpr("*", "explode(sequence(0, length(name_key))) AS gap")
        )
    return reduce(DataFrame.unionByName, results)


def _search_in_passes(blocked: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield deletion positions for at most `size` people. Small blocks share a bucket to avoid a UDF call per block."""
    num_passes = min(size // _TURN_PEOPLE + 1, _MAX_PASSES)
    num_buckets = num_passes * math.ceil((2 * size + 1) / (BLOCK_PEOPLE * num_passes))
    bucketed = blocked.withColumn("bucket", F.pmod("block", F.lit(num_buckets))).drop(
        "block"
    )
    for pass_index in range(num_passes):
        yield materialize(
            _find_deletion_positions(
                bucketed.where(F.col("bucket") % num_passes == pass_index)
            )
        )


def _find_deletion_positions(people: DataFrame) -> DataFrame:
    """Return deletion positions whose variants occur on both sides of a `bucket`. Equal names need no deletion."""

    def find_shared_variants(bucket):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        # Each name ends with a sentinel, and deleting at that position leaves the name unchanged.
        text = "\0".join([*bucket["name_key"].to_numpy(), ""])
        char_codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) + 1
        lengths = pc.utf8_length(bucket["name_key"]).to_numpy() + 1
        ends = np.cumsum(lengths)
        row_ids = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(char_codes)) - (ends - lengths)[row_ids]
        char_codes[ends - 1] = 0

        # In a polynomial hash, deleting a character divides the following terms by the base.
        base = 0x9E3779B97F4A7C15
        terms = (
            char_codes
            * np.cumprod(np.full(lengths.max() + 1, base, np.uint64))[1:][positions]
        )
        sums = np.cumsum(terms)
        prefixes = sums - terms
        suffixes = (sums[ends - 1][row_ids] - sums) * np.uint64(pow(base, -1, 1 << 64))
        birthday_hashes = bucket["birthday"].cast(pa.timestamp("us")).to_numpy().view(
            np.uint64
        ) * np.uint64(base)
        variant_hashes = (
            (birthday_hashes - prefixes[ends - lengths])[row_ids] + prefixes + suffixes
        )

        # Most variants are unique, so prefilter on the leading hash bits to avoid sorting them.
        is_stored = bucket["is_stored"].to_numpy()[row_ids]
        slots = (variant_hashes >> np.uint64(42)).view(np.int64)
        seen = np.zeros((2, 1 << 22), bool)
        seen[0, slots[~is_stored]] = seen[1, slots[is_stored]] = True
        indices = np.flatnonzero((seen[0] & seen[1])[slots])
        _, first_indices, group_ids = np.unique(
            variant_hashes[indices], return_index=True, return_inverse=True
        )

        def any_in_group(mask):
            return (
                np.bincount(group_ids[mask], minlength=len(first_indices))[group_ids]
                > 0
            )

        name_hashes = variant_hashes[ends - 1][row_ids[indices]]
        is_needed = (variant_hashes[indices] == name_hashes) | any_in_group(
            name_hashes != name_hashes[first_indices][group_ids]
        )
        indices = indices[
            is_needed
            & any_in_group(is_stored[indices])
            & any_in_group(~is_stored[indices])
        ]
        return bucket.take(row_ids[indices]).append_column(
            "gap", pa.array(positions[indices], pa.int32())
        )

    return (
        people.groupBy("bucket")
        .applyInArrow(find_shared_variants, f"{people.schema.toDDL()}, gap int")
        .drop("bucket")
    )
