"""Detect short benchmark items in long documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if
the document contains the whole item. Items are therefore partitioned by size (Zhu, Nargesian, Pu and
Miller, "LSH Ensemble", VLDB 2016), and each partition is compared with document windows as long as its
upper size bound. If an item has `n` shingles and `c` of them occur anywhere in the document, each of its
MinHash values matches some window of `w` shingles with probability at least `c / (n + w)`. This bound sets
how many values must match for an item to be a candidate. Candidates are verified against the full document.

Text is lowercased and split into words at whitespace and ASCII punctuation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.arrays import (
    KeyIndex,
    Lists,
    map_slices,
    cache_per_task,
    concat_ranges,
    build_struct_lists,
)
from bunkhouse.llm.words import (
    WHITE_SPACE_AND_PUNCTUATION,
    hash_words,
    mix64,
    build_shingles,
)
from bunkhouse.operators.running import with_running_totals
from bunkhouse.storage.scratch import materialize

# With this many permutations, the false negative rate is an upper bound for items with containment of 0.65 or more.
NUM_PERMUTATIONS = 96
FALSE_NEGATIVE_RATE = 1e-9

# Bytes of shingles and MinHash signatures per broadcast. Larger item sets take extra passes over the documents.
INDEX_BYTES = 64 << 20

_MIN_WINDOW_SIZE = 16
_SLICE_BYTES = 1 << 19
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, n_shared: bigint, containment: double>>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where the document contains at least `threshold` of the item's shingles.

    `n_shared` and `containment` are exact, computed over full texts of any length. Only the ids and `text`
    are read. Every row of `docs` is searched, even if its id is null or duplicated, and items are
    deduplicated by id and text. Null texts, texts without words and empty tables produce no matches.
    An item with fewer than `width` words only matches a document consisting of exactly those words.
    """
    doc_texts = docs.select("doc_id", "text")
    with_matches = _find_matches(doc_texts, items, width, threshold, index_bytes)
    return with_matches.selectExpr("row.doc_id", "inline(matches)")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds an item, preserving all columns."""
    return (
        _find_matches(docs, items, width, threshold, INDEX_BYTES)
        .where("size(matches) = 0")
        .select("row.*")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float, index_bytes: int
) -> DataFrame:
    """Return each row of `docs` as a `row` struct, with its matching items in `matches`."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    min_ratio = Fraction(threshold).limit_denominator(1_000_000)
    result = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_SCHEMA).alias("matches")
    )
    for block_index, block in enumerate(
        _iter_minhash_blocks(items, width, index_bytes)
    ):
        # Materialize between passes so that a task holds only one block in memory at a time.
        result = materialize(result) if block_index else result
        matches = _match_items(
            F.lower("row.text"),
            docs.sparkSession.sparkContext.broadcast(block),
            width,
            min_ratio,
        )
        result = result.withColumn("matches", F.concat("matches", matches))
    return result


def _iter_minhash_blocks(
    items: DataFrame, width: int, index_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables of `item_id`, `shingles` and `minima`, each exceeding `index_bytes` by at most one item."""

    def sketch_items(texts: pa.Array) -> pa.Array:
        sets = _shingle_texts(texts, width).distinct()
        minhashes = (
            _compute_minhashes(sets.values, sets.offsets[:-1][sets.lengths > 0])
            .T.ravel()
            .view(np.int32)
        )
        signatures = Lists.of_lengths(
            minhashes, np.where(sets.lengths > 0, NUM_PERMUTATIONS, 0)
        )
        return pa.StructArray.from_arrays(
            [sets.to_arrow(), signatures.to_arrow()], ["shingles", "minima"]
        )

    sketch = map_slices(
        F.lower("text"),
        sketch_items,
        "struct<shingles: array<bigint>, minima: array<int>>",
    )
    distinct_items = items.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    sketches = distinct_items.select(
        "item_id",
        F.monotonically_increasing_id().alias("place"),
        sketch.alias("sketch"),
    )
    sketches = materialize(
        sketches.select("item_id", "place", "sketch.*").where("size(shingles) > 0")
    )
    item_bytes = 8 * (F.size("shingles") + F.size("minima"))
    total_bytes = sketches.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= index_bytes:
        yield sketches.toArrow()
        return
    with_offsets = materialize(
        with_running_totals(sketches, ["place"], {"end": item_bytes})
    )
    for start in range(0, total_bytes, index_bytes):
        yield with_offsets.where(
            F.col("end").between(start + 1, start + index_bytes)
        ).toArrow()


def _match_items(
    text: Column, items: Broadcast[pa.Table], width: int, threshold: Fraction
) -> Column:
    get_ensemble = cache_per_task(lambda: _LshEnsemble(items.value, threshold))

    def search_items(texts: pa.Array) -> pa.Array:
        return get_ensemble().search(_shingle_texts(texts, width))

    return map_slices(text, search_items, _MATCHES_SCHEMA, _SLICE_BYTES)


@dataclass(frozen=True)
class _Partition:
    """MinHash index for one item size class. `cells` holds `item * NUM_PERMUTATIONS + permutation` for each value."""

    minima: KeyIndex
    cells: np.ndarray


class _LshEnsemble:
    def __init__(self, items: pa.Table, threshold: Fraction):
        sets = Lists.from_arrow(items["shingles"])
        self._ids = items["item_id"].combine_chunks()
        self._sets = Lists(sets.values.view(np.uint64), sets.offsets)
        self._least_shared = -(
            -sets.lengths * threshold.numerator // threshold.denominator
        )

        window_sizes = np.maximum(
            2 ** np.ceil(np.log2(sets.lengths)).astype(np.int64), _MIN_WINDOW_SIZE
        )
        match_probs, inverse = np.unique(
            self._least_shared / (sets.lengths + window_sizes), return_inverse=True
        )
        self._least_agreeing = np.array(
            [_least_agreeing(prob) for prob in match_probs], np.int64
        )[inverse]

        minhashes = Lists.from_arrow(items["minima"]).values.view(np.uint32)
        self._partitions = {}
        for window_size in np.unique(window_sizes).tolist():
            cells = np.flatnonzero(
                np.repeat(window_sizes == window_size, NUM_PERMUTATIONS)
            )
            cells = cells[np.argsort(minhashes[cells])]
            self._partitions[window_size] = _Partition(
                KeyIndex(minhashes[cells]), cells
            )

    def search(self, docs: Lists) -> pa.Array:
        """Return the items that meet the containment threshold for each document's list of shingles."""
        matches = []
        doc_shingles = None
        current_doc = None
        for doc, item in zip(*self._candidates(docs)):
            if doc != current_doc:
                doc_shingles = np.sort(docs[doc])
                current_doc = doc
            item_set = self._sets[item]
            overlap = np.count_nonzero(
                doc_shingles.take(np.searchsorted(doc_shingles, item_set), mode="clip")
                == item_set
            )
            if overlap >= self._least_shared[item]:
                matches.append((doc, item, overlap))
        rows, items, overlap = np.array(matches, np.int64).reshape(-1, 3).T
        containment = overlap / self._sets.lengths[items]
        return build_struct_lists(
            rows,
            len(docs),
            item_id=self._ids.take(items),
            n_shared=overlap,
            containment=containment,
        )

    def _candidates(self, docs: Lists) -> tuple[np.ndarray, np.ndarray]:
        collisions = [np.empty(0, np.int64)]
        cell_count = len(self._sets) * NUM_PERMUTATIONS
        for window_size, minhashes, doc_indices in _iter_window_minhashes(
            docs, max(self._partitions, default=0)
        ):
            if partition := self._partitions.get(window_size):
                positions, entries = partition.minima.find(minhashes.ravel())
                (hash_ids, windows), cells = (
                    np.divmod(positions, max(len(doc_indices), 1)),
                    partition.cells[entries],
                )
                collisions.append(
                    (doc_indices[windows] * cell_count + cells)[
                        cells % NUM_PERMUTATIONS == hash_ids
                    ]
                )
        pairs, match_counts = np.unique(
            np.unique(np.concatenate(collisions)) // NUM_PERMUTATIONS,
            return_counts=True,
        )
        rows, items = np.divmod(pairs, max(len(self._sets), 1))
        is_candidate = match_counts >= self._least_agreeing[items]
        return rows[is_candidate], items[is_candidate]


def _shingle_texts(texts: pa.Array, width: int) -> Lists:
    return build_shingles(hash_words(texts, WHITE_SPACE_AND_PUNCTUATION), width)


def _iter_permuted_hashes(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of `values` for each of the `NUM_PERMUTATIONS` hash functions."""
    base_hashes = (mix64(values) >> 32).astype(np.uint32) | np.uint32(1)
    for multiplier in mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1):
        yield base_hashes * multiplier


def _compute_minhashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            np.minimum.reduceat(hashes, starts)
            for hashes in _iter_permuted_hashes(values)
        ]
    )


def _iter_window_minhashes(
    docs: Lists, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window size up to `max_size`, its signatures (one column per window) and their document indices."""
    size = _MIN_WINDOW_SIZE
    counts = -(-docs.lengths // _MIN_WINDOW_SIZE)
    starts = np.repeat(docs.offsets[:-1], counts) + size * concat_ranges(0, counts)
    last_indices = docs.offsets[1:] - 1
    window_shingles = docs.values[
        np.minimum(starts + np.arange(size)[:, None], np.repeat(last_indices, counts))
    ]
    minhashes = np.stack(
        [hashes.min(axis=0) for hashes in _iter_permuted_hashes(window_shingles)]
    )
    while size <= max_size:
        yield size, minhashes, np.repeat(np.arange(len(docs)), counts)
        ends = np.cumsum(counts)
        next_counts = -(-counts // 2)
        left = np.repeat(ends - counts, next_counts) + 2 * concat_ranges(0, next_counts)
        right = np.minimum(left + 1, np.repeat(ends - 1, next_counts))
        size = 2 * size
        counts = next_counts
        minhashes = np.minimum(minhashes.take(left, 1), minhashes.take(right, 1))


def _least_agreeing(match_prob: float) -> int:
    """Return how many MinHash matches to require: the most that `FALSE_NEGATIVE_RATE` allows, and at least 1."""
    miss_prob = 0.0
    for k in range(NUM_PERMUTATIONS + 1):
        miss_prob += (
            math.comb(NUM_PERMUTATIONS, k)
            * match_prob**k
            * (1 - match_prob) ** (NUM_PERMUTATIONS - k)
        )
        if miss_prob > FALSE_NEGATIVE_RATE:
            break
    return max(k, 1)
