"""NumPy helpers for processing Arrow batches in size-bounded slices."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so this limits task memory to tens of megabytes.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Lists:
    """A ragged array stored as flat values and offsets: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Lists":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        """Convert an Arrow list array, treating null lists as empty."""
        return cls.of_lengths(np.asarray(pc.list_flatten(lists)), get_lengths(lists))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Lists":
        """Convert each string or binary value to a list of bytes, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list using a boolean `mask` over the flat values."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Lists(values, self.offsets).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark requires signed values."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build `num_lists` lists of structs. `parent_indices` gives each struct's list and must be sorted ascending."""
    offsets = pa.array(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def get_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return np.asarray(length_func(values).fill_null(0), np.int64)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous row slices whose sizes sum to about `target_size`. An oversized row is never split."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    ):
        yield slice(start, end)


def map_slices(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    target_size: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a string or list column in slices from `slice_by_size`. It must return one result per value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(get_lengths(batch), target_size):
                yield func(batch[row_slice])

    apply.__name__ = func.__name__
    # Spark would inline a deterministic UDF into every filter on its result and evaluate it again.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def cache_per_task[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Cache the result of `factory` on first use in each task. Unlike `functools.cache`, this can be serialized."""
    cache: list[T] = []

    def get_or_create() -> T:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get_or_create


class KeyIndex:
    """Index of sorted, uniformly distributed unsigned keys, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._mask = keys.dtype.type((1 << min(len(keys).bit_length() + 6, 24)) - 1)
        self._maybe = np.zeros(int(self._mask) + 1, bool)
        self._maybe[keys & self._mask] = True

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of every match in `query_keys` (ascending) and in the indexed keys."""
        candidate_indices = np.flatnonzero(
            self._maybe.take((query_keys & self._mask).astype(np.intp))
        )
        starts = np.searchsorted(self._keys, query_keys[candidate_indices])
        counts = (
            np.searchsorted(self._keys, query_keys[candidate_indices], "right") - starts
        )
        return np.repeat(candidate_indices, counts), concat_ranges(starts, counts)
