"""Signature tree for a set-similarity self-join within a single task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column

from bunkhouse.llm.arrays import Lists

FAN_OUT = 8

_BITS_PER_TOKEN = 16
_WORDS_PER_STEP = 1 << 17


def is_similar[T: (int, np.ndarray, Column)](
    overlap: T, left_size: T, right_size: T, threshold: Fraction
) -> T:
    """Check whether two sets have a Jaccard similarity of at least `threshold`, using integer arithmetic."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= (left_size + right_size) * threshold.numerator
    )


@dataclass(frozen=True)
class _Level:
    """The nodes of one tree level. `hidden` is the maximum number of bit collisions in any set under a node."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.maximum.reduceat(self.hidden, group_starts),
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between any set under `left` and any set under `right`."""
        common_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(
            bitmap_bound, np.minimum(self.largest[left], self.largest[right])
        )


class SignatureTree:
    """A tree whose leaves are `sets` in input order. Each node stores its children's ORed bitmaps and size range.

    Tokens that occur in only one set are not assigned a bit, since they cannot contribute to an overlap.
    """

    def __init__(self, sets: Lists):
        self._sets = sets
        self._levels = [_build_leaf_level(sets)]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())

    def links(
        self, threshold: Fraction, sides: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(left, right, overlap)` for each pair of similar sets from different `sides`."""
        for left, right in self.candidates(threshold, lambda: [sides]):
            if overlap := self._overlap_if_similar(left, right, threshold):
                yield left, right, overlap

    def spanning_links(
        self, threshold: Fraction, sides: np.ndarray, components: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield a spanning forest of `links`, starting from the known connected `components`.

        Nodes in the same component are not compared, so a cluster of near-duplicates takes roughly linear time.
        """
        components = components.copy()
        for left, right in self.candidates(threshold, lambda: [sides, components]):
            if components[left] != components[right] and (
                overlap := self._overlap_if_similar(left, right, threshold)
            ):
                components[components == components[right]] = components[left]
                yield left, right, overlap

    def candidates(
        self, threshold: Fraction, get_labels: Callable[[], list[np.ndarray]]
    ) -> Iterator[tuple[int, int]]:
        """Traverse from the root, yielding leaf pairs that may be similar and differ in every `get_labels()` array."""
        batch_size = max(
            1,
            _WORDS_PER_STEP // (FAN_OUT**2 * max(32, self._levels[0].bitmaps.shape[1])),
        )
        stack = [(len(self._levels) - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
        while stack:
            height, left, right = stack.pop()
            level = self._levels[height]
            for labels in get_labels():
                labels_differ = _labels_differ(labels, FAN_OUT**height, left, right)
                left = left[labels_differ]
                right = right[labels_differ]
            max_overlap = level.most_overlap(left, right)
            is_candidate = is_similar(
                max_overlap, level.smallest[left], level.smallest[right], threshold
            )
            left = left[is_candidate]
            right = right[is_candidate]
            if not height:
                yield from zip(left.tolist(), right.tolist())
                continue
            num_child_nodes = len(self._levels[height - 1].bitmaps)
            for start in reversed(range(0, len(left), batch_size)):
                children = _child_pairs(
                    left[start : start + batch_size],
                    right[start : start + batch_size],
                    num_child_nodes,
                )
                stack.append((height - 1, *children))

    def _overlap_if_similar(self, left: int, right: int, threshold: Fraction) -> int:
        left_set = self._sets[left]
        right_set = self._sets[right]
        overlap = int(
            np.count_nonzero(
                right_set.take(np.searchsorted(right_set, left_set), mode="clip")
                == left_set
            )
        )
        return (
            overlap
            if is_similar(overlap, len(left_set), len(right_set), threshold)
            else 0
        )


def _build_leaf_level(sets: Lists) -> _Level:
    _, token_ids, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    shared_tokens = Lists(np.cumsum(is_shared)[token_ids], sets.offsets).where(
        is_shared[token_ids]
    )
    num_words = (
        min(
            np.count_nonzero(is_shared), _BITS_PER_TOKEN * len(sets.values) // len(sets)
        )
        // 64
        + 1
    )
    bitmaps = np.zeros((len(sets), num_words), np.uint64)
    masks = np.uint64(1) << (shared_tokens.values % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1),
        shared_tokens.owners() * num_words + shared_tokens.values // 64 % num_words,
        masks,
    )
    collisions = shared_tokens.lengths - np.bitwise_count(bitmaps).sum(
        axis=1, dtype=np.int64
    )
    return _Level(bitmaps, sets.lengths, sets.lengths, collisions)


def _labels_differ(
    labels: np.ndarray, leaves_per_node: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    group_starts = np.arange(0, len(labels), leaves_per_node)
    min_labels = np.minimum.reduceat(labels, group_starts)
    max_labels = np.maximum.reduceat(labels, group_starts)
    return (min_labels[left] != max_labels[right]) | (
        max_labels[left] != min_labels[right]
    )


def _child_pairs(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = (left[:, None] * FAN_OUT + left_offsets).ravel()
    right = (right[:, None] * FAN_OUT + right_offsets).ravel()
    is_valid = (left <= right) & (right < num_nodes)
    return left[is_valid], right[is_valid]
