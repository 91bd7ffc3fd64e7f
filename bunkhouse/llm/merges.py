"""The byte-pair encoding (BPE) merge loop, vectorized over contiguous rank arrays.

Each word is a row of token ids, with a parallel row holding the merge rank of each adjacent pair.
Each step finds the lowest rank, merges that pair and recomputes the two neighbouring ranks. Words
with the same number of tokens are batched, so one step processes them all.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from bunkhouse.llm.arrays import Lists, concat_ranges

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
SHORT_WORD_THRESHOLD = 192


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup: sorted packed id `pairs`, their `ranks`, and the merged token id per rank in `makes`."""

    pairs: np.ndarray
    ranks: np.ndarray
    makes: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from (left id, right id, merged id) tuples, highest priority first."""
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        pair_keys = left << 32 | right
        order = np.argsort(pair_keys, kind="stable")
        return cls(
            np.append(-2, pair_keys[order]), np.append(len(merges), order), merged_ids
        )

    @property
    def no_merge(self) -> int:
        """Sentinel rank for pairs that cannot merge, greater than every valid rank."""
        return len(self.makes)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair of ids. The sentinel id -1 never merges."""
        pair_keys = np.maximum(left << 32 | right, -1)
        indices = np.searchsorted(self.pairs, pair_keys, "right") - 1
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.no_merge
        )


def apply_merges(words: Lists, table: MergeTable) -> Lists:
    """Merge each list of token ids until no merge applies, lowest rank first and leftmost on ties."""
    values = words.values.astype(np.int64)
    lengths = words.lengths
    token_counts = lengths.copy()
    max_width = int(lengths[lengths <= SHORT_WORD_THRESHOLD].max(initial=0))

    # Every row ends in the sentinel -1, which is the last token's right neighbour and the first token's left one.
    rows = np.empty(0, np.intp)
    tokens = np.empty((0, max_width + 1), np.int64)
    ranks = np.empty((0, max_width + 1), np.int64)
    for width in range(max_width, 0, -1):
        new_rows = np.flatnonzero(lengths == width)
        new_tokens = np.full((len(new_rows), width + 1), -1)
        new_tokens[:, :width] = values[words.offsets[new_rows, None] + np.arange(width)]
        rows = np.concatenate((rows, new_rows))
        tokens = np.concatenate((tokens, new_tokens))
        ranks = np.concatenate(
            (ranks, table.rank(new_tokens, np.roll(new_tokens, -1, axis=1)))
        )

        is_done = ranks.min(axis=1) == table.no_merge
        values[words.offsets[rows[is_done], None] + np.arange(width)] = tokens[
            is_done, :width
        ]
        token_counts[rows[is_done]] = width
        rows = rows[~is_done]
        tokens, ranks = _merge_once(tokens[~is_done], ranks[~is_done], table)

    for row in np.flatnonzero(lengths > SHORT_WORD_THRESHOLD):
        merged = _merge_long_word(words[row].astype(np.int64), table)
        (
            values[words.offsets[row] : words.offsets[row] + len(merged)],
            token_counts[row],
        ) = merged, len(merged)
    return Lists.of_lengths(
        values[concat_ranges(words.offsets[:-1], token_counts)], token_counts
    )


def _merge_once(
    tokens: np.ndarray, ranks: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    (n_rows, width), rows, pos = (
        tokens.shape,
        np.arange(len(tokens)),
        ranks.argmin(axis=1),
    )
    merged = table.makes[ranks[rows, pos]]
    keep_mask = np.arange(width) != pos[:, None] + 1
    tokens = tokens[keep_mask].reshape(n_rows, width - 1)
    ranks = ranks[keep_mask].reshape(n_rows, width - 1)
    tokens[rows, pos] = merged
    ranks[rows, pos] = table.rank(merged, tokens[rows, pos + 1])
    ranks[rows, pos - 1] = table.rank(tokens[rows, pos - 1], merged)
    return tokens, ranks


def _merge_long_word(word: np.ndarray, table: MergeTable) -> np.ndarray:
    tokens = np.append(word, -1)
    ranks = table.rank(tokens, np.roll(tokens, -1))
    next_pos = np.arange(1, len(tokens) + 1)
    prev_pos = np.arange(-1, len(tokens) - 1)
    heap = [
        (rank, pos) for pos, rank in enumerate(ranks.tolist()) if rank != table.no_merge
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        right, left = next_pos[pos], prev_pos[pos]
        tokens[pos], tokens[right], ranks[right] = table.makes[rank], -1, table.no_merge
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        window = tokens[[left, pos, next_pos[pos]]]
        for pair_pos, new_rank in zip(
            (int(left), pos), table.rank(window[:-1], window[1:]).tolist()
        ):
            ranks[pair_pos] = new_rank
            if new_rank != table.no_merge:
                heapq.heappush(heap, (new_rank, pair_pos))
    return tokens[tokens >= 0]
