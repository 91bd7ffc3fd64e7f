"""Suffix array construction using two-stage sorting.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays", SPIRE
1999, with the suffix types of Ko and Aluru, "Space Efficient Linear Time Construction of Suffix
Arrays", CPM 2003.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bunkhouse.llm.arrays import concat_ranges

_COMPARED_BYTES = 1 << 20


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix offsets of the byte array `data`, sorted by their first `depth` bytes (zero-padded).

    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the tails
    of their first-byte buckets. Each L-type suffix sorts after its successor, so a single induced-sorting
    pass over the buckets can place the L-type suffixes at the bucket heads.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    is_s_type = is_s_type_suffix(data)
    s_positions = np.flatnonzero(is_s_type)
    s_positions = s_positions[
        np.argsort(
            _prefixes(data, depth)[s_positions].view(f"S{depth}").ravel(), kind="stable"
        )
    ]

    bucket_sizes = np.bincount(data, minlength=256)
    tail_sizes = np.bincount(data[s_positions], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array[concat_ranges(bucket_ends - tail_sizes, tail_sizes)] = s_positions
    write_offsets = bucket_ends - bucket_sizes

    def induce_from(successors: np.ndarray) -> None:
        positions = successors[successors > 0] - 1
        positions = positions[~is_s_type[positions]]
        counts = np.bincount(data[positions], minlength=256)
        suffix_array[concat_ranges(write_offsets, counts)] = positions[
            np.argsort(data[positions], kind="stable")
        ]
        write_offsets[:] += counts

    induce_from(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        # A run of identical bytes appends to the head of the bucket currently being scanned.
        while scan_start < (scan_end := write_offsets[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[scan_start : bucket_ends[byte]])
    return suffix_array


def is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes: those smaller than the suffix starting one byte later."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent suffix pair, capped at `depth` bytes."""
    prefixes = _prefixes(data, depth)
    batch_size = _COMPARED_BYTES // depth + 1
    lcp = np.empty(max(len(suffix_array) - 1, 0), np.int64)
    for start in range(0, len(lcp), batch_size):
        batch = prefixes[suffix_array[start : start + batch_size + 1]]
        differs = batch[1:] != batch[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + batch_size] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return lcp


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate((data, np.zeros(depth, np.uint8))), depth)
