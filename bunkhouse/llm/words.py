"""Tokenize text into 64-bit hashes of words and word shingles.

Two distinct words or shingles collide with a probability of about 1 in 2^64.
"""

import string

import numpy as np
import pyarrow as pa

from bunkhouse.llm.arrays import Lists, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"
WHITE_SPACE_AND_PUNCTUATION = WHITE_SPACE + string.punctuation

_SPACE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of `data`, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(texts: pa.Array, separators: str = WHITE_SPACE) -> Lists:
    """Split each text on the ASCII `separators` and return its word hashes in order. Only A-Z are lowercased."""
    text_bytes = Lists.of_bytes(texts)
    replacements = string.ascii_lowercase + " " * len(separators)
    table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )
    data = np.frombuffer(
        np.insert(text_bytes.values, text_bytes.offsets[1:], _SPACE)
        .tobytes()
        .translate(table),
        np.uint8,
    )
    starts, ends = (
        np.flatnonzero(np.diff(data != _SPACE, prepend=False)).reshape(-1, 2).T
    )
    text_starts = text_bytes.offsets + np.arange(len(text_bytes.offsets))
    return Lists(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def build_shingles(words: Lists, width: int) -> Lists:
    """Hash each window of `width` words, in order. Shorter texts yield one shingle, and empty texts yield none."""
    if width < 1:
        raise ValueError(f"A shingle has at least one word, not {width}")
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    num_windows = len(padded) - width + 1
    hashes = padded[:num_windows]
    for step in range(1, width):
        hashes = mix64(hashes) + padded[step : num_windows + step]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return Lists.of_lengths(
        hashes[
            concat_ranges(words.offsets[:-1] + width * np.arange(len(words)), counts)
        ],
        counts,
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            windows[positions] << (64 - 8 * np.minimum(bytes_left, 8)).astype(np.uint64)
        )

    hashes = hash_chunks(starts, lengths) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_tail_chunks)
    offsets = 8 * concat_ranges(1, num_tail_chunks)
    tail_hashes = mix64(
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
        + offsets.astype(np.uint64)
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, np.cumsum(num_tail_chunks) - num_tail_chunks
    )
    return mix64(hashes)
