"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.arrays import Lists, get_lengths, slice_by_size
from bunkhouse.llm.sums import sum_batches

ALPHABET = string.ascii_letters + string.digits + "+/_=-"

# Two special symbols: one for bytes outside the alphabet, and one for start-of-string padding.
_OTHER, _START = len(ALPHABET), len(ALPHABET) + 1
_NUM_SYMBOLS = len(ALPHABET) + 2
_BYTE_TO_SYMBOL = np.array(
    [
        ALPHABET.index(chr(byte)) if chr(byte) in ALPHABET else _OTHER
        for byte in range(256)
    ]
)

# Pseudocount given to the lower-order estimate during smoothing.
_PRIOR_WEIGHT = 30.0
# Mix uniform noise into both models so that one outlier character cannot dominate a string's score.
_NOISE_FRACTION = 0.02


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log-likelihood ratios, in bits, of the random string model to the identifier model."""

    log_ratios: np.ndarray

    def score(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio in bits per byte. Positive suggests random; null or empty is 0."""
        data = Lists.of_bytes(strings)
        totals = np.bincount(
            data.owners(), self.log_ratios[_extract_trigrams(data)], len(data)
        )
        return totals / np.maximum(data.lengths, 1)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models on all rows of `samples`, using the `text` column and the `is_random` label.

    Rows with a null in either column are skipped. A class without samples gets a uniform distribution.
    """
    labeled = samples.select("text", F.col("is_random").cast("int")).dropna()
    counts = sum_batches(labeled, 2 * _NUM_SYMBOLS**3, _count_trigrams)
    p_identifier, p_random = map(
        _smoothed_probabilities,
        counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS),
    )
    return RandomnessModel(np.log2(p_random / p_identifier).astype(np.float32).ravel())


def _extract_trigrams(data: Lists) -> np.ndarray:
    symbols = np.insert(
        _BYTE_TO_SYMBOL[data.values], np.repeat(data.offsets[:-1], 2), _START
    )
    trigrams = (symbols[:-2] * _NUM_SYMBOLS + symbols[1:-1]) * _NUM_SYMBOLS + symbols[
        2:
    ]
    return trigrams[symbols[2:] != _START]


def _count_trigrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    for row_slice in slice_by_size(get_lengths(batch["text"])):
        data = Lists.of_bytes(batch["text"][row_slice])
        labels = batch["is_random"][row_slice].to_numpy()[data.owners()]
        np.add.at(counts, labels * _NUM_SYMBOLS**3 + _extract_trigrams(data), 1.0)


def _smoothed_probabilities(trigrams: np.ndarray) -> np.ndarray:
    """Estimate P(symbol | previous two symbols), interpolating with lower-order models to smooth sparse counts."""
    estimate = uniform = 1 / _NUM_SYMBOLS
    for counts in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        estimate = (counts + _PRIOR_WEIGHT * estimate) / (
            counts.sum(axis=-1, keepdims=True) + _PRIOR_WEIGHT
        )
    return (1 - _NOISE_FRACTION) * estimate + _NOISE_FRACTION * uniform
