"""A sparse linear toxicity classifier over hashed unigrams, bigrams and 1-skip bigrams.

Text is lowercased and tokenized on whitespace and ASCII punctuation. Features are binary and are not
normalized by text length, so abusive content in a long document is still detected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.llm.arrays import KeyIndex, Lists, map_slices, cache_per_task
from bunkhouse.llm.ftrl import Ftrl, sigmoid
from bunkhouse.llm.sums import sum_batches
from bunkhouse.llm.words import WHITE_SPACE_AND_PUNCTUATION, hash_words, mix64
from bunkhouse.operators.joins import broadcast_if_small
from bunkhouse.storage.scratch import materialize, materialize_counted, released
from bunkhouse.storage.steps import shuffles_released

THRESHOLD = 0.3

# Training limits: labelled documents, candidate features, and nonzero feature entries in the training sample.
MAX_EXAMPLES = 40_000
MAX_FEATURES = 1 << 19
MAX_ENTRIES = 1 << 23

# Minimum G-statistic for feature selection. About 1 in 200 features independent of the label pass by chance.
_MIN_EVIDENCE = 8.0
_LOG_ODDS_UNIT = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: up to `MAX_FEATURES` sorted feature hashes, their nonzero `weights`, and the `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on a hash-based sample of at most `max_examples` labelled documents.

    `labels` has the columns `doc_id` and `toxic`. Rows with a null id or a label other than 0 or 1 are
    ignored. One text is used per id, and duplicate texts are merged into one example, which is toxic if
    any of their labels is. Without toxic examples, the model classifies nothing as toxic.

    Features are counted in Spark and only discriminative ones are kept. Each is scaled by its log odds
    ratio (Wang and Manning, "Baselines and Bigrams", ACL 2012), so rare abusive terms can outweigh common words.
    """
    spark = docs.sparkSession
    with released(spark), shuffles_released(spark):
        examples_df = materialize(_sample_examples(docs, labels, max_examples))
        candidates = _find_frequent_features(examples_df.where("toxic = 1"))
        encoded_df = materialize(
            examples_df.select(
                "key", "toxic", _encode_features("text", candidates).alias("features")
            )
        )
        counts, class_sizes = _count_by_class(encoded_df, len(candidates))
        selected_idx, scales = _select_informative_features(counts, class_sizes)
        sample = (
            encoded_df.withColumn(
                "features", _reindex_features("features", selected_idx)
            )
            .toArrow()
            .sort_by("key")
        )

    features = Lists.from_arrow(sample["features"])
    with_bias = Lists.of_lengths(
        np.insert(features.values, features.offsets[1:], len(selected_idx)),
        features.lengths + 1,
    )
    *weights, bias = learner.fit(
        with_bias, sample["toxic"].to_numpy(), np.append(scales, 1)
    )
    weights = np.array(weights) * scales
    return ToxicityModel(
        candidates[selected_idx][weights != 0],
        weights[weights != 0],
        bias if class_sizes[1] else -np.inf,
    )


def toxicity(spark: SparkSession, text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full `text` is toxic. Null or empty text is scored from the bias alone."""
    broadcast_model = spark.sparkContext.broadcast(
        {"features": model.features, "weights": model.weights}
    )
    bias = model.bias
    get_index = cache_per_task(lambda: KeyIndex(broadcast_model.value["features"]))

    def score_toxicity(texts: pa.Array) -> pa.Array:
        features = _lookup_feature_indices(_extract_features(texts), get_index())
        weights = broadcast_model.value["weights"]
        return pa.array(
            sigmoid(
                bias
                + np.bincount(
                    features.owners(), weights[features.values], len(features)
                )
            )
        )

    return map_slices(F.lower(text), score_toxicity, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows whose `text` scores at or above `threshold`, preserving all columns.

    The score depends only on the full text, so duplicate rows are kept or dropped together and ids may be null.
    Empty input produces an empty result.
    """
    return docs.where(toxicity(docs.sparkSession, "text", model) < threshold)


def _extract_features(texts: pa.Array) -> Lists:
    """Return unigram, bigram and skip-bigram hashes per word, falling back to the unigram at the end of a text."""
    words = hash_words(texts, WHITE_SPACE_AND_PUNCTUATION)
    features = np.repeat(words.values, 3).reshape(-1, 3)
    row_idx = words.owners()
    for gap in (1, 2):
        bigrams = mix64(
            mix64(words.values[:-gap] + np.uint64(gap)) + words.values[gap:]
        )
        features[:-gap, gap] = np.where(
            row_idx[:-gap] == row_idx[gap:], bigrams, words.values[:-gap]
        )
    return Lists(features.ravel(), 3 * words.offsets)


def _lookup_feature_indices(features: Lists, index: KeyIndex) -> Lists:
    positions, feature_idx = index.find(features.values)
    return Lists(
        feature_idx.astype(np.int32), np.searchsorted(positions, features.offsets)
    ).distinct()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and deduplicate them by `text`, using the text hash as `key`."""
    valid_labels_df = labels.where("toxic IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labelled_df, count = materialize_counted(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    # Downsample the ids first so the task applying the global limit does not receive a full sample from every task.
    downsampled_df = labelled_df.where(
        F.pmod(F.hash("doc_id"), F.lit(max(1, count // (2 * max_examples)))) == 0
    )
    sampled_labels_df = broadcast_if_small(
        downsampled_df.orderBy(F.xxhash64("doc_id")).limit(max_examples), max_examples
    )
    texts_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    sample_df = texts_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return sample_df.groupBy(F.xxhash64("text").alias("key")).agg(
        F.expr("max(toxic) toxic"), F.expr("first(text) text")
    )


def _find_frequent_features(examples_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of the top `MAX_FEATURES` features by document frequency, with a minimum of two."""

    def distinct_features(texts: pa.Array) -> pa.Array:
        return _extract_features(texts).distinct().to_arrow()

    features = F.explode(
        map_slices(F.lower("text"), distinct_features, "array<bigint>")
    ).alias("feature")
    counts_df = (
        examples_df.select(features).groupBy("feature").count().where("count > 1")
    )
    top_features = (
        counts_df.orderBy(F.desc("count"), "feature").limit(MAX_FEATURES).toArrow()
    )
    return np.sort(top_features["feature"].to_numpy().view(np.uint64))


def _encode_features(text_col: str, vocabulary: np.ndarray) -> Column:
    """Encode each text as the `vocabulary` indices of the features it contains."""
    get_index = cache_per_task(lambda: KeyIndex(vocabulary))

    def look_up_features(texts: pa.Array) -> pa.Array:
        return _lookup_feature_indices(_extract_features(texts), get_index()).to_arrow()

    return map_slices(F.lower(text_col), look_up_features, "array<int>")


def _count_by_class(
    encoded_df: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the clean and toxic example counts for each feature, and the size of each class."""

    def count_features(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        features = Lists.from_arrow(batch["features"])
        labels = batch["toxic"].to_numpy()
        np.add.at(
            counts, 2 * features.values + np.repeat(labels, features.lengths), 1.0
        )
        np.add.at(counts, 2 * num_features + labels, 1.0)

    counts = sum_batches(encoded_df, 2 * num_features + 2, count_features).reshape(
        -1, 2
    )
    return counts[:-1], counts[-1]


def _select_informative_features(
    counts: np.ndarray, class_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return their sorted indices and log-odds scale factors."""
    class_priors = (class_sizes + 1) / (class_sizes.sum() + 2)
    totals = counts.sum(axis=1)
    g_stats = 2 * (
        counts * np.log(np.maximum(counts, 1) / np.outer(totals, class_priors))
    ).sum(axis=1)
    order = np.argsort(-g_stats, kind="stable")
    selected_idx = np.sort(
        order[
            (g_stats[order] >= _MIN_EVIDENCE)
            & (np.cumsum(totals[order]) <= MAX_ENTRIES)
        ]
    )
    log_clean, log_toxic = np.log(counts[selected_idx] / class_priors + 2).T
    return selected_idx, np.abs(log_toxic - log_clean) / _LOG_ODDS_UNIT


def _reindex_features(features_col: str, selected_idx: np.ndarray) -> Column:
    def filter_and_reindex(lists: pa.Array) -> pa.Array:
        features = Lists.from_arrow(lists)
        filtered = features.where(np.isin(features.values, selected_idx))
        return Lists(
            np.searchsorted(selected_idx, filtered.values).astype(np.int32),
            filtered.offsets,
        ).to_arrow()

    return map_slices(features_col, filter_and_reindex, "array<int>")
