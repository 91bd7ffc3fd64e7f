"""Test the toxicity classifier on unseen texts. The insults are synthetic."""

from random import Random

import numpy as np
import pytest

from bunkhouse.llm.arrays import Lists
from bunkhouse.llm.ftrl import Ftrl
from bunkhouse.llm.toxicity import THRESHOLD, drop_toxic, toxicity, train_toxicity_model
from tests.llm.support import make_documents, random_text, random_words
from tests.support import to_multiset, make_df, collect_tuples

LABELS = "doc_id bigint, toxic int"
FILLER = random_words(300, "filler")


def labelled_texts(count, seed):
    """Yield (text, is_toxic) pairs where toxicity comes from a unigram, bigram or skip-gram.

    Non-toxic texts contain the same words as the bigram or skip-gram, but further apart.
    """
    rng = Random(seed)
    for _ in range(count):
        gap = " ".join(rng.choices(FILLER, k=3))
        benign_phrases = [f"soggy {gap} waffle", f"go {gap} yourself"]
        toxic_phrases = [
            "Numbskull!",
            "soggy waffle",
            f"go {rng.choice(FILLER)} yourself",
        ]
        is_toxic = rng.random() < 0.25
        yield f"{' '.join(rng.choices(FILLER, k=40))} {rng.choice(toxic_phrases if is_toxic else benign_phrases)}", is_toxic


def training_tables(spark, count=900):
    texts, labels = zip(*labelled_texts(count, 1))
    edge_case_docs = [(None, "numbskull"), (-1, None), (-2, ""), (0, texts[0])]
    edge_case_labels = [
        (None, 0),
        (-1, 0),
        (-2, 0),
        (1, None),
        (2, 7),
        (0, int(labels[0])),
        (10**9, 1),
    ]
    docs = make_documents(spark, [*enumerate(texts), *edge_case_docs])
    return docs, make_df(
        spark, [*enumerate(map(int, labels)), *edge_case_labels], LABELS
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*training_tables(spark))


def score_texts(spark, model, texts):
    scores_by_id = dict(
        collect_tuples(
            make_documents(spark, texts).select(
                "doc_id", toxicity(spark, "text", model)
            )
        )
    )
    return np.array([scores_by_id[doc_id] for doc_id in range(len(texts))])


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = zip(*labelled_texts(500, 2))
    assert ((score_texts(spark, model, texts) >= THRESHOLD) == labels).mean() >= 0.99
    assert 3 <= len(model.weights) <= 40


def test_scores_empty_and_long_texts_without_truncation(spark, model):
    long_text = random_text(100_000, 3)
    scores = score_texts(
        spark,
        model,
        [None, "", "...", "soggy", "waffle", long_text, f"{long_text} NUMBSKULL"],
    )
    assert 0 < scores[0] == scores[1] == scores[2]
    assert (scores >= THRESHOLD).tolist() == [False] * 6 + [True]


def test_only_toxic_rows_are_dropped(spark, model):
    docs = make_documents(
        spark,
        [
            (1, "fine"),
            (1, "fine"),
            (1, "numbskull"),
            (None, None),
            (None, "soggy waffle"),
        ],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        [(1, "fine"), (1, "fine"), (None, None)]
    )


def test_capped_training_sample_is_independent_of_partitioning(spark, model):
    docs, labels = training_tables(spark)
    model_a, model_b = (
        train_toxicity_model(docs.repartition(num_partitions), labels, max_examples=300)
        for num_partitions in (1, 5)
    )
    assert (model_a.weights.tolist(), model_a.bias) == (
        model_b.weights.tolist(),
        model_b.bias,
    )
    assert model_a.bias != model.bias


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_scores_zero_without_toxic_examples(spark, labels):
    untrained_model = train_toxicity_model(
        make_documents(spark, ["a b", "c"]), make_df(spark, labels, LABELS)
    )
    assert score_texts(spark, untrained_model, ["a b", None]).tolist() == [0, 0]


def test_single_ftrl_step_matches_manual_calculation():
    example = Lists.of_lengths(np.array([0, 1]), [2])
    weights = Ftrl(alpha=2, beta=1, l1=0.6, l2=0.5, epochs=1).fit(
        example, np.array([1]), np.array([4.0, 1.0, 1.0])
    )
    assert weights.tolist() == pytest.approx([(2 - 0.6) / ((1 + 2) / 2 + 0.5), 0, 0])
