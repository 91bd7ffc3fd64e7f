"""Test containment search against a brute-force comparison of every document with every benchmark item."""

from fractions import Fraction
from random import Random

import pytest

from bunkhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    shingle_set,
    with_conflicting_columns,
    random_words,
)
from tests.support import to_multiset, make_df


def make_benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )


def expected_rows(docs, items, threshold):
    shingled_items = [
        (item_id, shingle_set((text or "").lower(), 5, r"[^\W_]+"))
        for item_id, text in set(items)
    ]
    for doc_id, text in docs:
        doc_shingles = shingle_set((text or "").lower(), 5, r"[^\W_]+")
        for item_id, shingles in shingled_items:
            if shingles and (overlap := len(shingles & doc_shingles)) >= Fraction(
                str(threshold)
            ) * len(shingles):
                yield doc_id, item_id, overlap, overlap / len(shingles)


@pytest.mark.parametrize(
    ("threshold", "index_bytes"), [(0.8, 1 << 20), (0.8, 30_000), (0.65, 1 << 20)]
)
def test_finds_exact_edited_and_split_items_of_varying_length(
    spark, threshold, index_bytes
):
    rng = Random(1)
    items = [
        (item_id, random_text(length, item_id))
        for item_id, length in enumerate([5, 6, 14, 20, 21, 37, 60, 130, 700] * 5)
    ]
    docs = []
    for doc_id in range(300):
        words = replace_random_words(
            rng.choice(items)[1], rng.randrange(4), doc_id
        ).split(" ")
        split_index = rng.choice([0, rng.randrange(len(words))])
        fillers = [
            random_text(rng.choice([0, 3, 900]), f"{doc_id} {i}") for i in range(3)
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        fillers[0],
                        *words[:split_index],
                        fillers[1],
                        *words[split_index:],
                        fillers[2],
                    ]
                ),
            )
        )
    expected = list(expected_rows(docs, items, threshold))
    actual_df = find_contamination(
        make_documents(spark, docs),
        make_benchmark(spark, items),
        5,
        threshold,
        index_bytes,
    )
    assert 60 < len(expected) < 240
    assert to_multiset(actual_df) == to_multiset(expected)


def test_handles_edge_cases_and_containment_at_threshold(spark):
    boundary_words = random_words(14, "edge")
    item_text = f"élan {random_text(20, 'item')}"
    items = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "two words"),
        (5, " ".join(boundary_words)),
        (6, item_text),
        (6, item_text),
        (None, item_text),
    ]
    docs = [(1, None), (2, ""), (3, "Two words."), (4, "just two words")]
    docs += [
        (5, " ".join(boundary_words[:12])),
        (6, " ".join(boundary_words[:11])),
        (7, f"{random_text(150_000, 2)} {item_text}"),
    ]
    docs += [
        (None, item_text.upper().replace(" ", ",\n")),
        (8, item_text),
        (8, item_text),
        (8, "x"),
    ]
    docs_df = make_documents(spark, docs)
    expected = list(expected_rows(docs, items, 0.8))
    assert {row[0] for row in expected} == {3, 5, 7, None, 8}
    assert to_multiset(
        find_contamination(docs_df, make_benchmark(spark, items))
    ) == to_multiset(expected)
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id") == to_multiset(
        [(1,), (2,), (4,), (6,), (8,)]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [random_text(30, 1), None]), make_benchmark(spark, [])
        ).count()
        == 2
    )
