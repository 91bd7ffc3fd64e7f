"""Test signature tree similarity search against brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from random import Random

import numpy as np
import pytest

from bunkhouse.llm.arrays import Lists
from bunkhouse.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_texts,
)
from bunkhouse.llm.signature_tree import SignatureTree
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    shingle_set,
    random_words,
)
from tests.support import to_multiset, collect_tuples


def similar_pairs(sets, threshold):
    return {
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }


def expected_groups(rows, width, threshold):
    sets = [shingle_set(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b, _ in similar_pairs(sets, threshold):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    ids_by_group = {
        group: [rows[i][0] for i in range(len(rows)) if groups[i] == group]
        for group in set(groups)
    }
    min_id_by_group = {
        group: min(set(members) - {None}, default=None)
        for group, members in ids_by_group.items()
    }
    return [
        (row[0], len(shingles), min_id_by_group[group])
        for row, shingles, group in zip(rows, sets, groups)
    ]


def overlapping_texts():
    """Generate clusters straddling the threshold, a transitive chain, and boilerplate and small-vocabulary texts."""
    rng = Random(1)
    base = random_text(150, "base")
    boilerplate = random_text(60, "boilerplate")
    chain = random_words(200, "chain")
    texts = [replace_random_words(base, rng.randrange(6), seed) for seed in range(90)]
    texts += [
        replace_random_words(random_text(200, "no centre"), 2, seed)
        for seed in range(40)
    ]
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 120, 4)]
    texts += [
        f"{boilerplate} {random_text(rng.randrange(30), seed)}" for seed in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)]
    texts += [random_text(50, seed) for seed in range(100, 120)]
    return rng.sample(texts, len(texts))


def build_signature_tree(sets):
    return SignatureTree(
        Lists.of_lengths(
            np.concatenate([sorted(tokens) for tokens in sets]), list(map(len, sets))
        )
    )


def test_signature_tree_finds_all_similar_pairs_and_prunes_candidates():
    rng = Random(2)
    centres = [rng.sample(range(10**6), rng.randrange(5, 80)) for _ in range(150)]
    sets = [
        set(centre[rng.randrange(4) :]) | {rng.randrange(40)}
        for centre in centres
        for _ in range(4)
    ]
    tree = build_signature_tree(sets)
    distinct_labels = np.arange(len(sets))
    expected = similar_pairs(sets, 0.85)
    assert set(tree.links(Fraction(85, 100), distinct_labels)) == expected
    assert len(
        list(tree.candidates(Fraction(85, 100), lambda: [distinct_labels]))
    ) < 1.5 * len(expected)


def test_spanning_links_reduce_dense_cluster_to_spanning_tree():
    sets = [set(range(100)) | {1000 + i} for i in range(3000)]
    assert (
        len(
            list(
                build_signature_tree(sets).spanning_links(
                    Fraction(4, 5), np.arange(3000), np.arange(3000)
                )
            )
        )
        == 2999
    )


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"),
    [(4, 0.85, 1 << 20), (4, 0.85, 5000), (2, 0.5, 30000)],
)
def test_groups_match_brute_force_across_tile_sizes(
    spark, width, threshold, tile_shingles
):
    rows = list(enumerate(overlapping_texts()))
    actual_df = find_near_duplicate_groups(
        make_documents(spark, rows), width, threshold, tile_shingles
    )
    assert to_multiset(actual_df) == to_multiset(
        expected_groups(rows, width, threshold)
    )


def test_similarity_join_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = overlapping_texts()
    text_by_digest = {sha256(text.encode()).hexdigest(): text for text in texts}
    digests = sorted(text_by_digest)
    expected = similar_pairs(
        [shingle_set(text_by_digest[digest], 5) for digest in digests], 0.8
    )
    result = find_similar_texts(make_documents(spark, texts), tile_shingles=9000)
    assert to_multiset(result.links.drop("jaccard")) == to_multiset(
        (digests[a], digests[b], overlap) for a, b, overlap in expected
    )
    matched_texts = {text_by_digest[digests[i]] for a, b, _ in expected for i in (a, b)}
    members = {
        (doc_id, text_by_digest[digest])
        for doc_id, digest in collect_tuples(result.members)
    }
    assert (
        {row for row in enumerate(texts) if row[1] in matched_texts}
        <= members
        <= set(enumerate(texts))
    )


def edge_case_rows():
    boundary_words = random_words(23, "edge")
    long_text = random_text(60_000, "long")
    return [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "One two"),
            (6, "one\tTWO "),
            (7, "Ä b"),
            (8, "ä b"),
        ],
        *[
            (9, " ".join(boundary_words)),
            (10, " ".join(boundary_words[:20])),
            (11, " ".join(boundary_words[4:])),
        ],
        *[(12, long_text), (-13, replace_random_words(long_text, 99, 1))],
        *[
            (20, random_text(30, 1)),
            (20, random_text(30, 1)),
            (20, random_text(40, 2)),
            (None, random_text(40, 2)),
            (None, random_text(50, 3)),
        ],
    ]


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    expected = expected_groups(edge_case_rows(), 4, 0.85)
    assert {
        (10, 17, 9),
        (11, 16, 11),
        (2, 0, 2),
        (6, 1, 5),
        (8, 1, 8),
        (None, 47, None),
    } <= set(expected)
    assert to_multiset(
        find_near_duplicate_groups(make_documents(spark, edge_case_rows()), 4, 0.85)
    ) == to_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df, 4, 0.85)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 7, 8, 9, 11, -13, 20, 20, None]
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(make_documents(spark, []), threshold=0)
