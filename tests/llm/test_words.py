"""Test word and shingle hashing against a string-based reference implementation."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bunkhouse.llm.arrays import KeyIndex, Lists, slice_by_size
from bunkhouse.llm.words import hash_words, build_shingles
from tests.llm.support import shingle_set


@pytest.mark.parametrize("width", [1, 2, 4])
def test_hashing_preserves_shingle_intersection_sizes(width):
    rng = Random(width)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "É",
        "\0",
        " ",
        " ",
        "\t",
        "\n\r",
        "\xa0",
        "abcdefgh",
        "\x1c",
    ]
    texts = [None, "", " \v\f"] + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(150)
    ]
    shingle_hashes = build_shingles(
        hash_words(pa.array(["skipped", *texts])[1:]), width
    ).distinct()
    actual = [set(shingle_hashes[i]) for i in range(len(texts))]
    expected = [shingle_set(text, width) for text in texts]
    assert shingle_hashes.lengths.tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hashes_depend_on_chunk_order():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    texts = [thue_morse, thue_morse.translate(str.maketrans("ab", "ba"))]
    texts += ["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8]
    assert len(set(hash_words(pa.array(texts)).values)) == 4


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_null_or_empty_input_has_no_shingles(texts):
    assert build_shingles(
        hash_words(pa.array(texts, pa.string())), 5
    ).distinct().to_arrow().to_pylist() == [[]] * len(texts)


def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([0, 3, 50, 0, 0, 4, 4, 4, 1])
    batches = [sizes[row_slice] for row_slice in slice_by_size(sizes, 10)]
    assert np.concatenate(batches).tolist() == sizes.tolist()
    assert all(batch[:-1].sum() < 10 for batch in batches)


def test_key_index_finds_all_matching_keys():
    query_indices, entry_indices = KeyIndex(np.array([2, 5, 5, 900], np.uint64)).find(
        np.array([5, 1, 900, 517], np.uint64)
    )
    assert (query_indices.tolist(), entry_indices.tolist()) == ([0, 0, 2], [1, 2, 3])


def test_null_lists_are_empty():
    assert Lists.from_arrow(pa.array([[1], None, [2, 3]])).to_arrow().to_pylist() == [
        [1],
        [],
        [2, 3],
    ]
