"""Test suffix arrays against a naive suffix sort, and substring deduplication against brute-force window counts."""

import os
import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from bunkhouse.llm import repeats
from bunkhouse.llm.repeats import remove_duplicate_substrings
from bunkhouse.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.support import make_documents, replace_random_words, random_text
from tests.support import to_multiset, collect_tuples


def expected_rows(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + length]
        for data in texts
        for start in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_removes_as_expected(spark, rows, length, **options):
    result_rows = collect_tuples(
        remove_duplicate_substrings(make_documents(spark, rows), length, **options)
    )
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained_bytes))
        for doc_id, size, spans, retained_bytes in result_rows
    ]
    assert to_multiset(actual) == to_multiset(expected_rows(rows, length))


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))])
@pytest.mark.parametrize("depth", [1, 7, 300])
def test_suffix_and_lcp_arrays_match_brute_force(alphabet, depth):
    rng = Random(depth)
    for size in (0, 1, 2, 3, 50, 299):
        data = bytes(rng.choices(alphabet, k=size))
        suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth)
        prefixes = [
            data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
        ]
        assert sorted(suffix_array) == list(range(size))
        assert prefixes == sorted(prefixes)
        expected = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
        assert (
            compute_lcp_array(
                np.frombuffer(data, np.uint8), suffix_array, depth
            ).tolist()
            == expected
        )


@pytest.mark.parametrize("length", [1, 13, 17])
def test_removes_duplicates_from_random_small_alphabet_text(spark, length):
    rng = Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randrange(70))))
        for doc_id in range(60)
    ]
    assert_removes_as_expected(spark, [*rows, (60, "q")], length)


def test_handles_edge_case_rows_and_duplicates_near_length_threshold(spark):
    passage = random_text(200, "passage")
    long_text = random_text(40_000, "long")
    split_passage = random_text(200, "halves")[:500]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "short"),
            (4, "short"),
            (5, "a" * 400),
            (6, "b" * 401),
            (7, "ab c" * 2000),
        ],
        *[
            (8, f"<{passage[:399]}>"),
            (9, f"[{passage[:399]}]"),
            (10, f"<{passage[500:900]}>"),
            (11, passage[500:900]),
        ],
        *[
            (12, split_passage),
            (13, split_passage[:250]),
            (14, split_passage[250:]),
            (15, f"é{long_text[:450]}é"),
            (16, f"©{long_text[:450]}è"),
        ],
        *[
            (17, f"{long_text} | {long_text[9000:9700]}"),
            (18, random_text(90, 1)),
            (18, random_text(90, 1)),
            (18, random_text(90, 2)),
        ],
        *[
            (None, random_text(90, 3)),
            (0, random_text(90, 4)),
            (None, replace_random_words(long_text[:60_000], 70, 5)),
        ],
    ]
    assert_removes_as_expected(spark, rows, 400)


def test_skewed_buckets_are_split_without_missing_duplicates(spark, monkeypatch):
    original_sort_buckets = repeats._sort_buckets
    max_bucket_sizes = []

    def sort_buckets_spy(segments_df, length):
        max_bucket_sizes.append(
            max(
                (
                    size
                    for _, size in collect_tuples(segments_df.groupBy("anchor").count())
                ),
                default=0,
            )
        )
        return original_sort_buckets(segments_df, length)

    monkeypatch.setattr(repeats, "_sort_buckets", sort_buckets_spy)
    rng = Random(6)
    passages = [random_text(40, "common")[:size] for size in (40, 63, 130)]

    def make_padding():
        return "".join(rng.choices("xyz", k=rng.randrange(30)))

    rows = [
        (doc_id, make_padding() + rng.choice(passages) + make_padding())
        for doc_id in range(400)
    ]
    assert_removes_as_expected(spark, rows, 64, bucket_pieces=4)
    assert len(max_bucket_sizes) == 3
    assert max(max_bucket_sizes) <= 4
