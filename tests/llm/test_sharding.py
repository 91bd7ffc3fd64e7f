"""Test sharding against a reference implementation that splits buckets recursively."""

from collections import Counter
from random import Random

import pytest

from bunkhouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import make_documents
from tests.support import to_multiset, collect_tuples


def expected_shards(docs, max_bytes):
    def split_bucket(rows, prefix):
        if sum(size for _, size, _ in rows) <= max_bytes:
            return [(doc_id, f"h{prefix}") for doc_id, _, _ in rows]
        if len({hash_bits for _, _, hash_bits in rows}) == 1:
            subshards = (
                index // max(max_bytes // size, 1)
                for index, (_, size, _) in enumerate(rows)
            )
            return [
                (rows[0][0], f"h{prefix}-{subshard}" if subshard else f"h{prefix}")
                for subshard in subshards
            ]
        return [
            row
            for bit in "01"
            for row in split_bucket(
                [row for row in rows if row[2][len(prefix)] == bit], prefix + bit
            )
        ]

    hashed_rows = collect_tuples(
        docs.selectExpr(
            "doc_id", "coalesce(octet_length(text), 0)", "xxhash64(doc_id, text)"
        )
    )
    return split_bucket(
        [
            (doc_id, size, f"{row_hash % 2**64:064b}")
            for doc_id, size, row_hash in hashed_rows
        ],
        "",
    )


def ordinary_rows(count):
    rng = Random(1)
    return [(doc_id, "é" * rng.randrange(100)) for doc_id in range(count)]


@pytest.mark.parametrize("limit", [210, 5000, 10**9])
def test_only_oversized_buckets_split(spark, limit):
    docs = make_documents(spark, ordinary_rows(600))
    assert to_multiset(assign_shards(docs, limit), "doc_id", "shard") == to_multiset(
        expected_shards(docs, limit)
    )


def test_edge_case_rows_are_assigned_and_only_single_document_shards_exceed_limit(
    spark,
):
    rows = [
        *ordinary_rows(60),
        (1, None),
        (2, ""),
        (3, "x" * 200_000),
        (3, "x" * 200_000),
        *[(4, "copy" * 70)] * 50,
    ]
    rows += [(None, f"no id {i}" * 20) for i in range(40)]
    docs = make_documents(spark, rows)
    sharded_df = assign_shards(docs.selectExpr("*", "0 AS shard"), 1000)
    actual = collect_tuples(sharded_df, "doc_id", "text", "shard")
    assert sharded_df.columns == [*docs.columns, "shard"]
    assert to_multiset((doc_id, shard) for doc_id, _, shard in actual) == to_multiset(
        expected_shards(docs, 1000)
    )
    for shard_name, doc_count in Counter(shard for _, _, shard in actual).items():
        assert (
            doc_count == 1
            or sum(
                len((text or "").encode())
                for _, text, shard in actual
                if shard == shard_name
            )
            <= 1000
        )


def test_adding_documents_only_splits_existing_shards(spark):
    corpora = (make_documents(spark, ordinary_rows(count)) for count in (200, 260))
    before, after = (
        dict(collect_tuples(assign_shards(docs, 3000), "doc_id", "shard"))
        for docs in corpora
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = make_documents(spark, ordinary_rows(200))
    written_df = write_shards(docs, f"{tmp_path}/shards", 4000)
    assert to_multiset(written_df.drop("shard")) == to_multiset(docs)
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet")))
        == len(to_multiset(written_df, "shard"))
        > 4
    )
