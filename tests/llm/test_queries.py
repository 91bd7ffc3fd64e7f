"""Test the built-in corpus queries on sample tables and empty tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from bunkhouse.llm import queries, queries_sql
from tests.conftest import sample_data_dir
from tests.llm.support import assert_equals_sql, read_table_rows, write_corpus
from tests.llm.test_bpe import tokenizer_file
from tests.llm.test_repeats import expected_rows as expected_removals
from tests.support import to_multiset, collect_tuples

WITH_SQL = {
    queries.jaccard_groups: queries_sql.JACCARD_GROUPS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}
WITHOUT_SQL = [
    queries.secret_report,
    queries.repeat_removal,
    queries.toxicity_scores,
    queries.document_shards,
    queries.pseudonymized_documents,
    queries.token_digests,
]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql_on_sample_tables(spark, data_dir, query):
    assert_equals_sql(query(spark, data_dir), WITH_SQL[query], data_dir)


@pytest.mark.parametrize("query", [*WITH_SQL, *WITHOUT_SQL])
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_repeat_removal_matches_brute_force(spark, data_dir):
    expected = expected_removals(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 400
    )
    assert to_multiset(queries.repeat_removal(spark, data_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoded = {
        doc_id: tokenizer.encode(text).ids
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    assert to_multiset(queries.token_digests(spark, data_dir)) == to_multiset(
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded.items()
    )


def test_secret_report_orders_spans_by_start_and_kind(spark, tmp_path):
    # The token is synthetic.
    rows = [
        (1, f'token = "{"0a" * 16}"', None, None, None),
        (2, None, None, None, None),
    ]
    serialized_spans = "assign:0:41,hex:9:41"
    expected = [
        (1, 1, 0, 1, digest(serialized_spans), serialized_spans, 0),
        (2, 0, 0, 0, digest(""), "", 0),
    ]
    assert to_multiset(
        queries.secret_report(spark, write_corpus(tmp_path, documents=rows))
    ) == to_multiset(expected)


def test_toxicity_recall_and_precision_on_held_out_labels(spark):
    corpus_dir = sample_data_dir("sf0.1")
    labels = dict(read_table_rows(corpus_dir, "labels", "doc_id", "toxic"))
    scored_rows = collect_tuples(queries.toxicity_scores(spark, corpus_dir))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    labels = read_table_rows(data_dir, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        (doc_id, None, toxic ^ (crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, _, toxic in labels
    ]
    doc_rows = [
        (*row, None, None, None)
        for row in read_table_rows(data_dir, "documents", "doc_id", "text")
    ]
    corpus_dir = write_corpus(tmp_path, documents=doc_rows, labels=flipped_labels)
    assert to_multiset(queries.toxicity_scores(spark, corpus_dir)) == to_multiset(
        queries.toxicity_scores(spark, data_dir)
    )


def test_pseudonymization_uses_key_from_session_config(
    spark, data_dir, configure, caplog
):
    default_key_rows = to_multiset(
        queries.pseudonymized_documents(spark, data_dir).where("n_replaced > 0")
    )
    assert "anyone can turn these pseudonyms back" in caplog.text
    configure({queries.PSEUDONYM_KEY_SETTING: "a key made up for the test"})
    custom_key_rows = to_multiset(
        queries.pseudonymized_documents(spark, data_dir).where("n_replaced > 0")
    )
    assert len(default_key_rows) == len(custom_key_rows) > 0
    assert not default_key_rows & custom_key_rows
