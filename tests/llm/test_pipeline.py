"""Test the pipeline on a corpus with one test case per stage. The insults and addresses are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    make_documents,
    replace_random_words,
    random_text,
    write_corpus,
)
from tests.support import to_multiset, collect_tuples

ITEM = random_text(25, "item")


@pytest.fixture
def corpus(tmp_path):
    texts = {doc_id: random_text(80, doc_id) for doc_id in range(60)}
    texts |= {
        doc_id: f"{random_text(80, doc_id)} you soggy numbskull"
        for doc_id in range(100, 120)
    }
    texts |= {
        200: texts[1],
        201: replace_random_words(texts[2], 1, 1),
        300: f"{random_text(500, 300)} {ITEM}",
    }
    texts |= {400: "write to ana@example.com", 500: None, 501: "", None: "no id"}
    # Document 100 is dropped as toxic before deduplication, so its clean near-duplicate must be retained.
    texts |= {600: random_text(80, 100)}
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    labels = [
        (doc_id, 1, int(doc_id >= 100)) for doc_id in [*range(50), *range(100, 115)]
    ]
    return write_corpus(
        tmp_path, documents=[*rows, rows[0]], labels=labels, benchmark=[(1, ITEM)]
    )


def test_each_stage_processes_previous_stage_output(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus, f"{corpus}/out")
    stage_dfs = (
        spark.read.parquet(f"{corpus}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    stage_texts = [dict(collect_tuples(df, "doc_id", "text")) for df in stage_dfs]
    clean_ids = {*range(60), 400, 500, 501, None, 600}
    assert list(map(set, stage_texts)) == [
        clean_ids | {200, 201, 300},
        clean_ids | {300},
        clean_ids,
        clean_ids,
    ]
    assert [
        doc_id
        for doc_id in clean_ids
        if stage_texts[2][doc_id] != stage_texts[3][doc_id]
    ] == [400]
    has_tokens_df = tokens_df.selectExpr("doc_id", "n_tokens > 0")
    assert to_multiset(has_tokens_df) == to_multiset(
        (doc_id, doc_id not in (500, 501)) for doc_id in clean_ids
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_rows_and_extra_columns(spark, corpus, stage):
    docs = make_documents(
        spark, [(1, None), (2, ""), (None, "no id"), (3, random_text(50_000, 3))]
    )
    assert to_multiset(stage(spark, docs, corpus)) == to_multiset(docs)


def measure_max_batch_bytes(spark):
    """Return the size in bytes of the largest Arrow batch sent to Python by a task with 12 MB of text."""
    batch_bytes_udf = F.arrow_udf(
        lambda texts: pa.array([texts.nbytes] * len(texts)), "bigint"
    )
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "lpad(string(id), 4000) AS text"
    )
    return max(
        size for (size,) in collect_tuples(texts_df.select(batch_bytes_udf("text")))
    )


@pytest.mark.parametrize(
    "name", ["toxicity", "near_duplicates", "decontamination", "bpe"]
)
def test_stages_limit_arrow_batch_size(spark, corpus, name):
    session = spark.newSession()
    dict(corpus_pipeline.STAGES)[name](
        session, make_documents(session, ["a text"]), corpus
    )
    assert measure_max_batch_bytes(session) < 2 << 20


def test_configured_arrow_batch_limit_is_not_overridden(spark, corpus):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    corpus_pipeline.tokenize(session, make_documents(session, ["a text"]), corpus)
    assert 7 << 20 < measure_max_batch_bytes(session) < 9 << 20


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
