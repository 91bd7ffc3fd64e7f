"""Queries that run each operator on a full table in a corpus directory. Each takes `(spark, data_dir)`."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.llm import bpe, toxicity
from bunkhouse.llm.decontamination import find_contamination
from bunkhouse.llm.jaccard import find_near_duplicate_groups
from bunkhouse.llm.markov import train_randomness_model
from bunkhouse.llm.pii import pseudonymize
from bunkhouse.llm.repeats import remove_duplicate_substrings
from bunkhouse.llm.secret_scan import (
    SECRET_PATTERNS,
    RANDOM_KIND,
    generate_training_samples,
    scan_secrets,
)
from bunkhouse.llm.sharding import write_shards
from bunkhouse.llm.tables import read_table
from bunkhouse.llm.top_k import quantize, top_inner_products
from bunkhouse.llm.warc import index_pages, read_pages, write_warc
from bunkhouse.storage.scratch import generate_scratch_path

log = logging.getLogger(__name__)

# Spark redacts the value of any config key that contains "secret".
PSEUDONYM_KEY_SETTING = "spark.bunkhouse.pseudonyms.secret"
DEMO_KEY = "public trial key"


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.85 on 4-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind and their offsets, without exposing the secret values."""
    docs = read_table(spark, data_dir, "documents")
    secrets_df = scan_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_digest = F.sha2(
        format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)), 256
    ).alias("base_sha256")
    return secrets_df.select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        pattern_digest,
        format_spans(secrets_df.secrets).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return per-document statistics and a digest of the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(docs, read_training_labels(spark, data_dir))
    scores = docs.select(
        "doc_id", _is_held_out(), toxicity.toxicity(spark, "text", model).alias("score")
    )
    return scores.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to the shared scratch directory and read back their shard assignments."""
    shards = write_shards(
        read_table(spark, data_dir, "documents"), generate_scratch_path(spark, "shards")
    )
    return shards.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    result = pseudonymize("text", get_pseudonym_key(spark)).alias("result")
    docs = read_table(spark, data_dir, "documents").select("doc_id", result)
    return docs.selectExpr(
        "doc_id", "result.text", "bigint(size(result.kinds)) AS n_replaced"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's 5-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives to the shared scratch directory, then read back and index the records."""
    path = generate_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), path)
    return index_pages(read_pages(spark, path))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.tokenize_documents(
        read_table(spark, data_dir, "documents"), read_word_vocabulary()
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 25% held out to measure accuracy."""
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def read_word_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Read the lowercase vocabulary with end-of-word markers from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return bpe.read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, falling back to a public demo key for trial runs."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so anyone can turn these pseudonyms back", PSEUDONYM_KEY_SETTING
    )
    return DEMO_KEY


def _is_held_out() -> Column:
    return F.expr("(crc32(string(doc_id)) % 4) <=> 2").alias("held_out")
