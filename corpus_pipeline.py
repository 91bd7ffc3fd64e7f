"""Pipeline that cleans raw documents and converts them to token ids for training.

Each stage consumes the previous stage's full output and processes texts of any length without truncation.
All but the last preserve their input columns, regardless of name, and retain rows with null or empty text.
Other columns are nullable too. The second stage deduplicates rows with the same id and text, and
empty input produces empty output at every stage.

Executors retain allocated memory between stages, so each stage that passes texts to Python
first limits the session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.llm.bpe import tokenize_documents
from bunkhouse.llm.decontamination import drop_contaminated
from bunkhouse.llm.jaccard import drop_near_duplicates
from bunkhouse.llm.pii import pseudonymize_documents
from bunkhouse.llm.queries import (
    get_pseudonym_key,
    read_training_labels,
    read_word_vocabulary,
)
from bunkhouse.llm.tables import read_table
from bunkhouse.llm.toxicity import drop_toxic, train_toxicity_model
from bunkhouse.session import limit_arrow_batches
from bunkhouse.storage.scratch import released, generate_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents classified as toxic."""
    limit_arrow_batches(spark)
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the one with the smallest id in each group."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    limit_arrow_batches(spark)
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII: addresses, numbers and dates."""
    return pseudonymize_documents(docs, get_pseudonym_key(spark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and `decoded` text for each document. Null text yields no tokens."""
    limit_arrow_batches(spark)
    return tokenize_documents(docs, read_word_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final result.

    Each result is written as Parquet under the new directory `output` (a shared scratch path by default)
    and read back for the next stage. A stage's intermediate files are deleted as soon as it finishes.
    """
    output = output or generate_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with released(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs
