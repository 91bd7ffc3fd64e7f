"""Test helpers for synthetic text, small corpora and brute-force shingling."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bunkhouse.llm.tables import SCHEMAS
from tests.support import arrow_table, to_multiset, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size count hash bytes slot bucket block node data spans score matches digest payload length version "
    "text_id component features toxic place"
).split()


def make_documents(spark, rows):
    """Build a DataFrame from (id, text) tuples or texts numbered from 0, adding columns to test name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_words(num_words, seed):
    rng = Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def replace_random_words(text, num_edits, seed):
    """Return `text` with `num_edits` of its words replaced by random words."""
    words = text.split(" ")
    for i, word in zip(
        Random(seed).sample(range(len(words)), num_edits),
        random_words(num_edits, f"edit {seed}"),
    ):
        words[i] = word
    return " ".join(words)


def shingle_set(text, width, token_pattern=r"[^\x20\x09-\x0D]+"):
    tokens = re.findall(
        token_pattern,
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def write_corpus(corpus_dir, **tables):
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def read_table_rows(corpus_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_equals_sql(actual_df, sql, corpus_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())
