"""Detect credentials in text using known patterns and a randomness model."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bunkhouse.llm.arrays import map_slices
from bunkhouse.llm.markov import ALPHABET, RandomnessModel

# Maps each kind to a regex that captures the secret in group 1, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

SAMPLE_DOCUMENTS = 4000

_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint, score: double>>"
# An equals sign is padding at the end of an encoded value. Anywhere else it separates tokens.
_TOKEN_CHARACTER = f"[{re.escape(ALPHABET.replace('=', ''))}]"


class _Span(NamedTuple):
    """The location of a candidate secret. Sorts by start offset, then by kind index."""

    start: int
    kind: int
    end: int
    secret_start: int


def find_secret_spans(
    text: Column | str,
    model: RandomnessModel,
    min_length: int = 16,
    threshold: float = 0.5,
) -> Column:
    """Return the secrets in `text` as structs of `kind`, `start`, exclusive `end`, `secret_start` and model `score`.

    Offsets are zero-based and count code points. An assignment's span starts at the key name, and its value at
    `secret_start`. Spans are sorted by start, then by kind in `SECRET_PATTERNS` order. Each pattern is matched
    independently, leftmost first and without overlaps, and its matches are reported regardless of score. Any other
    token of at least `min_length` characters that scores above `threshold` is reported with kind `random`.
    """
    patterns = [
        (re.compile(pattern, re.ASCII), min_chars)
        for pattern, min_chars in SECRET_PATTERNS.values()
    ]
    token_pattern = re.compile(f"{_TOKEN_CHARACTER}{{{min_length:d},}}={{0,2}}")

    def find_candidates(content: str) -> Iterator[_Span]:
        pattern_spans = sorted(
            _Span(match.start(), kind, match.end(), match.start(1))
            for kind, (pattern, min_chars) in enumerate(patterns)
            for match in pattern.finditer(content)
            if len(match[1]) >= min_chars
        )
        yield from pattern_spans
        running_max_end = [0, *accumulate((span.end for span in pattern_spans), max)]
        for match in token_pattern.finditer(content):
            if (
                running_max_end[bisect_left(pattern_spans, (match.end(),))]
                <= match.start()
            ):
                yield _Span(
                    match.start(), _KINDS.index(RANDOM_KIND), match.end(), match.start()
                )

    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        contents = texts.fill_null("").to_pylist()
        candidates = [
            (row, span)
            for row, content in enumerate(contents)
            for span in sorted(find_candidates(content))
        ]
        secrets = pa.array(
            [contents[row][span.secret_start : span.end] for row, span in candidates],
            pa.string(),
        )
        spans = [[] for _ in contents]
        for (row, span), score in zip(
            candidates, np.round(model.score(secrets), 4).tolist()
        ):
            if _KINDS[span.kind] != RANDOM_KIND or score > threshold:
                spans[row].append(
                    span._asdict() | {"kind": _KINDS[span.kind], "score": score}
                )
        return pa.array(spans, arrow_type)

    arrow_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))
    return map_slices(F.make_valid_utf8(text), scan_for_secrets, _SPANS_SCHEMA)


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each row's full `text` with `find_secret_spans`, returning `doc_id` and the spans as `secrets`.

    Other columns are ignored, ids may be null or duplicated, and `docs` may be empty. Null or empty text
    has no spans, and invalid UTF-8 bytes are treated as replacement characters.
    """
    return docs.select(
        "doc_id",
        find_secret_spans("text", model, min_length, threshold).alias("secrets"),
    )


def generate_training_samples(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate labelled training strings from an unlabelled corpus.

    Uses the distinct texts of about `sample_documents` rows, sampled by hash. Negative samples are corpus
    words joined in common identifier styles, so the model learns the corpus's languages. Positive (random)
    samples are secrets that match known patterns, plus hashes in encodings commonly used for keys.
    """
    n_buckets = max(1, docs.count() // sample_documents)
    texts = (
        docs.where(F.pmod(F.xxhash64("text"), F.lit(n_buckets)) == 0)
        .select("text")
        .distinct()
    )

    def extract_matches(pattern: str, group: int) -> DataFrame:
        return texts.select(
            F.explode(F.regexp_extract_all("text", F.lit(pattern), group)).alias("text")
        )

    phrases = extract_matches(r"[A-Za-z]{1,30}+(?: [A-Za-z]{1,30}+){2}(?![0-9])", 0)
    digest = F.sha2("text", 256)
    negatives = phrases.select(
        _choose_by_hash(digest, _identifier_variants(F.col("text"))).alias("text")
    )
    positives = phrases.select(
        _choose_by_hash(digest, _digest_encodings(digest)).alias("text")
    )
    for kind in ("access", "hex"):
        positives = positives.unionByName(extract_matches(SECRET_PATTERNS[kind][0], 1))
    return negatives.withColumn("is_random", F.lit(False)).unionByName(
        positives.withColumn("is_random", F.lit(True))
    )


def _identifier_variants(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    lower = F.lower(phrase)
    suffix = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    lowercase = [join_words(lower, separator) for separator in ("", "_", "-", "/")]
    capitalized = [
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), "_"),
        join_words(F.upper(phrase), ""),
    ]
    return [
        *lowercase,
        *capitalized,
        F.concat(join_words(lower, "_"), F.lit("_"), suffix),
        F.concat(capitalized[0], suffix),
    ]


def _digest_encodings(digest: Column) -> list[Column]:
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/=", "")
    hexadecimal = F.left(digest, F.lit(32))
    url_safe = F.translate(base64, "+/=", "-_")
    return [
        hexadecimal,
        F.upper(hexadecimal),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    ]


def _choose_by_hash(seed: Column, choices: list[Column]) -> Column:
    return F.get(F.array(*choices), F.pmod(F.hash(seed), F.lit(len(choices))))
