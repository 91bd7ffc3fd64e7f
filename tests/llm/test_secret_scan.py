"""Test secret scanning. All credentials are synthetic."""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
import pytest

from bunkhouse.llm.markov import train_randomness_model
from bunkhouse.llm.secret_scan import generate_training_samples, scan_secrets
from tests.llm.support import make_documents
from tests.support import to_multiset, make_df, collect_tuples

VOCABULARY = """account address answer before between buffer build change client column connection count create current
default delete document element error event factory field filter format handler header index input item length limit
list manager message method name number object option order output parent partition path reader record request response
result server service session setting source start state stream string table target thread time update user value
window with worker writer""".split()

PLAIN_FORMS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    corpus = make_documents(
        spark,
        [None, "", *(" ".join(rng.choices(VOCABULARY, k=200)) for _ in range(200))],
    )
    return train_randomness_model(generate_training_samples(corpus))


def detect_spans(spark, model, texts):
    spans_by_id = dict(
        collect_tuples(scan_secrets(make_documents(spark, texts), model))
    )
    return [[span[:3] for span in spans_by_id[doc_id]] for doc_id in range(len(texts))]


def test_model_distinguishes_unseen_keys_from_unseen_identifiers(model):
    rng = Random(2)
    alphabets = [
        ascii_letters + digits,
        ascii_uppercase + digits,
        "0123456789abcdef",
        ascii_letters + digits + "+/",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 60)))
        for alphabet in alphabets * 250
    ]
    styles = [
        "_".join,
        "-".join,
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "_".join(parts).upper(),
    ]
    identifiers = [
        style(rng.sample(VOCABULARY, 4)) + rng.choice(["", "2"])
        for style in styles * 250
    ]
    assert (model.score(pa.array(keys)) > 0.5).mean() > 0.99
    assert (model.score(pa.array(identifiers)) > 0.5).mean() < 0.01


def test_model_detects_standalone_keys_without_suppressing_pattern_matches(
    spark, model
):
    text = "é🏠 x7Kq9ZpL2vRt8WmB4nYc session_manager_factory password: 'username' token=Zq8xV2kP9wLm4RtY7bNc"
    spans = [
        span[:4]
        for span in scan_secrets(make_documents(spark, [text]), model).first().secrets
    ]
    assert spans == [
        ("random", 3, 23, 3),
        ("assign", 48, 67, 59),
        ("assign", 69, 95, 75),
    ]


def test_pattern_detection_matches_reference_regexes(spark, model):
    rng = Random(3)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
    ]
    fragments += [
        "\n",
        "AKIA",
        "🏠",
        "0123456789abcdef",
        "abcdef1",
        "ABCDEF123456",
        "=",
        "token=",
    ]
    texts = [
        None,
        "",
        "a" * 300_000,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)),
    ]
    for text, spans in zip(texts, detect_spans(spark, model, texts)):
        expected = [
            (kind, *match.span())
            for kind, pattern, group, min_length in PLAIN_FORMS
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        assert [span for span in spans if span[0] != "random"] == sorted(
            expected, key=lambda span: span[1]
        )


def test_scans_rows_with_null_or_duplicate_ids(spark, model):
    rows = [
        (None, "secret=abcdefgh"),
        (1, "secret=abcdefgh"),
        (1, "secret=abcdefgh"),
        (1, "secret=abcdefg"),
    ]
    counts_df = scan_secrets(make_documents(spark, rows), model).selectExpr(
        "doc_id", "size(secrets)"
    )
    assert to_multiset(counts_df) == to_multiset([(None, 1), (1, 1), (1, 1), (1, 0)])


def test_handles_invalid_utf8(spark, model):
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'FF'), 'token=abcdefgh') AS text"
    )
    assert [span[:3] for span in scan_secrets(docs, model).first().secrets] == [
        ("assign", 1, 15)
    ]


def test_model_scores_zero_without_valid_training_samples(spark):
    untrained_model = train_randomness_model(
        make_df(spark, [(None, True), ("x", None)], "text string, is_random boolean")
    )
    assert untrained_model.score(
        pa.array(["x7Kq9ZpL2vRt8WmB4nYc", "", None])
    ).tolist() == [0, 0, 0]
