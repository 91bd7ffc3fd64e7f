"""Test pseudonymization with round trips and independent validators. All personal data is synthetic."""

import ipaddress
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from bunkhouse.llm.feistel import FeistelCipher
from bunkhouse.llm.pii import pseudonymize, pseudonymize_documents
from tests.llm.support import make_documents, random_text
from tests.support import to_multiset, final_plan, make_df, collect_tuples

KEY = "a key made up for the tests"


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value):
    return (
        int("".join(str(int(c, 36)) for c in (value[4:] + value[:4]).replace(" ", "")))
        % 97
        == 1
    )


def day_of(value):
    return datetime.strptime(
        value,
        "%m/%d/%Y" if "/" in value else "%d.%m.%Y" if "." in value else "%Y-%m-%d",
    )


def format_mask(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def run_pii_replacement(spark, texts, key=KEY, inverse=False):
    results_by_id = dict(
        collect_tuples(
            make_documents(spark, texts).select(
                "doc_id", pseudonymize("text", key, inverse)
            )
        )
    )
    return [results_by_id[doc_id] for doc_id in range(len(texts))]


VALID = [
    (
        "card",
        passes_luhn,
        [
            "4111111111111111",
            "4111 1111 1111 1111",
            "5500-0000-0000-0004",
            "3782 822463 10005",
        ],
    ),
    ("iban", passes_mod_97, ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]),
    (
        "ssn",
        re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch,
        ["665-01-0001", "667-99-9999"],
    ),
    (
        "phone",
        re.compile(r"([2-9]\d\d\D*){2}\d{4}$").search,
        ["+1 (988) 555-2485", "988.555.2485", "+19885552485"],
    ),
    (
        "phone",
        re.compile(r"\+4[49]").match,
        ["+44 20 7946 0958", "+44 (20) 7946-0958", "+4930901820"],
    ),
    ("ip_address", ipaddress.IPv4Address, ["0.0.0.0", "192.0.2.17", "255.255.255.255"]),
    (
        "date",
        day_of,
        ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
    ),
    (
        "email",
        re.compile(r".+@.+\.(com|org)").fullmatch,
        ["Ana.Vel+7@mail8.example.com", "a@b.org"],
    ),
]


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    cases = [
        (kind, is_valid, value) for kind, is_valid, values in VALID for value in values
    ]
    texts = [f"é ({value})." for _, _, value in cases]
    results = run_pii_replacement(spark, texts)
    for (kind, is_valid, value), (text, kinds) in zip(cases, results):
        pseudonym = text.removeprefix("é (").removesuffix(").")
        assert kinds == [kind]
        assert pseudonym != value
        assert is_valid(pseudonym)
        assert kind == "ip_address" or format_mask(pseudonym) == format_mask(value)
    assert [
        result.text
        for result in run_pii_replacement(
            spark, [text for text, _ in results], inverse=True
        )
    ] == texts


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_key(
    spark,
):
    texts = [
        "4111111111111111|(988) 555-2485|Bo@x.org|2024-02-29",
        "4111 1111 1111 1111|988-555-2485|bo@X.org|29.02.2024",
    ]
    first, second = (
        result.text.split("|") for result in run_pii_replacement(spark, texts)
    )
    assert (
        re.sub(r"\W", "", "".join(first[:3])).lower()
        == re.sub(r"\W", "", "".join(second[:3])).lower()
    )
    assert day_of(first[3]) == day_of(second[3])
    assert not set(first) & set(
        run_pii_replacement(spark, texts, key="another")[0].text.split("|")
    )


def test_iban_match_excludes_trailing_uppercase_letters_and_digits(spark):
    ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES91 2100 0418 4502 0005 1332",
    ]
    suffixes = ["", " BIC", " EUR 20", " 2024"]
    results = iter(
        run_pii_replacement(
            spark, [iban + suffix for iban in ibans for suffix in suffixes]
        )
    )
    for iban in ibans:
        texts = [next(results).text for _ in suffixes]
        assert texts[0] != iban
        assert passes_mod_97(texts[0])
        assert texts == [texts[0] + suffix for suffix in suffixes]


def test_unambiguous_day_first_dates_stay_day_first_and_round_trip(spark):
    dates = [
        f"{day}/{month:02d}/2024" for month in range(1, 13) for day in range(13, 30)
    ]
    [(text, kinds)] = run_pii_replacement(spark, [" ".join([*dates, "31/04/2024"])])
    *pseudonyms, invalid_date = text.split(" ")
    assert (kinds, invalid_date) == (["date"] * len(dates), "31/04/2024")
    assert all(
        datetime.strptime(new, "%d/%m/%Y").day > 12 and new != old
        for new, old in zip(pseudonyms, dates)
    )
    assert (
        run_pii_replacement(spark, [text], inverse=True)[0].text.split(" ")[:-1]
        == dates
    )


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "DE88370400440532013000",
        "666-12-3456",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
        "4.0",
    ]
    texts += [
        "x4111111111111111",
        "123-555-0100",
        "@home",
        "",
        None,
        "7" * 200_000,
        "a." * 100_000 + "@",
    ]
    assert [tuple(result) for result in run_pii_replacement(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_detects_adjacent_values_at_end_of_long_text(spark):
    prefix = random_text(50_000, 1)
    values = "+1 (836) 555-9331 4111111111111111 53.121.55.90 k.7@example.com 2001-05-06T07:08"
    [(text, kinds)] = run_pii_replacement(spark, [f"{prefix} {values}"])
    assert kinds == ["phone", "card", "ip_address", "email", "date"]
    assert text.startswith(prefix)
    assert text.endswith("T07:08")


@pytest.mark.parametrize("radices", [[7], [3, 17], [4, 5, 6]])
def test_feistel_cipher_is_an_invertible_permutation_of_its_domain(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    df = make_df(spark, [(digits,) for digits in domain], "digits array<int>")
    encrypted_col = FeistelCipher(KEY).permute(F.col("digits"), F.lit(radices), "tweak")
    encrypted, decrypted = zip(
        *collect_tuples(
            df.select(
                encrypted_col,
                FeistelCipher(KEY, inverse=True).permute(
                    encrypted_col, F.lit(radices), "tweak"
                ),
            )
        )
    )
    assert sorted(encrypted) == domain == list(decrypted)


def test_pseudonymize_documents_preserves_rows_and_schema_without_python_udfs(spark):
    rows = [(1, "at 1.1.1.1"), (1, "at 1.1.1.1"), (None, None), (2, "")]
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.zeroifnull(F.length("text")).cast("bigint")
    )
    result_df = pseudonymize_documents(docs, KEY)
    [(expected_text, _)] = run_pii_replacement(spark, ["at 1.1.1.1"])
    assert result_df.dtypes == docs.dtypes
    assert to_multiset(result_df, "doc_id", "text", "n_chars") == to_multiset(
        [(1, expected_text, len(expected_text))] * 2 + [(None, None, 0), (2, "", 0)]
    )
    assert not re.search("Python|Pandas|InArrow", final_plan(result_df))
