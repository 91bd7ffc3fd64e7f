"""Test column expressions against handwritten cases and the pure Python reference model."""

import json
import unicodedata
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from bunkhouse.functions.ages import age_in_years, round_to_integer
from bunkhouse.functions.domains import to_bigint, to_bounded_text, to_datetime, to_sex
from bunkhouse.functions.names import name_key
from bunkhouse.functions.strict_json import parse_objects
from bunkhouse.functions.text import format_count, xml_text
from tests import model
from tests.support import NUMBERS, make_df


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression and maps each input value to its result."""

    def evaluate_expression(expression, values, column_type="string"):
        df = make_df(spark, [(value,) for value in values], f"value {column_type}")
        return dict(
            zip(
                values,
                (
                    result
                    for (result,) in df.select(expression(F.col("value"))).collect()
                ),
            )
        )

    return evaluate_expression


def test_age_accounts_for_time_of_day_and_truncates_toward_zero(evaluate):
    expected = {
        datetime(2000, 12, 18): 21,
        datetime(2000, 12, 18, 0, 0, 1): 20,
        datetime(2000, 12, 17, 23, 59, 59): 21,
        datetime(2022, 12, 17, 23, 59, 59): 0,
        datetime(2022, 12, 18): -1,
        None: None,
    }
    assert (
        evaluate(
            lambda birthday: age_in_years(birthday, date(2021, 12, 18)),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


@pytest.mark.parametrize(
    "as_of", [date(2021, 2, 28), date(2021, 3, 1), date(2020, 2, 29), date(2000, 1, 1)]
)
def test_age_matches_reference_model(evaluate, as_of):
    birthdays = [
        datetime(year, 1, 1) + timedelta(days=day, seconds=second)
        for year, day, second in product(
            (1000, 2000, 2017, 2024, 9998), range(366), (0, 1, 86_399)
        )
    ]
    ages = evaluate(
        lambda birthday: age_in_years(birthday, as_of), birthdays, "timestamp_ntz"
    )
    assert ages == {birthday: model.age(birthday, as_of) for birthday in birthdays}


def test_round_to_integer_rounds_half_away_from_zero(evaluate):
    expected = {
        20.5: 21,
        21.5: 22,
        20.499999: 20,
        -0.5: -1,
        -1.5: -2,
        -0.499999: 0,
        0.0: 0,
        None: None,
    }
    assert evaluate(round_to_integer, expected, "double") == expected


def test_format_count_adds_thousands_separators(evaluate):
    expected = {0: "0", 999: "999", 1234: "1,234", 2**53 + 1: "9,007,199,254,740,993"}
    assert evaluate(format_count, expected, "bigint") == expected


def test_to_bigint_accepts_only_plain_64_bit_integers(evaluate):
    valid = {
        "7": 7,
        "-0": 0,
        "0" * 30 + "7": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        "-",
        "+7",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e3",
        "7L",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        str(2**63),
        None,
    ]
    assert evaluate(to_bigint, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_to_bounded_text_counts_code_points_and_never_trims(evaluate):
    expected = {
        "": "",
        "🏠" * 3: "🏠" * 3,
        " a ": " a ",
        "abc ": None,
        "abe\N{COMBINING ACUTE ACCENT}": None,
    }
    assert evaluate(lambda text: to_bounded_text(text, 3), expected) == expected


def test_to_sex_accepts_single_letter_codes_in_either_case(evaluate):
    expected = {
        "M": "M",
        "m": "M",
        "F": "F",
        "f": "F",
        "": None,
        "F ": None,
        "male": None,
        None: None,
    }
    assert evaluate(to_sex, expected) == expected


def test_to_datetime_matches_reference_model(evaluate):
    dates = [
        "2000-02-29",
        "1900-02-29",
        "2011-04-31",
        "2011-13-01",
        "0000-00-00",
        "0999-12-31",
        "1000-01-01",
    ]
    dates += [
        "9999-12-31",
        "1582-10-10",
        "2017-10-15",
        "2011",
        "2011-1-1",
        " 2011-01-01",
        "+2011-01-01",
        "",
    ]
    times = [
        "",
        "T",
        " ",
        "\n",
        "T00:00:00",
        " 23:59:59",
        "t10:00:00",
        "T24:00:00",
        "T23:60:00",
        "T23:59:60",
        "T10:00",
    ]
    suffixes = [
        "",
        ".",
        ".4",
        ".5",
        ".499999",
        ".999999",
        ".1234567",
        "Z",
        "+01:00",
        " ",
    ]
    texts = list(map("".join, product(dates, times, suffixes)))
    assert evaluate(to_datetime, texts) == {
        text: model.to_datetime(text) for text in texts
    }


def test_name_key_ignores_only_case_and_accents(evaluate):
    equivalence_classes = [
        {"cafe", "CAFE", "Café", "CAFÉ", "cafe\N{COMBINING ACUTE ACCENT}"},
        {"Việt", "VIET", "Vie\N{COMBINING DOT BELOW}\N{COMBINING CIRCUMFLEX ACCENT}t"},
        {"ΟΔΟΣ", "οδός", "οδοσ"},
        {"Ёлка", "ЕЛКА"},
        {"İz", "iz"},
        *(
            {name, unicodedata.normalize("NFD", name)}
            for name in ("آ", "한", "a≠b", "\N{DEVANAGARI LETTER QA}")
        ),
        *({name} for name in ("ılık", "ilik")),
        *(
            {name}
            for name in (
                "",
                " ",
                "cafe ",
                "ca-fe",
                "ca fe",
                "ca\N{NO-BREAK SPACE}fe",
                "ca\x01fe",
            )
        ),
        *({name} for name in (None, "NO NAME", "🏠", "🏡", "北", "कु", "कू")),
    ]
    names_by_key = {}
    for name, key in evaluate(
        name_key, [name for names in equivalence_classes for name in names]
    ).items():
        names_by_key.setdefault(key, set()).add(name)
    assert list(names_by_key.values()) == equivalence_classes


def test_name_key_matches_reference_model_for_all_characters_in_nfc_and_nfd(evaluate):
    characters = [
        c
        for c in map(chr, range(0x110000))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    forms = {
        c: {c, unicodedata.normalize("NFC", c), unicodedata.normalize("NFD", c)}
        for c in characters
    }
    keys = evaluate(name_key, sorted(set().union(*forms.values())))
    assert [
        c
        for c in characters
        if {keys[form] for form in forms[c]} != {model.name_key(c)}
    ] == []


def test_xml_text_renders_null_as_none_and_replaces_invalid_characters(evaluate):
    expected = {
        None: "None",
        "a\x00b": "a\N{REPLACEMENT CHARACTER}b",
        "\t\n\r🏠": "\t\n\r🏠",
    }
    assert evaluate(xml_text, expected) == expected


def parse_with_spark_and_model(evaluate, texts):
    def parse_with_model(text):
        try:
            return model.parse(text, model.ROOM_FIELDS)
        except model.Refused:
            return None

    spark_results = evaluate(lambda _: parse_objects("value", model.ROOM_FIELDS), texts)
    return spark_results, {text: parse_with_model(text) for text in texts}


def test_parse_objects_accepts_only_one_valid_json_array_of_objects(evaluate):
    # The malformed JSON is synthetic test data.
    texts = [
        "[]",
        " [ ]\n",
        "[{}]",
        '[{"id":1,"id":null,"name":true}]',
        '[{"ID":1,"name":{"id": [1]}}]',
    ]
    texts += [
        "",
        "null",
        "[null]",
        "[1]",
        "[[]]",
        '[""]',
        "{}",
        "{}\n{}",
        "[{},]",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
    ]
    texts += [
        "[{}]]}",
        "[{'id':1}]",
        '[{"id":01}]',
        '[{"x":NaN}]',
        '[{"name":"a\n}]',
        "\N{BYTE ORDER MARK}[]",
        None,
    ]
    spark_results, model_results = parse_with_spark_and_model(evaluate, texts)
    assert spark_results == model_results
    assert sum(records is not None for records in spark_results.values()) == 5


def test_parse_objects_preserves_number_literals_and_rejects_malformed_ones(evaluate):
    # The malformed numbers are synthetic test data.
    valid_values = [*NUMBERS, '[1.10,{"a":-0,"b":"2.50"}]', '"\\", 1.50]"']
    malformed_values = [
        "01",
        "01.5",
        "-",
        "1.",
        ".5",
        "+1.5",
        "1e",
        "1.5.5",
        "1.5 2",
        "{1.5:2}",
        "{1:2}",
        "1e3x",
        "--1",
        "1-0",
    ]
    texts = [
        f'[{{"id": 7, "name": {value}, "x": 2.0}}]'
        for value in [*valid_values, *malformed_values]
    ]
    spark_results, model_results = parse_with_spark_and_model(evaluate, texts)
    assert spark_results == model_results
    assert [spark_results[text][0].name for text in texts[: len(NUMBERS)]] == NUMBERS
    assert not any(spark_results[text] for text in texts[len(valid_values) :])


def test_parse_objects_matches_reference_model_on_fuzzed_json(evaluate):
    # The JSON and its random mutations are synthetic test data.
    valid_json = json.dumps(
        [
            {"id": 1, "name": 'a"b', "x": [{"y": None}]},
            {"name": {"k": [2, -1.5]}, "id": 3e-7},
        ],
        indent=0,
    )
    rng, texts = Random(3), []
    for _ in range(4000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                ["", "", *'[]{},:"\\\n\t70.- ']
            )
        texts.append("".join(chars))
    spark_results, model_results = parse_with_spark_and_model(evaluate, texts)
    assert spark_results == model_results
