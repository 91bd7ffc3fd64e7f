"""Format-preserving PII pseudonymization using only native Spark expressions.

Each value is validated, encoded as a number in its format's domain, permuted under a key and rendered
in its original layout. Pseudonyms therefore pass the same validation and are deterministic across
documents and runs. Distinct values stay distinct, and no lookup table is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.feistel import FeistelCipher, let

type Permute = Callable[[Column, Column], Column]

# The product of these two radices equals the number of days in the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# About 40% of dates fall before the 13th, so cycle walking exhausts this limit with probability around 10^-25.
_MAX_CYCLE_WALK_STEPS = 64

# Countries whose IBANs end in a full group of four, by length. Only the length distinguishes it from a following word.
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A format for one `kind` of PII. `pseudonym` returns null if a match of `pattern` fails validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Permute], Column]


def pseudonymize(text: Column | str, key: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymized `text` and the `kinds` of the replaced values, in order.

    Null text stays null, with empty `kinds`. Set `inverse` to restore values pseudonymized with the same `key`.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    cipher = FeistelCipher(key, inverse)

    def build_replacement(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            permute = partial(cipher.permute, tweak=pii_format.kind)
            candidate = F.struct(
                pii_format.pseudonym(value, permute).alias("text"),
                F.lit(pii_format.kind).alias("kind"),
            )
            return F.when(value.rlike(rf"\A(?:{pii_format.pattern})\z"), candidate)

        unchanged = F.struct(
            value.alias("text"), F.lit(None).cast("string").alias("kind")
        )
        candidate = F.coalesce(*map(try_format, PII_FORMATS))
        return let(
            candidate,
            lambda result: F.when(F.isnotnull(result["text"]), result).otherwise(
                unchanged
            ),
        )

    def apply_replacements(replacements: Column) -> Column:
        replaced = F.when(
            F.size(replacements) > 0,
            _interleave(F.split(text, _PII_PATTERN), replacements["text"]),
        ).otherwise(text)
        kinds = F.coalesce(
            F.array_compact(replacements["kind"]), F.array().cast("array<string>")
        )
        return F.struct(replaced.alias("text"), kinds.alias("kinds"))

    text = F.col(text) if isinstance(text, str) else text
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(_PII_PATTERN), 0)
    )
    return let(F.transform(matches, build_replacement), apply_replacements)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize the `text` column of `docs` and adjust `n_chars`, if present, by the change in length.

    Null and empty texts, null ids, duplicate rows and all other columns are preserved. Empty input stays empty.
    """
    pseudonymized_df = docs.select(
        F.struct("*").alias("row"), pseudonymize("text", key)["text"].alias("text")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.col("row.n_chars")
            + F.zeroifnull(F.length("text") - F.length("row.text")),
        )
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """Map letters to letters and digits to digits, preserving case, punctuation and the top-level domain."""
    alphabet = F.lit(digits + ascii_lowercase)
    prefix = F.regexp_replace(value, r"\.[A-Za-z]+\z", "")
    tld = F.regexp_substr(value, F.lit(r"\.[A-Za-z]+\z"))

    def decode_char(original: Column, index: Column) -> Column:
        char = F.substr(
            alphabet, index + F.when(original > "9", 11).otherwise(1), F.lit(1)
        )
        return F.when(original == F.lower(original), char).otherwise(F.upper(char))

    def permute_chars(chars: Column) -> Column:
        indices = F.transform(
            chars,
            lambda c: F.conv(c, 36, 10).cast("int") - F.when(c > "9", 10).otherwise(0),
        )
        radices = F.transform(chars, lambda c: F.when(c > "9", 26).otherwise(10))
        return _interleave(
            F.split(prefix, "[A-Za-z0-9]"),
            F.zip_with(chars, permute(indices, radices), decode_char),
        )

    return F.concat(
        let(F.regexp_extract_all(prefix, F.lit("[A-Za-z0-9]"), 0), permute_chars), tld
    )


def _pseudonymize_iban(value: Column, permute: Permute) -> Column:
    """Permute the account digits and recompute the two check digits, preserving letters."""

    def mod97(iban: Column) -> Column:
        rotated = F.regexp_replace(iban, r"\A(.{4})(.*)", "$2$1")
        numbers = F.transform(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0),
            lambda c: F.conv(c, 36, 10).cast("int"),
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )

    def with_check_digits(account: Column) -> Column:
        country = F.left(value, F.lit(2))
        return F.format_string(
            "%s%02d%s",
            country,
            98 - mod97(F.concat(country, F.lit("00"), account)),
            account,
        )

    account = F.substr(value, F.lit(5))
    is_valid = (F.length(F.replace(value, F.lit(" "))) >= 15) & (
        with_check_digits(account) == value
    )
    return F.when(
        is_valid,
        let(
            _replace_digits(
                account, _permute_decimal(_extract_digits(account), permute)
            ),
            with_check_digits,
        ),
    )


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Permute a card number, preserving the first (network) digit and recomputing the Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        doubled = F.transform(
            F.reverse(payload),
            lambda digit, i: F.when(i % 2 == 0, 2 * digit).otherwise(digit),
        )
        total = F.aggregate(
            doubled,
            F.expr("0L"),
            lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n),
        )
        return F.array_append(payload, F.pmod(-total, F.lit(10)))

    def permute_digits(card_digits: Column) -> Column:
        payload = F.slice(card_digits, 1, F.size(card_digits) - 1)
        permuted = F.concat(
            F.slice(payload, 1, 1),
            _permute_decimal(F.slice(payload, 2, F.size(payload)), permute),
        )
        return F.when(
            with_check_digit(payload) == card_digits,
            _replace_digits(value, let(permuted, with_check_digit)),
        )

    return let(_extract_digits(value), permute_digits)


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Permute an SSN within the valid ranges: area 001 to 899 except 666, and nonzero group and serial."""

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] > 664).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )
    permuted = permute(
        F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1),
        _array(898, 99, 9999),
    )
    return let(permuted, format_ssn)


def _pseudonymize_north_american_phone(value: Column, permute: Permute) -> Column:
    """Permute a phone number, preserving any country code. The area code and exchange never start with 0 or 1."""
    min_digits = _array(2, 0, 0, 2, 0, 0, 0, 0, 0, 0)

    def permute_digits(phone_digits: Column) -> Column:
        zero_based = F.zip_with(
            F.slice(phone_digits, -10, 10),
            min_digits,
            lambda digit, minimum: digit - minimum,
        )
        permuted = permute(
            zero_based, F.transform(min_digits, lambda minimum: 10 - minimum)
        )
        new_digits = F.zip_with(
            permuted, min_digits, lambda digit, minimum: digit + minimum
        )
        return _replace_digits(
            value,
            F.concat(F.slice(phone_digits, 1, F.size(phone_digits) - 10), new_digits),
        )

    return let(_extract_digits(value), permute_digits)


def _pseudonymize_international_phone(value: Column, permute: Permute) -> Column:
    """Permute a phone number, preserving the first two digits, which identify the country or region."""
    phone_digits = _extract_digits(value)
    return _replace_digits(
        value,
        F.concat(
            F.slice(phone_digits, 1, 2),
            _permute_decimal(F.slice(phone_digits, 3, 15), permute),
        ),
    )


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    return F.array_join(
        permute(F.split(value, r"\."), _array(256, 256, 256, 256)).cast(
            "array<string>"
        ),
        ".",
    )


def _pseudonymize_date(
    layout: str, value: Column, permute: Permute, least_day: int = 1
) -> Column:
    """Map a date to a valid date, consistently across layouts. `y`, `m` and `d` mark the fields in `layout`.

    If a layout is only recognized when the day of the month is at least `least_day`, its pseudonym must
    meet that bound too. A result with an earlier day is permuted again until it does (cycle walking).
    """
    fields = {"yyyy": (F.year, "%04d"), "mm": (F.month, "%02d"), "dd": (F.day, "%02d")}
    year, month, day = (
        F.substring(value, layout.index(name) + 1, len(name)) for name in fields
    )
    original = F.concat_ws("-", year, month, day).try_cast("date")
    radix = _DAY_RADICES[1]

    def cycle_walk_step(current: Column, step_index: Column) -> Column:
        days = F.datediff(current, F.lit(_FIRST_DAY))
        permuted = permute(
            F.array(F.floor(days / radix), days % radix), _array(*_DAY_RADICES)
        )
        next_date = let(
            permuted,
            lambda parts: F.date_add(
                F.lit(_FIRST_DAY), (parts[0] * radix + parts[1]).cast("int")
            ),
        )
        return F.when(
            (step_index > 0) & (F.day(current) >= least_day), current
        ).otherwise(next_date)

    def format_date(new_date: Column) -> Column:
        template = reduce(
            lambda acc, name: acc.replace(name, fields[name][1]), fields, layout
        )
        return F.format_string(
            template,
            *(fields[name][0](new_date) for name in sorted(fields, key=layout.index)),
        )

    steps = F.sequence(
        F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS - 1 if least_day > 1 else 0)
    )
    return F.when(
        F.isnotnull(original),
        F.aggregate(steps, original, cycle_walk_step, format_date),
    )


def _array(*numbers: int) -> Column:
    return F.lit(list(numbers))


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<bigint>")


def _permute_decimal(decimal_digits: Column, permute: Permute) -> Column:
    return permute(decimal_digits, F.array_repeat(F.lit(10), F.size(decimal_digits)))


def _replace_digits(value: Column, new_digits: Column) -> Column:
    """Replace the digits in `value` with `new_digits`, preserving all other characters."""
    return _interleave(F.split(value, "[0-9]"), new_digits.cast("array<string>"))


def _interleave(separators: Column, items: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators, items, lambda separator, item: F.concat_ws("", separator, item)
        ),
        "",
    )


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_IBAN_PATTERNS = [
    *(
        rf"(?:{countries})\d\d(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    ),
    r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
]

# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban", rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})", _pseudonymize_iban
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}|\+1 ?[2-9]\d\d[2-9]\d{6}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:(?:[ -]?\d){7,14}|\d{0,2} ?\(\d{1,4}\)(?:[ -]?\d){5,10})",
        _pseudonymize_international_phone,
    ),
    PiiFormat(
        "ip_address",
        rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "date", rf"{_YEAR_PATTERN}-\d\d-\d\d", partial(_pseudonymize_date, "yyyy-mm-dd")
    ),
    PiiFormat(
        "date",
        rf"(?:1[3-9]|[23]\d)/\d\d/{_YEAR_PATTERN}",
        partial(_pseudonymize_date, "dd/mm/yyyy", least_day=13),
    ),
    PiiFormat(
        "date", rf"\d\d/\d\d/{_YEAR_PATTERN}", partial(_pseudonymize_date, "mm/dd/yyyy")
    ),
    PiiFormat(
        "date",
        rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
        partial(_pseudonymize_date, "dd.mm.yyyy"),
    ),
)

# A match must not be part of a longer word or dotted number, but may be followed by a time of day.
_PII_PATTERN = (
    r"(?<![A-Za-z0-9])(?!(?<=\d\.)\d)"
    rf"(?:{'|'.join(pii_format.pattern for pii_format in PII_FORMATS)})"
    r"(?:(?![A-Za-z0-9])|(?=T\d\d:))(?!(?<=\d)\.\d)"
)
