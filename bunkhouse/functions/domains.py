"""Strict casts from strings to storage types. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate with a regex because Spark's casts also accept padding, a plus sign, a bare year or a time zone.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DATETIME_PATTERN = r"""(?x) \A
    (?= [1-9] | 0999-12-31.23:59:59\.[5-9] )  # rounds to the year 1000 or later
    (?! 9999-12-31.23:59:59\.[5-9] )          # but not to the year 10000
    \d\d\d\d-\d\d-\d\d
    (?: [T\ ] \d\d:\d\d:\d\d (?: \.\d{1,6} )? )? \z"""
_WHOLE_SECONDS_LENGTH = len("yyyy-mm-ddThh:mm:ss")


def to_bigint(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_bounded_text(text: Column, length: int) -> Column:
    """Return the text unchanged if it has at most `length` code points."""
    return F.when(F.length(text) <= length, text)


def to_sex(text: Column) -> Column:
    """Normalize a case-insensitive `M` or `F` to uppercase."""
    return F.when(text.isin("M", "m"), "M").when(text.isin("F", "f"), "F")


def to_datetime(text: Column) -> Column:
    """Parse an ISO date or timezone-naive datetime in the years 1000 to 9999, rounding half up to seconds."""
    truncated = F.substring(text, 1, _WHOLE_SECONDS_LENGTH).try_cast("timestamp_ntz")
    tenths = F.substring(text, _WHOLE_SECONDS_LENGTH + 2, 1)
    carry = F.when(tenths >= "5", F.expr("INTERVAL 1 SECOND")).otherwise(
        F.expr("INTERVAL 0 SECOND")
    )
    return F.when(text.rlike(_DATETIME_PATTERN), truncated + carry)
