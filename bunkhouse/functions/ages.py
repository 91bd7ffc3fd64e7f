"""Age calculations and rounding for report metrics."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def age_in_years(birthday: Column, as_of: date) -> Column:
    """Return the age in completed years at 00:00 on `as_of`, truncated toward zero.

    Compares calendar fields rather than elapsed time, so a 29 February birthday counts as passed on
    1 March and the result is independent of time zone.
    """
    return age_from_encoded_birthday(encode_birthday(birthday), as_of)


def encode_birthday(birthday: Column) -> Column:
    """Encode a birthday as the number `yyyymmdd`, adding 0.5 if its time is after midnight."""
    birth_date = birthday.cast("date")
    day_fraction = F.when(birthday > birth_date.cast("timestamp_ntz"), 0.5).otherwise(
        0.0
    )
    return (
        F.year(birth_date) * 10_000
        + F.month(birth_date) * 100
        + F.dayofmonth(birth_date)
        + day_fraction
    )


def age_from_encoded_birthday(encoded_birthday: Column, as_of: date) -> Column:
    """Compute `age_in_years` from the output of `encode_birthday`. Cheap to evaluate for many dates."""
    encoded_as_of = as_of.year * 10_000 + as_of.month * 100 + as_of.day
    return ((encoded_as_of - encoded_birthday) / 10_000).cast("bigint")


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero. Avoids the per-value decimal conversion in `round`."""
    return (value + F.signum(value) / 2).cast("bigint")
