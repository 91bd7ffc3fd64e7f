"""Case- and accent-insensitive name matching."""

import unicodedata
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the first two Unicode planes contain characters with a nonzero combining class.
_CODE_POINTS = range(0x20000)


def _build_accent_pattern() -> str:
    """Build a regex for marks with a nonzero combining class. This excludes most vowel signs, which distinguish words."""
    groups = groupby(
        _CODE_POINTS, lambda code_point: unicodedata.combining(chr(code_point)) > 0
    )
    combining_runs = (
        list(code_points) for is_combining, code_points in groups if is_combining
    )
    return (
        r"(?=[^\x00-\xff])["
        + "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in combining_runs)
        + "]"
    )


_ACCENT_PATTERN = _build_accent_pattern()


def name_key(name: Column) -> Column:
    """Return a normalized key that ignores case and accents, whether precomposed or decomposed.

    The name is case-folded and decomposed with Spark's bundled ICU library, then stripped of
    accents. Whitespace and punctuation are significant. Unlike a collation, which would also ignore control
    characters and differences between space characters, the key is a plain string that Spark can hash.

    A null name maps to an uppercase sentinel that cannot collide with a real key. With a nullable key,
    every join on it would evaluate the expression a second time just to filter out nulls.
    """
    case_folded = F.reflect(
        F.lit("com.ibm.icu.lang.UCharacter"), F.lit("foldCase"), name, F.lit(True)
    )
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        case_folded,
        F.lit(False),
    )
    has_non_ascii = F.octet_length(name) > F.length(name)
    return F.coalesce(
        F.when(has_non_ascii, F.regexp_replace(decomposed, _ACCENT_PATTERN, "")),
        F.lower(name),
        F.lit("NO NAME"),
    )


def with_name_key(rows: DataFrame) -> DataFrame:
    """Add a `name_key` column for case- and accent-insensitive matching."""
    return rows.withColumn("name_key", name_key(F.col("name")))
