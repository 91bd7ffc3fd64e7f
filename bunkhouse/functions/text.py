"""Value formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

XML_NULL = "None"

# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"


def format_count(count: Column) -> Column:
    """Format a count with thousands separators, such as `1,234`."""
    return F.format_number(count, 0)


def xml_text(value: Column) -> Column:
    """Format a value as XML element text, replacing null with `None` and invalid characters with U+FFFD."""
    return F.coalesce(
        F.regexp_replace(value.cast("string"), _INVALID_XML_CHARS, "\ufffd"),
        F.lit(XML_NULL),
    )
