"""Strict, standards-compliant JSON parsing on top of `from_json`."""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_SENTINEL = token_hex(8)

# Captures everything before the next number that is not a plain integer, then that number if it is valid and ends a value.
_NEXT_NON_BIGINT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d{0,17}+)(?![\d.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def parse_objects(json_expr: str, fields: Sequence[str] | None = None) -> Column:
    """Parse the SQL expression `json_expr` as exactly one valid JSON array of objects, or return null.

    Each object becomes a struct of `fields`, or a map of all its entries if no fields are given. Values
    are strings: the content of a string, the original literal of a number, or the JSON text of anything else.

    By default, `from_json` accepts a single object as an array and ignores anything after the first
    value. To detect this, the input is wrapped in an array ending with a random sentinel that it cannot
    forge: it is one complete value only if the sentinel is parsed as the second element. `from_json` would
    also normalize `1.10` to `1.1`, so such numbers are passed through as sentinel-prefixed strings.
    """

    def restore_numbers(value: str) -> str:
        return f"""replace(regexp_replace({value}, '"{_SENTINEL}([^"]*)"', '$1'), '{_SENTINEL}')"""

    if fields:
        element_type = f"struct<{', '.join(f'`{name}`: string' for name in fields)}>"
        restored = f"struct({', '.join(f'{restore_numbers(f"object.`{name}`")} AS `{name}`' for name in fields)})"
    else:
        element_type = "map<string, string>"
        restored = (
            f"transform_values(object, (key, value) -> {restore_numbers('value')})"
        )
    sentinel_field = fields[0] if fields else "seal"

    quoted = f"""regexp_replace(try_validate_utf8({json_expr}), r'{_NEXT_NON_BIGINT_NUMBER_PATTERN}', '$1"{_SENTINEL}$2"')"""
    wrapped = f"""concat('{{"{_SENTINEL}":[', quoted, ',[{{"{sentinel_field}":"{_SENTINEL}"}}]]}}')"""
    parsed = f"from_json({wrapped}, '`{_SENTINEL}` array<array<{element_type}>>, fault string', {_OPTIONS})"
    objects = f"get(result.`{_SENTINEL}`, 0)"
    sentinel = f"get(get(result.`{_SENTINEL}`, 1), 0)['{sentinel_field}']"
    validated = f"""
        CASE WHEN result.fault IS NULL AND {sentinel} = '{_SENTINEL}' AND forall({objects}, object -> object IS NOT NULL)
        THEN if(contains(quoted, '{_SENTINEL}'), transform({objects}, object -> {restored}), {objects}) END"""
    # Bind each value to a lambda variable so it can be reused without being recomputed.
    return F.expr(
        f"transform(array({quoted}), quoted -> transform(array({parsed}), result -> {validated})[0])[0]"
    )
