"""The JSON and XML output formats. A multi-report document has one of these structures:

[{"<report>": [{"room_id": 1, ...}, ...]}, ...]
<Result><sort><sort_type_value><report><data><room_id>1</room_id>...</data>...</sort_type_value></sort>...</Result>
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bunkhouse.functions.text import xml_text

XML_READ_OPTIONS = {
    "mode": "FAILFAST",
    "rowTag": "data",
    "ignoreSurroundingSpaces": "false",
}


@dataclass(frozen=True)
class DocumentLayout:
    """A document format's delimiters and the expressions that serialize and parse a row."""

    start: str
    before_name: str
    after_name: str
    separator: str
    report_end: str
    end: str
    row_start: str
    write_row: Callable[[Sequence[str]], Column]
    read_row: Callable[[Column, str], Column]


def _json_row(columns: Sequence[str]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _xml_row(columns: Sequence[str]) -> Column:
    values = F.struct(*(xml_text(F.col(name)).alias(name) for name in columns))
    element = F.btrim(F.to_xml(values, {"rowTag": "data", "indent": ""}), F.lit("\r\n"))
    return F.replace(element, F.lit("\n"), F.lit("&#10;"))


def xml_schema(schema: StructType) -> StructType:
    """Return `schema` with all fields as strings, to be cast later. Spark's XML parser fails on the minimum bigint."""
    return StructType([StructField(name, StringType()) for name in schema.names])


def _read_xml_row(text: Column, columns: str) -> Column:
    schema = StructType.fromDDL(columns)
    return F.from_xml(text, xml_schema(schema), XML_READ_OPTIONS).cast(schema)


# Downstream consumers depend on these delimiters and element names.
LAYOUTS = {
    "json": DocumentLayout(
        start="[",
        before_name='{"',
        after_name='":[',
        separator=",",
        report_end="]}\n",
        end="]\n",
        row_start="{",
        write_row=_json_row,
        read_row=partial(F.from_json, options={"mode": "FAILFAST"}),
    ),
    "xml": DocumentLayout(
        start="<Result>",
        before_name="<sort><sort_type_value>",
        after_name="",
        separator="",
        report_end="</sort_type_value></sort>\n",
        end="</Result>\n",
        row_start="<data>",
        write_row=_xml_row,
        read_row=_read_xml_row,
    ),
}


def get_layout(output_format: str) -> DocumentLayout:
    """Return the layout for `json` or `xml`. Raise `ValueError` for any other format."""
    if output_format not in LAYOUTS:
        raise ValueError(
            f"Unknown output format {output_format!r}; choose {' or '.join(LAYOUTS)}"
        )
    return LAYOUTS[output_format]


def validate_report_name(name: str) -> None:
    """Raise `ValueError` unless `name` is safe to use both inside a document and as a directory name."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"A report name is a letter and then letters, digits and underscores, not {name!r}"
        )
