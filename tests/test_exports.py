"""Test document and folder exports using the standard library's JSON and XML parsers."""

import json
from datetime import date
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException

from bunkhouse.jobs.export import export_reports
from bunkhouse.plans.reports import room_statistics
from bunkhouse.sinks.documents import read_document, write_document
from bunkhouse.sinks.folders import read_folder, write_folder
from tests import model
from tests.odd_tables import ROOM_NAMES, make_edge_case_tables
from tests.support import MANY_PARTITIONS, to_multiset, make_df

AS_OF = date(2021, 12, 18)
DELIMITER_LIKE_NAMES = [
    ',{"late":[',
    "<sort><sort_type_value>late",
    "</data>",
    "&#10;",
    "a\N{LINE SEPARATOR}\x85b",
    "\n",
    "\r",
]
NAMED_ROWS = list(enumerate(ROOM_NAMES + DELIMITER_LIKE_NAMES, -(2**63)))
COLUMNS = "id bigint, name string"
each_format = pytest.mark.parametrize("output_format", ["json", "xml"])


def parse_document(path):
    """Parse a JSON or XML document into the structure used by the JSON format."""
    if path.endswith(".json"):
        return json.loads(Path(path).read_bytes())
    root = ElementTree.parse(path).getroot()
    assert [root.tag, *(child.tag for child in root)] == [
        "Result",
        *["sort"] * len(root),
    ]
    return [
        {report.text: xml_rows(report)}
        for report in root.findall("sort/sort_type_value")
    ]


def xml_rows(parent):
    return [
        {field.tag: field.text or "" for field in row} for row in parent.findall("data")
    ]


def serialize_document(document, output_format):
    """Serialize a document to JSON so that comparisons include field order. For XML, convert all values to strings."""
    format_value = str if output_format == "xml" else lambda value: value
    formatted_reports = [
        {
            name: [
                {field: format_value(value) for field, value in row.items()}
                for row in rows
            ]
        }
        for report in document
        for name, rows in report.items()
    ]
    return json.dumps(formatted_reports, indent=1)


@pytest.fixture
def statistics(spark):
    tables = make_edge_case_tables(seed=2)
    return room_statistics(
        make_df(spark, tables["rooms"], "rooms"),
        make_df(spark, tables["students"], "students"),
        AS_OF,
    )


@each_format
def test_document_contains_all_four_reports(statistics, tmp_path, output_format):
    tables = make_edge_case_tables(seed=2)
    expected = model.Tables(tables["rooms"], tables["students"]).reports(AS_OF)
    document = parse_document(export_reports(statistics, str(tmp_path), output_format))
    assert json.dumps(document, indent=1) == serialize_document(expected, output_format)


@each_format
def test_nulls_and_empty_reports_are_written(spark, tmp_path, output_format):
    statistics_df = room_statistics(
        make_df(spark, [(8, "Attic")], "rooms"), make_df(spark, [], "students")
    )
    document = parse_document(
        export_reports(statistics_df, str(tmp_path), output_format)
    )
    assert json.dumps(document, indent=1) == serialize_document(
        model.Tables([(8, "Attic")]).reports(AS_OF), output_format
    )


@each_format
def test_part_files_are_concatenated_in_order_and_read_back_in_splits(
    spark, configure, tmp_path, output_format
):
    configure(
        {
            **MANY_PARTITIONS,
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.maxRecordsPerFile": "3",
        }
    )
    df = make_df(spark, NAMED_ROWS[::-1], COLUMNS)
    sparse_df = (
        spark.range(0, 8, numPartitions=8)
        .where("id IN (3, 6)")
        .selectExpr("id", "'x' AS name")
    )
    reports = {
        "none": df.limit(0),
        "all": df.orderBy("id"),
        "nothing": df.limit(0),
        "gaps": sparse_df,
    }

    path = write_document(spark, reports, str(tmp_path), output_format)

    rows_by_report = {
        "none": [],
        "all": NAMED_ROWS,
        "nothing": [],
        "gaps": [(3, "x"), (6, "x")],
    }
    expected = [
        {name: [{"id": row[0], "name": row[1]} for row in rows]}
        for name, rows in rows_by_report.items()
    ]
    assert json.dumps(parse_document(path), indent=1) == serialize_document(
        expected, output_format
    )
    assert to_multiset(read_document(spark, path, COLUMNS)) == to_multiset(
        (report_pos, name, row_pos, *row)
        for report_pos, (name, rows) in enumerate(rows_by_report.items(), 1)
        for row_pos, row in enumerate(rows, 1)
    )


def test_document_is_overwritten_only_on_successful_write(spark, tmp_path):
    write_document(spark, {"first": spark.range(1)}, str(tmp_path), "json")
    path = write_document(spark, {"second": spark.range(1)}, str(tmp_path), "json")
    failing_df = spark.range(1).selectExpr("if(id = 0, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException, match="lost"):
        write_document(spark, {"third": failing_df}, str(tmp_path), "json")
    assert parse_document(path) == [{"second": [{"id": 0}]}]
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["result.json"]


def test_export_respects_report_selection_order_and_limits(statistics, tmp_path):
    report_names = ["by_age_difference", "by_students"]
    document = parse_document(
        export_reports(
            statistics, str(tmp_path), "json", report_names, {"by_age_difference": 2}
        )
    )
    assert [name for report in document for name in report] == report_names
    assert len(document[0]["by_age_difference"]) == 2


@pytest.mark.parametrize(
    "bad_request",
    [
        ("csv",),
        ("JSON",),
        ("json", ["by_height"]),
        ("json", ["by_students", "by_students"]),
        ("json", ["by_students"], {"by_students": 3}),
        ("json", ["by_age_difference"], {"by_age_difference": -1}),
    ],
)
def test_invalid_request_writes_nothing(statistics, tmp_path, bad_request):
    with pytest.raises(ValueError):
        export_reports(statistics, str(tmp_path), *bad_request)
    assert not list(tmp_path.iterdir())


@each_format
def test_folder_overwrite_round_trips_rows_and_archives_previous_output(
    spark, tmp_path, output_format
):
    write_folder(
        make_df(spark, [(-1, "earlier")], COLUMNS),
        str(tmp_path),
        "rooms",
        output_format,
    )
    output_dir = write_folder(
        make_df(spark, NAMED_ROWS, COLUMNS), str(tmp_path), "rooms", output_format
    )

    assert to_multiset(
        read_folder(spark, output_dir, output_format, COLUMNS)
    ) == to_multiset(NAMED_ROWS)
    assert any(
        "earlier" in file.read_text()
        for file in tmp_path.glob("_replaced/rooms-*/part-*")
    )


@pytest.mark.parametrize(
    "names", [{}, {None: "None", "a\x01": "a\N{REPLACEMENT CHARACTER}"}]
)
def test_xml_part_files_are_well_formed(spark, tmp_path, names):
    output_dir = write_folder(
        make_df(spark, enumerate(names), COLUMNS), str(tmp_path), "rooms", "xml"
    )
    roots = [
        ElementTree.parse(file).getroot()
        for file in sorted(Path(output_dir).glob("part-*"))
    ]
    assert {root.tag for root in roots} == {"Result"}
    assert [row["name"] for root in roots for row in xml_rows(root)] == list(
        names.values()
    )


@pytest.mark.parametrize("name", ["", "..", "_replaced", 'a"b'])
def test_unsafe_report_names_are_rejected(spark, tmp_path, name):
    with pytest.raises(ValueError, match="report name"):
        write_folder(spark.range(1), str(tmp_path), name, "json")
    with pytest.raises(ValueError, match="report name"):
        write_document(spark, {name: spark.range(1)}, str(tmp_path), "json")
