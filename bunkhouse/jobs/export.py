"""Run reports and export them as a single document or one folder per report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.plans.reports import REPORTS, validate_report_request, select_reports
from bunkhouse.sinks.documents import read_document, write_document
from bunkhouse.sinks.folders import write_folder
from bunkhouse.sinks.formats import get_layout
from bunkhouse.storage.scratch import materialize, released

# Union of all report columns. The measure type varies because XML stores only text and writes null as `None`.
_REPORT_ROW_SCHEMA = (
    "room_id bigint, room_name string, number_of_students {0}, average_age {0}, age_difference {0}, "
    "female_students_number string, male_students_number string"
)


def export_reports(
    statistics: DataFrame,
    folder: str,
    output_format: str,
    reports: Sequence[str] = tuple(REPORTS),
    limits: Mapping[str, int] | None = None,
) -> str:
    """Write `reports` in the given order to `<folder>/result.<format>` and return that path.

    The room `statistics` are materialized once, so all reports share one as-of date and one scan of the
    students. `limits` overrides the row limits of top-N reports. Invalid arguments raise before any work starts.
    """
    get_layout(output_format)
    validate_report_request(reports, limits or {})
    spark = statistics.sparkSession
    with released(spark):
        report_dfs = select_reports(materialize(statistics), reports, limits or {})
        return write_document(spark, report_dfs, folder, output_format)


def export_report_folders(
    statistics: DataFrame,
    folder: str,
    output_format: str,
    reports: Sequence[str] = tuple(REPORTS),
    limits: Mapping[str, int] | None = None,
) -> list[str]:
    """Like `export_reports`, but write each report to the folder `<folder>/<report>`, with no size limit."""
    get_layout(output_format)
    validate_report_request(reports, limits or {})
    with released(statistics.sparkSession):
        report_dfs = select_reports(materialize(statistics), reports, limits or {})
        return [
            write_folder(df, folder, name, output_format)
            for name, df in report_dfs.items()
        ]


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported document, returning one row per report row with the columns of all four reports."""
    return read_document(
        spark,
        path,
        _REPORT_ROW_SCHEMA.format("string" if path.endswith(".xml") else "bigint"),
    )
