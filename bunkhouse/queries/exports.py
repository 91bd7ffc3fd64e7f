"""Report exports. Each writes to `output` (a new shared scratch directory by default) and reads its files back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.jobs.export import export_reports, read_reports
from bunkhouse.plans.reports import age_spreads
from bunkhouse.queries.reports import room_occupancy, room_statistics
from bunkhouse.sinks.folders import read_folder, write_folder
from bunkhouse.storage.scratch import generate_scratch_path

SELECTED_AS_OF = date(2021, 3, 1)
SELECTED_LIMITS = {"by_age_difference": 20, "by_minimal_average_age": 50}


def export_reports_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four reports to `result.json`."""
    return read_reports(
        spark,
        export_reports(
            room_statistics(spark, data_dir), _folder(spark, output), "json"
        ),
    )


def export_reports_xml(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four reports to `result.xml`."""
    return read_reports(
        spark,
        export_reports(room_statistics(spark, data_dir), _folder(spark, output), "xml"),
    )


def export_selected_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export only the two age reports, with a custom order and as-of date and higher row limits."""
    statistics = room_statistics(spark, data_dir, SELECTED_AS_OF)
    document = export_reports(
        statistics,
        _folder(spark, output),
        "json",
        list(SELECTED_LIMITS),
        SELECTED_LIMITS,
    )
    return read_reports(spark, document).selectExpr(
        "report_pos",
        "report",
        "row_pos",
        "room_id",
        "room_name",
        "coalesce(age_difference, average_age) AS measure",
    )


def export_occupancy_json_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the occupancy report to a directory of JSON Lines files."""
    report_dir = write_folder(
        room_occupancy(spark, data_dir), _folder(spark, output), "occupancy", "json"
    )
    return read_folder(
        spark,
        report_dir,
        "json",
        "room_id bigint, room_name string, number_of_students bigint",
    )


def export_age_spread_xml_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every room's age difference to a directory of XML files, with `None` for empty rooms."""
    report_dir = write_folder(
        age_spreads(room_statistics(spark, data_dir)),
        _folder(spark, output),
        "age_spread",
        "xml",
    )
    return read_folder(
        spark,
        report_dir,
        "xml",
        "room_id bigint, room_name string, age_difference string",
    )


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or generate_scratch_path(spark, "export")
