"""Compare each predefined query with its reference SQL on sample and edge-case tables."""

import unicodedata

import pytest

from bunkhouse.queries import (
    audits,
    audits_sql,
    deliveries,
    deliveries_sql,
    exports,
    exports_sql,
    feeds,
    feeds_sql,
    reports,
    reports_sql,
    upkeep,
    upkeep_sql,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, to_multiset, write_data_dir, write_table

STATEMENTS = {
    reports.room_statistics: reports_sql.ROOM_STATISTICS,
    reports.room_occupancy: reports_sql.ROOM_OCCUPANCY,
    reports.youngest_rooms: reports_sql.YOUNGEST_ROOMS,
    reports.widest_age_spread: reports_sql.WIDEST_AGE_SPREAD,
    reports.mixed_sex_rooms: reports_sql.MIXED_SEX_ROOMS,
    reports.room_roster: reports_sql.ROOM_ROSTER,
    reports.student_ages: reports_sql.STUDENT_AGES,
    reports.rooms_ranked_by_average_age: reports_sql.ROOMS_RANKED_BY_AVERAGE_AGE,
    reports.age_reports_by_date: reports_sql.AGE_REPORTS_BY_DATE,
    reports.occupancy_distribution: reports_sql.OCCUPANCY_DISTRIBUTION,
    exports.export_reports_json: exports_sql.EXPORT_REPORTS_JSON,
    exports.export_reports_xml: exports_sql.EXPORT_REPORTS_XML,
    exports.export_selected_reports: exports_sql.EXPORT_SELECTED_REPORTS,
    exports.export_occupancy_json_folder: exports_sql.EXPORT_OCCUPANCY_JSON_FOLDER,
    exports.export_age_spread_xml_folder: exports_sql.EXPORT_AGE_SPREAD_XML_FOLDER,
    deliveries.validate_deliveries: deliveries_sql.VALIDATE_DELIVERIES,
    deliveries.refused_delivery_files: deliveries_sql.REFUSED_DELIVERY_FILES,
    deliveries.input_field_census: deliveries_sql.INPUT_FIELD_CENSUS,
    deliveries.coerce_delivered_rooms: deliveries_sql.COERCE_DELIVERED_ROOMS,
    deliveries.coerce_delivered_students: deliveries_sql.COERCE_DELIVERED_STUDENTS,
    deliveries.delivery_reconciliation: deliveries_sql.DELIVERY_RECONCILIATION,
    deliveries.occupancy_history: deliveries_sql.OCCUPANCY_HISTORY,
    deliveries.reload_deliveries: deliveries_sql.RELOAD_DELIVERIES,
    deliveries.restart_stopped_load: deliveries_sql.RESTART_STOPPED_LOAD,
    deliveries.load_database_per_campus: deliveries_sql.LOAD_DATABASE_PER_CAMPUS,
    feeds.complete_student_records: feeds_sql.COMPLETE_STUDENT_RECORDS,
    feeds.student_records_with_stored_room: feeds_sql.STUDENT_RECORDS_WITH_STORED_ROOM,
    feeds.first_wins_students: feeds_sql.FIRST_WINS_STUDENTS,
    feeds.first_wins_rooms: feeds_sql.FIRST_WINS_ROOMS,
    feeds.incremental_room_load: feeds_sql.INCREMENTAL_ROOM_LOAD,
    feeds.incremental_student_load: feeds_sql.INCREMENTAL_STUDENT_LOAD,
    feeds.rerun_feed_load: feeds_sql.RERUN_FEED_LOAD,
    feeds.refresh_room_summary: feeds_sql.REFRESH_ROOM_SUMMARY,
    feeds.room_load_quarantine: feeds_sql.ROOM_LOAD_QUARANTINE,
    feeds.student_load_quarantine: feeds_sql.STUDENT_LOAD_QUARANTINE,
    feeds.missing_rooms: feeds_sql.MISSING_ROOMS,
    upkeep.store_and_reopen_tables: upkeep_sql.STORE_AND_REOPEN_TABLES,
    upkeep.cascade_delete_preview: upkeep_sql.CASCADE_DELETE_PREVIEW,
    upkeep.cascade_delete_rooms: upkeep_sql.CASCADE_DELETE_ROOMS,
    upkeep.delete_then_load: upkeep_sql.DELETE_THEN_LOAD,
    audits.bad_value_report: audits_sql.BAD_VALUE_REPORT,
    audits.constraint_audit: audits_sql.CONSTRAINT_AUDIT,
    audits.ignored_student_changes: audits_sql.IGNORED_STUDENT_CHANGES,
    audits.room_name_collisions: audits_sql.ROOM_NAME_COLLISIONS,
    audits.room_conflict_groups: audits_sql.ROOM_CONFLICT_GROUPS,
    audits.duplicate_students: audits_sql.DUPLICATE_STUDENTS,
}
each_query = pytest.mark.parametrize("query", STATEMENTS)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@each_query
def test_query_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


@each_query
def test_query_matches_sql_on_edge_case_tables(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), STATEMENTS[query], odd_dir)


def test_room_load_requires_only_rooms_and_room_records(spark, tmp_path):
    write_table(tmp_path / "rooms.parquet", "rooms", [(1, "A")])
    write_table(
        tmp_path / "room_records.parquet", "room_records", [(5, 1, None, 2, "B")]
    )
    assert to_multiset(
        feeds.incremental_room_load(spark, str(tmp_path))
    ) == to_multiset([(1, "A", None), (2, "B", 5)])


def test_composed_and_decomposed_names_collide(spark, tmp_path):
    names = [
        unicodedata.normalize(form, name)
        for name in ("آ", "한", "a≠b")
        for form in ("NFC", "NFD")
    ]
    input_dir = write_data_dir(
        tmp_path,
        {"room_records": [(seq, 1, None, seq, name) for seq, name in enumerate(names)]},
    )
    assert to_multiset(feeds.first_wins_rooms(spark, input_dir), "id") == to_multiset(
        [(0,), (2,), (4,)]
    )
    assert audits.room_name_collisions(spark, input_dir).count() == 3
