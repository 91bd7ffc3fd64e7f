"""Test the reports on small tables with hand-computed expected results."""

from datetime import date, datetime

import pytest

from bunkhouse.plans import reports
from bunkhouse.plans.backfill import age_reports_by_date
from tests.support import MANY_PARTITIONS, to_multiset, make_df, collect_tuples

AS_OF = date(2021, 12, 18)
STUDENTS_BY_ROOM = {
    1: [("2000-12-18", "M"), ("2000-12-19", "F")],
    2: [("2000-12-18T00:00:01", "M")],
    3: [("2011-08-22", "F"), ("1971-01-05", "F")],
    4: [("2003-03-01", "M"), ("2003-06-01", "M"), ("2002-06-01", "F")],
    5: [("2003-01-01", "M")],
    6: [("1996-02-29", "F"), ("1991-07-01", "M")],
    7: [("1961-01-01", "M")],
    8: [],
}


def make_tables(spark, students_by_room):
    students = [
        ("S", datetime.fromisoformat(birthday), sex, room)
        for room in students_by_room
        for birthday, sex in students_by_room[room]
    ]
    return (
        make_df(spark, [(room, f"Room #{room}") for room in students_by_room], "rooms"),
        make_df(
            spark,
            [(student_id, *student) for student_id, student in enumerate(students)],
            "students",
        ),
    )


def run(spark, report, students_by_room):
    return collect_tuples(
        report(
            reports.room_statistics(*make_tables(spark, students_by_room), AS_OF)
        ).drop("room_name")
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "by_students",
            [(1, 2), (2, 1), (3, 2), (4, 3), (5, 1), (6, 2), (7, 1), (8, 0)],
        ),
        (
            "by_minimal_average_age",
            [(4, 18), (5, 18), (2, 20), (1, 21), (6, 28), (3, 30)],
        ),
        ("by_age_difference", [(3, 40), (6, 5), (1, 1), (4, 1), (2, 0)]),
        (
            "that_have_both_sex_students",
            [(1, 2, "1", "1"), (4, 3, "1", "2"), (6, 2, "1", "1")],
        ),
    ],
)
def test_report_returns_expected_rows_in_order(spark, name, expected):
    assert run(spark, reports.REPORTS[name], STUDENTS_BY_ROOM) == expected


def test_empty_rooms_appear_in_age_spread_but_not_youngest_rooms(spark):
    students_by_room = {1: [], 2: [("2023-06-01", "F"), ("2024-06-01", "F")]}
    assert run(spark, reports.widest_age_spread, students_by_room) == [
        (2, 1),
        (1, None),
    ]
    assert run(spark, reports.youngest_rooms, students_by_room) == [(2, -2)]


def test_mixed_sex_rooms_reports_formatted_counts_for_large_room(spark):
    students_by_room = {1: [("2000-01-01", "F")] * 999 + [("2000-01-01", "M")] * 1234}
    assert run(spark, reports.mixed_sex_rooms, students_by_room) == [
        (1, 2233, "999", "1,234")
    ]


def test_age_is_computed_as_of_today_by_default(spark):
    _, students = make_tables(spark, {1: [(f"{date.today().year - 20}-01-01", "F")]})
    assert collect_tuples(reports.with_age(students), "age") == [(20,)]


def test_tied_rooms_share_a_rank_across_partitions(spark, configure):
    configure(MANY_PARTITIONS)
    expected = [
        (4, 18, 1, 1),
        (5, 18, 2, 1),
        (2, 20, 3, 3),
        (1, 21, 4, 4),
        (6, 28, 5, 5),
        (3, 30, 6, 6),
        (7, 60, 7, 7),
    ]
    assert to_multiset(
        run(spark, reports.ranked_by_average_age, STUDENTS_BY_ROOM)
    ) == to_multiset(expected)


def test_backfill_handles_leap_day_birthdays(spark):
    before = date(2021, 2, 28)
    after = date(2021, 3, 1)
    tables = make_tables(
        spark, {1: [], 2: [("2000-02-29T12:00:00", "F"), ("2001-01-01", "M")], 3: []}
    )
    assert to_multiset(
        age_reports_by_date(*tables, [after, before, after], widest=2).drop("room_name")
    ) == to_multiset(
        [
            (before, "by_minimal_average_age", 1, 2, 20),
            (before, "by_age_difference", 1, 2, 0),
            (before, "by_age_difference", 2, 1, None),
            (after, "by_minimal_average_age", 1, 2, 21),
            (after, "by_age_difference", 1, 2, 1),
            (after, "by_age_difference", 2, 1, None),
        ]
    )
