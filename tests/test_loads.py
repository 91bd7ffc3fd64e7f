"""Compare batch loads with a row-by-row reference model. All student data and malformed files are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import pytest

from bunkhouse.jobs.campuses import load_campuses
from bunkhouse.jobs.load import load
from bunkhouse.jobs.quarantine import quarantine_rooms, quarantine_students
from bunkhouse.jobs.run import load_and_report, load_files, load_table
from bunkhouse.jobs.summary import RoomSummary
from bunkhouse.operators import joins
from bunkhouse.plans.intake import validate_delivery_table, check_feed, validate_feeds
from bunkhouse.plans.loading import find_new_rooms, find_new_students
from bunkhouse.plans.quarantine import (
    find_rejected_rooms,
    find_rejected_students,
    rooms_after_feed,
)
from bunkhouse.plans.reports import room_statistics
from bunkhouse.schema import ROOMS, STUDENTS
from bunkhouse.storage.database import Database
from tests import model
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    MANY_PARTITIONS,
    NUMBERS,
    assert_stores,
    to_multiset,
    populate_database,
    make_df,
    collect_tuples,
    stop_at_write,
)

AS_OF = date(2021, 12, 18)


def make_student(student_id, room, **overrides):
    return {
        "id": student_id,
        "name": "S",
        "birthday": "2000-01-01",
        "sex": "M",
        "room": room,
    } | overrides


def expected_after_deliveries(tables, passes=1):
    expected = model.Tables(tables.get("rooms", []), tables.get("students", []))
    for *_, rooms_text, students_text in tables["deliveries"] * passes:
        expected.deliver(rooms_text, students_text)
    return expected


def write_files(base_dir, contents):
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        if text is not None:
            (base_dir / name).write_bytes(text.encode())


def test_load_skips_duplicate_incomplete_and_orphan_records(database, tmp_path):
    rooms = [(1, "A"), (1, "B"), (2, "B"), (3, "a"), (3, "Café"), (4, "cafe")]
    rooms += [(5, None), (5, "E"), (None, "F"), ("6", 7)]
    students = [
        make_student(1, 99),
        make_student(1, 1, note="x"),
        make_student(1, 2),
        make_student(2, 1, birthday=None),
        make_student(3, 4),
    ]
    students.append(make_student(4, "2", sex="f", birthday="2000-12-17T23:59:59.6"))
    rooms_text = json.dumps([{"id": room_id, "name": name} for room_id, name in rooms])
    write_files(
        tmp_path, {"rooms.txt": rooms_text, "students.txt": json.dumps(students)}
    )
    expected = model.Tables(
        [(1, "A"), (2, "B"), (3, "Café"), (5, "E"), (6, "7")],
        [
            (1, "S", datetime(2000, 1, 1), "M", 1),
            (4, "S", datetime(2000, 12, 18), "F", 2),
        ],
    )

    load_files(database, f"{tmp_path}/rooms.txt", f"{tmp_path}/students.txt")
    rerun = load_files(database, f"{tmp_path}/rooms.txt", f"{tmp_path}/students.txt")

    assert_stores(database, expected)
    assert (
        rerun.rooms.isEmpty() and rerun.students.isEmpty() and rerun.refused.isEmpty()
    )


def test_rejected_files_are_reported_with_reasons(database, tmp_path, caplog):
    def room_json(room_id):
        return json.dumps({"id": room_id, "name": f"R{room_id}"})

    write_files(
        tmp_path,
        {
            **{"rooms/1.json": f"[{room_json(1)}]", "students/1.json": None},
            **{"rooms/2.json": "", "students/2.json": ""},
            **{
                "rooms/3.json": f'[{room_json(3)}, {{"id": "n/a"}}]',
                "students/3.json": "[]",
            },
            **{
                "rooms/4.json": f"[{room_json(4)}]",
                "students/4.json": json.dumps([make_student(4, 4), {"sex": "X"}]),
            },
            **{
                "rooms/5.jsonl": room_json(5),
                "students/5.jsonl": json.dumps(make_student(5, 4)) + "\n{",
            },
            **{
                "rooms/6.jsonl": "",
                "students/6.jsonl": "\n".join(
                    map(json.dumps, [make_student(6, 7), make_student(6, 4)])
                ),
            },
            **{"rooms/7.jsonl": room_json(7), "students/7.json": "[]"},
        },
    )

    loaded = load_files(database, f"{tmp_path}/rooms", f"{tmp_path}/students")

    assert sorted(
        collect_tuples(loaded.refused, "file_id", "table_name", "reason")
    ) == [
        *((1, "rooms", "partner_refused"), (1, "students", "missing_file")),
        *((2, "rooms", "malformed_file"), (2, "students", "malformed_file")),
        *((3, "rooms", "bad_value"), (3, "students", "partner_refused")),
        (4, "students", "bad_value"),
        *((5, "rooms", "partner_refused"), (5, "students", "malformed_file")),
    ]
    assert "students file 1 (missing_file)" in caplog.text
    assert to_multiset(database.rooms(), "id", "delivery_id") == to_multiset(
        [(4, 4), (7, 7)]
    )
    assert to_multiset(database.students(), "id", "room", "delivery_id") == to_multiset(
        [(6, 4, 6)]
    )


def test_rerun_does_not_duplicate_rejected_files(spark, database):
    deliveries = make_df(spark, [(1, None, None, "[", "[]")], "deliveries")
    rejected_counts = [
        load(database, validate_delivery_table(deliveries)).refused.count()
        for _ in range(2)
    ]
    assert rejected_counts == [2, 2]
    assert (
        database.refused_files.read().count()
        == spark.table(f"{database.name}.refused_files").count()
        == 2
    )


def test_numeric_names_are_validated_and_stored_verbatim(spark, database):
    rows = [
        (index, None, None, f'[{{"id": {index}, "name": {name}}}]', "[]")
        for index, name in enumerate(NUMBERS)
    ]
    validated = validate_delivery_table(make_df(spark, rows, "deliveries"))
    load(database, validated)
    assert to_multiset(
        validated.verdicts.where("status != 'ok'"), "delivery_id"
    ) == to_multiset([(1,), (9,)])
    assert to_multiset(database.rooms(), "id", "name") == to_multiset(
        row for row in enumerate(NUMBERS) if len(row[1]) <= 10
    )


def test_each_table_can_be_loaded_independently(spark, database, tmp_path):
    write_files(
        tmp_path,
        {
            **{
                "rooms/8.json": '[{"id": 1, "name": "A"}]',
                "rooms/9.json": '[{"id": 2, "name": "B"}, {"id": "x"}]',
            },
            **{
                "students/1.json": json.dumps(
                    [
                        make_student(1, 2),
                        make_student(1, 1),
                        make_student(1, 1, name="Late"),
                    ]
                )
            },
            **{
                "students/2.json": json.dumps([make_student(2, 1)])[:-1],
                "students/3.jsonl": json.dumps(make_student(3, 1)),
            },
        },
    )

    def load_single_table(table):
        return load_table(
            spark,
            table,
            f"{tmp_path}/{table}",
            database.name,
            warehouse=database.warehouse,
        )

    assert to_multiset(load_single_table("rooms").refused.drop("batch")) == to_multiset(
        [("rooms", 9, "bad_value")]
    )
    assert not database.student_rows.batches()
    lower_id_delivery = make_df(
        spark, [(4, None, None, "[]", json.dumps([make_student(4, 1)]))], "deliveries"
    )
    load(database, validate_delivery_table(lower_id_delivery))
    room_batches = database.room_rows.batches()
    assert to_multiset(
        load_single_table("students").refused.drop("batch")
    ) == to_multiset([("students", 2, "malformed_file")])
    assert load_single_table("students").students.isEmpty()
    assert database.room_rows.batches() == room_batches
    assert to_multiset(database.students(), "id", "name", "delivery_id") == to_multiset(
        [(1, "S", 1), (3, "S", 3), (4, "S", 4)]
    )
    with pytest.raises(ValueError, match="Unknown table"):
        load_single_table("teachers")


def test_rooms_stored_without_name_key_still_block_duplicate_names(
    spark, database, tmp_path
):
    make_df(
        spark, [(1, "Café", 1)], "id bigint, name string, batch bigint"
    ).write.parquet(f"{tmp_path}/old")
    database.room_rows.attach(f"{tmp_path}/old", 1)
    feed = make_df(
        spark, [(1, 1, None, 2, "CAFE"), (2, 1, None, 3, "Loft")], "room_records"
    )
    assert to_multiset(
        load(database, check_feed(feed, ROOMS)).rooms, "id", "name_key"
    ) == to_multiset([(3, "loft")])


def test_load_and_report_end_to_end(spark, tmp_path):
    deliveries = make_edge_case_tables(seed=3)["deliveries"]
    for delivery_id, *_, rooms_text, students_text in deliveries:
        write_files(
            tmp_path,
            {
                f"rooms/{delivery_id}.json": rooms_text,
                f"students/{delivery_id}.json": students_text,
            },
        )
    paths = f"{tmp_path}/rooms", f"{tmp_path}/students"

    result = load_and_report(
        spark, *paths, "json", "whole_job", output=f"{tmp_path}/out", as_of=AS_OF
    )

    expected = expected_after_deliveries({"deliveries": deliveries})
    assert_stores(result.database, expected)
    assert json.loads(Path(result.document).read_bytes()) == expected.reports(AS_OF)


@pytest.mark.parametrize(
    ("students", "output_format", "name", "error"),
    [
        ("absent.json", "json", "db", FileNotFoundError),
        ("in/1.json", "yaml", "db", ValueError),
        ("in/1.json", "json", "d-b", ValueError),
        ("in", "json", "db", ValueError),
    ],
)
def test_invalid_arguments_fail_before_any_write(
    spark, tmp_path, students, output_format, name, error
):
    write_files(tmp_path, {"in/1.json": "[]"})
    paths = f"{tmp_path}/in/1.json", f"{tmp_path}/{students}"
    with pytest.raises(error):
        load_and_report(
            spark,
            *paths,
            output_format,
            name,
            warehouse=f"{tmp_path}/store",
            output=f"{tmp_path}/out",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_load_without_broadcast_joins_matches_model(
    spark, database, configure, monkeypatch
):
    configure({**MANY_PARTITIONS, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    tables = make_edge_case_tables(seed=4)
    load(
        populate_database(database, tables),
        validate_delivery_table(
            make_df(spark, tables["deliveries"][::-1], "deliveries")
        ),
    )
    assert_stores(database, expected_after_deliveries(tables))


@pytest.mark.parametrize("table", ["room_rows", "student_rows"])
def test_restart_completes_first_pass_and_reload_runs_second_pass(
    spark, database, table
):
    tables = make_edge_case_tables(seed=5)
    assert (
        expected_after_deliveries(tables).students
        != expected_after_deliveries(tables, passes=2).students
    )
    validated = validate_delivery_table(
        make_df(spark, tables["deliveries"], "deliveries")
    )
    populate_database(database, tables)
    with stop_at_write(table):
        load(database, validated)
    database.compact()

    load(Database(spark, database.name, database.warehouse), validated)
    assert_stores(database, expected_after_deliveries(tables))

    load(database, validated)
    assert_stores(database, expected_after_deliveries(tables, passes=2))


def test_campuses_stay_isolated_across_loads(spark, tmp_path):
    deliveries = make_edge_case_tables(seed=6)["deliveries"]
    prefix = f"test_{uuid4().hex}"
    load_campuses(make_df(spark, deliveries[:12], "deliveries"), prefix, str(tmp_path))
    databases = load_campuses(
        make_df(spark, deliveries[12:], "deliveries"), prefix, str(tmp_path)
    ).databases

    assert set(databases) == {"north", "North", "", "a/b 'c'"}
    for campus, database in databases.items():
        assert_stores(
            database,
            expected_after_deliveries(
                {"deliveries": [row for row in deliveries if row[1] == campus]}
            ),
        )


def test_deleted_room_id_is_reusable_only_on_its_own_campus(spark, tmp_path):
    def load_both_campuses(name):
        rooms = json.dumps([{"id": 1, "name": name}])
        students = json.dumps([make_student(1, 1, name=name)])
        deliveries = [
            (1, "north", None, rooms, students),
            (2, "south", None, rooms, students),
        ]
        return load_campuses(
            make_df(spark, deliveries, "deliveries"), "removal", str(tmp_path)
        )

    load_both_campuses("Old").databases["north"].remove_rooms(
        make_df(spark, [(1,)], "room_id bigint")
    )
    campuses = load_both_campuses("New")

    expected = to_multiset([("north", "New"), ("south", "Old")])
    assert (
        to_multiset(campuses.rooms(), "campus", "name")
        == to_multiset(campuses.students(), "campus", "name")
        == expected
    )


def test_randomized_loads_match_sequential_inserts(spark, configure):
    configure(MANY_PARTITIONS)
    stored_rooms = []
    stored_students = []
    deliveries = []
    expected_rooms = []
    expected_students = []
    for seed in range(100):
        campus, tables = str(seed), make_edge_case_tables(seed)
        stored_rooms += [(campus, *row) for row in tables["rooms"]]
        stored_students += [(campus, *row) for row in tables["students"]]
        deliveries += [
            (100 * row[0] + seed, campus, *row[2:]) for row in tables["deliveries"]
        ]
        expected_rooms += [
            (campus, *row) for row in expected_after_deliveries(tables).rooms.values()
        ]
        expected_students += [
            (campus, *row)
            for row in expected_after_deliveries(tables).students.values()
        ]
    rooms = make_df(spark, stored_rooms, f"campus string, {ROOMS.columns}")
    students = make_df(spark, stored_students, f"campus string, {STUDENTS.columns}")

    validated = validate_delivery_table(
        make_df(spark, deliveries, "deliveries"), ["campus"]
    )
    added_rooms = find_new_rooms(validated.accepted(ROOMS), rooms, scope=["campus"])
    all_rooms = rooms.unionByName(
        added_rooms.withColumnRenamed("delivery_id", "since"), allowMissingColumns=True
    )
    added_students = find_new_students(
        validated.accepted(STUDENTS), all_rooms, students, scope=["campus"]
    )

    assert to_multiset(all_rooms, *rooms.columns) == to_multiset(expected_rooms)
    assert to_multiset(students) + to_multiset(
        added_students, *students.columns
    ) == to_multiset(expected_students)


def test_quarantine_and_load_account_for_every_record_once(spark, database):
    tables = make_edge_case_tables(seed=7)
    room_records, student_records = (
        make_df(spark, tables[name], name)
        for name in ("room_records", "student_records")
    )
    rooms = populate_database(database, tables).rooms()
    students = database.students()

    quarantined_rooms = quarantine_rooms(
        database, find_rejected_rooms(room_records, rooms)
    )
    quarantined_students = quarantine_students(
        database,
        find_rejected_students(
            student_records, rooms_after_feed(room_records, rooms), students
        ),
    )
    loaded = load(database, validate_feeds(room_records, student_records))

    results = [
        (room_records, quarantined_rooms, loaded.rooms),
        (student_records, quarantined_students, loaded.students),
    ]
    for feed, quarantined, added in results:
        assert to_multiset(quarantined, "seq") + to_multiset(
            added, "seq"
        ) == to_multiset(feed, "seq")
        assert to_multiset(quarantined, *feed.columns) < to_multiset(feed)


def test_summary_refresh_reflects_loads_and_deletes(spark, database):
    def assert_summary_up_to_date():
        recomputed = room_statistics(database.rooms(), database.students(), AS_OF)
        assert to_multiset(summary.statistics(), *recomputed.columns) == to_multiset(
            recomputed
        )

    tables = make_edge_case_tables(seed=8)
    summary = RoomSummary(populate_database(database, tables), AS_OF)
    summary.refresh()
    feeds = (
        make_df(spark, tables[name][:60], name)
        for name in ("room_records", "student_records")
    )
    loaded = load(database, validate_feeds(*feeds))
    database.compact()
    summary.refresh()
    RoomSummary(database, AS_OF).refresh()
    assert_summary_up_to_date()

    summary.compact()
    expected_actions = {room_id: "unchanged" for room_id, _ in tables["rooms"]}
    expected_actions |= {
        room_id: "updated" for (room_id,) in collect_tuples(loaded.students, "room")
    }
    expected_actions |= {
        room_id: "inserted" for (room_id,) in collect_tuples(loaded.rooms, "id")
    }
    assert (
        dict(collect_tuples(summary.statistics(), "room_id", "merge_action"))
        == expected_actions
    )
    assert len(set(expected_actions.values())) == 3

    database.remove_rooms(make_df(spark, tables["room_deletes"], "room_deletes"))
    summary.refresh()
    assert_summary_up_to_date()


def test_summary_counts_existing_students_of_late_arriving_room(spark, database):
    summary = RoomSummary(
        populate_database(
            database,
            {"rooms": [], "students": [(1, "S", datetime(2000, 1, 1), "F", 7)]},
        ),
        AS_OF,
    )
    summary.refresh()
    assert summary.statistics().isEmpty()
    database.add_rooms(make_df(spark, [(7, "Late")], "rooms"))
    summary.refresh()
    assert collect_tuples(
        summary.statistics(), "room_id", "number_of_students", "merge_action"
    ) == [(7, 1, "inserted")]
