"""Test each streaming query against a brute-force reference, with uneven micro-batches and a mid-batch failure."""

import json
import os
from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

import pytest

from bunkhouse.plans.reports import room_statistics
from bunkhouse.sources.tables import read_table_stream
from bunkhouse.streaming import (
    alerts,
    batches,
    early_students,
    loads,
    monitors,
    removals,
)
from tests import model
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_stores,
    to_multiset,
    populate_database,
    make_df,
    stop_at_write,
    write_table,
)

AS_OF = date(2021, 12, 18)
TABLES = make_edge_case_tables(seed=9)
SPLIT_FRACTIONS = (0, 0.15, 0.55, 1)


@pytest.fixture
def play(spark, tmp_path):
    """Return a function that streams tables in three micro-batches, failing and retrying the second.

    The first attempt fails on a write to the `stop_at` table or, if none is given, after all its writes commit.
    """

    def write_batch(table_names, batch_index):
        for name in table_names:
            start, end = (
                int(len(TABLES[name]) * fraction)
                for fraction in SPLIT_FRACTIONS[batch_index : batch_index + 2]
            )
            write_table(
                tmp_path / name / f"{batch_index}.parquet",
                name,
                TABLES[name][start:end][::-1],
            )
            os.utime(
                tmp_path / name / f"{batch_index}.parquet",
                (0, 1_700_000_000 + batch_index),
            )

    def run_stream(start_query, *table_names, stop_at=None):
        def process_available():
            start_query(
                *(
                    read_table_stream(spark, f"{tmp_path}/{name}", name, 1)
                    for name in table_names
                )
            ).awaitTermination()

        write_batch(table_names, 0)
        process_available()
        write_batch(table_names, 1)
        write_batch(table_names, 2)
        with stop_at_write(stop_at) if stop_at else stop_after_step():
            process_available()
        process_available()

    return run_stream


@contextmanager
def stop_after_step():
    @contextmanager
    def fail_on_exit(spark):
        yield
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(batches, "released", fail_on_exit)
        yield


@pytest.fixture
def rooms(spark):
    return make_df(spark, TABLES["rooms"], "rooms")


@pytest.fixture
def expected():
    return model.Tables(TABLES["rooms"], TABLES["students"])


def valid_feed_records(feed_name):
    """Yield the `seq` and typed fields of each feed record, skipping records with invalid values."""
    for seq, _, _, *fields in TABLES[feed_name]:
        try:
            yield seq, model.typed(tuple(fields))
        except model.Refused:
            continue


@pytest.mark.parametrize("stop_at", ["student_rows", None])
def test_delivery_load_keeps_report_up_to_date(
    play, database, expected, tmp_path, stop_at
):
    start_query = partial(
        loads.start_delivery_load,
        populate_database(database, TABLES),
        output=str(tmp_path),
        as_of=AS_OF,
    )
    play(start_query, "deliveries", stop_at=stop_at)

    for *_, rooms_text, students_text in TABLES["deliveries"]:
        expected.deliver(rooms_text, students_text)
    assert_stores(database, expected)
    assert json.loads((tmp_path / "result.json").read_bytes()) == expected.reports(
        AS_OF
    )


def test_rooms_are_deduplicated_across_batches(play, database, expected):
    play(
        partial(loads.start_room_load, populate_database(database, TABLES)),
        "room_records",
    )

    inserted_seqs = [
        (seq,)
        for seq, row in valid_feed_records("room_records")
        if expected.add_room(row)
    ]
    assert_stores(database, expected)
    assert to_multiset(database.rooms().select("seq").dropna()) == to_multiset(
        inserted_seqs
    )


def test_students_are_deduplicated_by_id(play, database, expected):
    play(
        partial(loads.start_student_load, populate_database(database, TABLES)),
        "student_records",
    )

    inserted_seqs = [
        (seq,)
        for seq, row in valid_feed_records("student_records")
        if expected.add_student(row)
    ]
    assert_stores(database, expected)
    assert to_multiset(database.students().select("seq").dropna()) == to_multiset(
        inserted_seqs
    )


def test_one_alert_is_emitted_when_room_becomes_mixed_sex(play, database):
    expected = model.Tables(TABLES["rooms"], TABLES["students"][:8])
    populate_database(
        database, {"rooms": TABLES["rooms"], "students": TABLES["students"][:8]}
    )
    play(
        partial(alerts.start_student_load_with_alerts, database),
        "student_records",
        stop_at="student_rows",
    )

    expected_alerts = []
    for seq, row in valid_feed_records("student_records"):
        student_id, _, _, sex, room = row
        sexes = {
            resident[3]
            for resident in expected.students.values()
            if resident[4] == room
        }
        if expected.add_student(row) and sexes and sex not in sexes:
            expected_alerts.append((*expected.rooms[room], seq, student_id, sex))
    assert len(expected_alerts) > 5
    assert to_multiset(
        alerts.mixed_room_alerts(database).read().drop("batch")
    ) == to_multiset(expected_alerts)
    assert_stores(database, expected)


def test_streaming_statistics_match_batch_statistics(spark, play, database, rooms):
    play(
        partial(monitors.start_room_statistics, database, rooms, as_of=AS_OF),
        "students",
    )

    live_df = monitors.live_room_statistics(database, AS_OF).read().drop("batch")
    assert to_multiset(live_df) == to_multiset(
        room_statistics(rooms, make_df(spark, TABLES["students"], "students"), AS_OF),
        *live_df.columns,
    )


def test_late_records_are_counted_by_event_date(play, database, rooms, expected):
    play(partial(monitors.start_feed_quality, database, rooms), "student_records")

    valid_records = dict(valid_feed_records("student_records"))
    flags_by_day = {}
    for seq, _, sent_at, *fields in TABLES["student_records"]:
        if sent_at:
            has_unknown_room = fields[4] is not None and fields[4] not in expected.rooms
            flags_by_day.setdefault(sent_at.date(), []).append(
                (1, None in fields, seq not in valid_records, has_unknown_room)
            )
    daily_totals = [
        (day, *map(sum, zip(*flags))) for day, flags in flags_by_day.items()
    ]
    assert to_multiset(
        monitors.feed_quality(database).read().drop("batch")
    ) == to_multiset(daily_totals)


@pytest.mark.parametrize(
    ("wait", "stop_at"),
    [(timedelta(days=7), "early_students"), (timedelta(seconds=1.5), None)],
)
def test_early_student_join_emits_each_pair_once_regardless_of_arrival_order(
    play, database, rooms, expected, wait, stop_at
):
    start_query = partial(
        early_students.start_early_students, database, rooms, longest_wait=wait
    )
    play(start_query, "room_records", "student_records", stop_at=stop_at)

    expected_pairs = Counter(
        (
            student_seq,
            room_seq,
            room_id,
            student_id,
            (room_sent_at - student_sent_at) // timedelta(seconds=1),
        )
        for room_seq, _, room_sent_at, room_id, _ in TABLES["room_records"]
        for student_seq, _, student_sent_at, student_id, *_, room in TABLES[
            "student_records"
        ]
        if None not in (room_sent_at, student_sent_at, room)
        and room == room_id
        and room not in expected.rooms
        if student_sent_at < room_sent_at <= student_sent_at + wait
    )
    assert expected_pairs
    assert (
        to_multiset(early_students.early_students(database).read().drop("batch"))
        == expected_pairs
    )


@pytest.mark.parametrize("stop_at", ["room_removals", None])
def test_removals_are_applied_and_recorded_exactly_once(play, database, stop_at):
    play(
        partial(removals.start_room_removals, populate_database(database, TABLES)),
        "room_deletes",
        stop_at=stop_at,
    )

    removed_room_ids = {room_id for room_id, _ in TABLES["room_deletes"]}
    expected_removals = [
        ("rooms", *room, room[0])
        for room in TABLES["rooms"]
        if room[0] in removed_room_ids
    ]
    expected_removals += [
        ("students", *student[:2], student[4])
        for student in TABLES["students"]
        if student[4] in removed_room_ids
    ]
    assert to_multiset(
        removals.removed_rows(database).read().drop("batch")
    ) == to_multiset(expected_removals)
    remaining_rooms = [
        room for room in TABLES["rooms"] if room[0] not in removed_room_ids
    ]
    assert_stores(
        database,
        model.Tables(
            remaining_rooms,
            [row for row in TABLES["students"] if row[4] not in removed_room_ids],
        ),
    )


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, database, tmp_path
):
    write_table(tmp_path / "inbox/1.parquet", "room_records", [(1, 1, None, 1, "A")])
    query = loads.start_room_load(
        database,
        read_table_stream(spark, f"{tmp_path}/inbox", "room_records"),
        "0.1 seconds",
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "2.parquet",
            "room_records",
            [(2, 2, None, 2, "a"), (3, 2, None, 2, "B")],
        )
        (tmp_path / "2.parquet").rename(tmp_path / "inbox/2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_stores(database, model.Tables([(1, "A"), (2, "B")]))


def test_concurrent_streams_keep_database_consistent(spark, database, tmp_path):
    def make_input_stream(table_name):
        write_table(tmp_path / table_name / "1.parquet", table_name, TABLES[table_name])
        return read_table_stream(spark, f"{tmp_path}/{table_name}", table_name)

    populate_database(database, TABLES)
    queries = [
        loads.start_student_load(database, make_input_stream("student_records")),
        removals.start_room_removals(database, make_input_stream("room_deletes")),
    ]
    for query in queries:
        query.awaitTermination()

    assert set(to_multiset(database.students(), "room")) <= set(
        to_multiset(database.rooms(), "id")
    )
    removed_df = removals.removed_rows(database).read().where("table_name = 'students'")
    assert to_multiset(database.students(), "id") + to_multiset(
        removed_df, "id"
    ) == to_multiset(database.student_rows.read(), "id")
