"""Tests for tables, databases and scratch storage."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bunkhouse.storage import joining
from bunkhouse.storage.database import Database
from bunkhouse.storage.files import FileSystem
from bunkhouse.storage.joining import concat_files
from bunkhouse.storage.scratch import (
    materialize,
    materialize_counted,
    released,
    shared_folder,
)
from tests.support import MANY_PARTITIONS, to_multiset, make_df, stop_at_write

BIRTHDAY = datetime(2017, 10, 15)
ROOMS = [(1, " Дом "), (2, "")]
STUDENTS = [(10, "Ana", BIRTHDAY, "F", 1), (20, "Bo", datetime(1000, 1, 1), "M", 2)]


@pytest.fixture
def filled(spark, database):
    database.add_rooms(make_df(spark, ROOMS, "rooms"))
    database.add_students(make_df(spark, STUDENTS, "students"))
    return database


def assert_table_contents(database, expected_rooms, expected_students):
    """Assert the contents of both tables through the Database API and the catalog views."""
    for name, rows in (("rooms", expected_rooms), ("students", expected_students)):
        view_df = database.spark.table(f"{database.name}.{name}")
        assert (
            to_multiset(view_df)
            == to_multiset(getattr(database, name)(), *view_df.columns)
            == to_multiset(rows)
        )


def test_database_reopens_after_catalog_entries_are_dropped(spark, filled):
    for view in ("rooms", "students"):
        spark.sql(f"DROP VIEW {filled.name}.{view}")
    for table in (filled.room_rows, filled.student_rows, filled.room_removals):
        spark.sql(f"DROP TABLE {table.name}")
    assert_table_contents(
        Database(spark.newSession(), filled.name.upper(), filled.warehouse),
        ROOMS,
        STUDENTS,
    )


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    database = Database(spark, "quoted", str(tmp_path / "it's 100% é"))
    database.add_rooms(make_df(spark, ROOMS, "rooms"))
    database.compact()
    assert_table_contents(database, ROOMS, [])


def test_invalid_conflicting_or_unknown_database_names_are_rejected(
    spark, database, tmp_path
):
    with pytest.raises(ValueError, match="only ASCII letters"):
        Database(spark, "a; DROP DATABASE b", str(tmp_path))
    with pytest.raises(ValueError, match="already has a database"):
        Database(spark, database.name, str(tmp_path / "elsewhere"))
    with pytest.raises(FileNotFoundError):
        Database.existing(spark, "mistyped", database.warehouse)


def test_failed_write_leaves_table_unchanged(spark, database):
    table = database.table("numbers", "id bigint")
    table.append(spark.range(2))
    failing_df = spark.range(0, 100, numPartitions=20).where(
        "assert_true(id < 99) IS NULL"
    )
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert (
        to_multiset(table.read(), "id")
        == to_multiset(spark.table(table.name), "id")
        == to_multiset([(0,), (1,)])
    )


def test_labeled_writes_stay_idempotent_after_rewrite(spark, database):
    table = database.table("numbers", "id bigint")
    table.append(spark.range(1), label="first-write")
    snapshot_df = table.read()
    table.rewrite(table.read())
    retried_df = table.append(spark.range(5), label="first-write")
    table.replace(spark.range(5), label="first-write")
    table.append(spark.range(1, 2))
    assert to_multiset(retried_df) == to_multiset(snapshot_df) == to_multiset([(0, 1)])
    assert to_multiset(table.read()) == to_multiset([(0, 1), (1, 2)])


def test_room_removal_cascades_and_allows_id_reuse(spark, filled):
    filled.remove_rooms(make_df(spark, [(1,), (1,), (None,), (99,)], "room_id bigint"))
    assert_table_contents(filled, ROOMS[1:], STUDENTS[1:])

    new_rooms = [(1, "Again"), (99, "Later")]
    filled.add_rooms(make_df(spark, new_rooms, "rooms"))
    assert_table_contents(filled, ROOMS[1:] + new_rooms, STUDENTS[1:])

    filled.compact()
    assert_table_contents(filled, ROOMS[1:] + new_rooms, STUDENTS[1:])
    assert to_multiset(filled.student_rows.read(), "id") == to_multiset([(20,)])
    assert filled.room_rows.read().count() == 3


@pytest.mark.parametrize("table", ["room_rows", "room_removals"])
def test_interrupted_compaction_preserves_table_contents(spark, filled, table):
    filled.remove_rooms(make_df(spark, [(1,)], "room_id bigint"))
    with stop_at_write(table):
        filled.compact()
    assert_table_contents(
        Database(spark, filled.name, filled.warehouse), ROOMS[1:], STUDENTS[1:]
    )


def test_keyed_table_returns_latest_row_per_key(spark, database):
    table = database.keyed_table("notes", ["id"], "id bigint, name string")
    table.upsert(make_df(spark, [(1, "old"), (2, "kept")], "rooms"))
    table.upsert(make_df(spark, [(1, None), (3, "new")], "rooms"))
    expected = to_multiset([(1, None, 2), (2, "kept", 1), (3, "new", 2)])
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(f"{database.name}.notes"))
        == expected
    )
    table.compact()
    assert to_multiset(table.read()) == to_multiset(table.rows.read()) == expected


def test_released_removes_only_scratch_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    paths_before = set(Path(shared_folder(spark)).iterdir())
    with released(spark):
        scoped_df, match_count = materialize_counted(spark.range(10), F.col("id") > 6)
        assert (scoped_df.count(), match_count) == (10, 3)
        assert all(shared_folder(spark) in file for file in scoped_df.inputFiles())
    assert set(Path(shared_folder(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_listing_handles_special_characters_and_skips_hidden_files(spark, tmp_path):
    names = ["a,b", "c}", "d e%20"]
    for name in [*names, "_hidden", ".hidden"]:
        (tmp_path / name).touch()
    assert FileSystem(spark, str(tmp_path)).names(str(tmp_path)) == names


def test_parts_are_merged_with_native_file_system_concat(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    # Hadoop's raw local file system has the same `concat` call as HDFS.
    fs._store = fs._store.getRawFileSystem()
    (tmp_path / "part").write_bytes(b"rows")
    fs.link([b"[", f"{tmp_path}/part", b"]"], f"{tmp_path}/whole")
    assert (tmp_path / "whole").read_bytes() == b"[rows]"


@pytest.mark.parametrize("is_mounted", [True, False])
@pytest.mark.parametrize("ending", [[], [b"]", b"}\n"]])
def test_concat_files_falls_back_to_executors_without_native_concat(
    spark, configure, tmp_path, monkeypatch, is_mounted, ending
):
    configure({**MANY_PARTITIONS, "spark.sql.files.maxPartitionBytes": "500"})
    monkeypatch.setattr(joining, "_TASK_BYTES", 1000)
    if not is_mounted:
        monkeypatch.setattr(FileSystem, "mounted", lambda fs, path: None)
    contents = [b"{", b"["]
    for part in range(12):
        contents += [
            b"," * (part % 2),
            "".join(f"é {part} {line}\r\n" for line in range(100)).encode(),
        ]
        (tmp_path / str(len(contents) - 1)).write_bytes(contents[-1])
    parts = [
        f"{tmp_path}/{index}" if len(content) > 1 else content
        for index, content in enumerate(contents)
    ]

    spark.sparkContext.setJobGroup(str(tmp_path), "joining")
    concat_files(spark, [*parts, *ending], f"{tmp_path}/whole")

    assert (tmp_path / "whole").read_bytes() == b"".join([*contents, *ending])
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))
