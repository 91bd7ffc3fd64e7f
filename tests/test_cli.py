"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from bunkhouse.cli import main
from tests.support import collect_tuples, write_data_dir, write_table

ROOMS = [{"id": 1, "name": "Attic"}, {"id": 2, "name": "Cellar"}]
STUDENTS = [{"id": 1, "name": "S", "birthday": "2000-01-01", "sex": "F", "room": 2}]


@pytest.fixture
def inputs(spark, tmp_path):
    (tmp_path / "rooms.json").write_text(json.dumps(ROOMS))
    (tmp_path / "students.json").write_text(json.dumps(STUDENTS))
    return [f"{tmp_path}/rooms.json", f"{tmp_path}/students.json"]


def test_run_then_remove_then_report(inputs, tmp_path, monkeypatch):
    monkeypatch.setenv("BUNKHOUSE_DATABASE", "from_environment")
    monkeypatch.setenv("BUNKHOUSE_WAREHOUSE", str(tmp_path))
    output_args = ["--output", str(tmp_path), "--as-of", "2021-12-18"]

    assert main(["run", *inputs, "json", *output_args]) == 0
    youngest_rooms = [{"room_id": 2, "room_name": "Cellar", "average_age": 21}]
    assert json.loads((tmp_path / "result.json").read_text())[1] == {
        "by_minimal_average_age": youngest_rooms
    }

    assert (
        main(["report", "json", *output_args, "--report", "by_age_difference=0"]) == 0
    )
    assert json.loads((tmp_path / "result.json").read_text()) == [
        {"by_age_difference": []}
    ]

    assert main(["remove-rooms", "2", "7"]) == main(["compact"]) == 0
    assert (
        main(["report", "json", *output_args, "--folders", "--report", "by_students"])
        == 0
    )
    lines = "".join(
        file.read_text() for file in tmp_path.glob("by_students/part-*")
    ).splitlines()
    assert list(map(json.loads, lines)) == [
        {"room_id": 1, "room_name": "Attic", "number_of_students": 0}
    ]


def test_check_reports_rejected_files(inputs, tmp_path, capsys):
    # The file is intentionally truncated.
    (tmp_path / "students.json").write_text('[{"id": 1')
    assert main(["check", *inputs]) == 1
    assert "refused students file 0: malformed_file" in capsys.readouterr().out


def test_follow_loads_available_deliveries(spark, tmp_path):
    write_table(
        tmp_path / "inbox/1.parquet",
        "deliveries",
        [(1, None, None, json.dumps(ROOMS), json.dumps(STUDENTS))],
    )
    assert (
        main(
            [
                "follow",
                f"{tmp_path}/inbox",
                "xml",
                "--database",
                "followed",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        "<room_name>Cellar</room_name><number_of_students>1<"
        in (tmp_path / "result.xml").read_text()
    )


def test_follow_reports_rejected_files(spark, tmp_path, capsys):
    # The rooms file is intentionally truncated.
    write_table(
        tmp_path / "inbox/1.parquet", "deliveries", [(1, None, None, "[", "[]")]
    )
    command = [
        "follow",
        f"{tmp_path}/inbox",
        "json",
        "--database",
        "followed_badly",
        "--output",
        str(tmp_path),
    ]
    assert main(command) == 1
    assert "refused rooms file 1: malformed_file" in capsys.readouterr().out
    assert main(command) == 0


def test_load_ingests_one_table_at_a_time(inputs, capsys):
    for table, path in zip(("rooms", "students"), inputs):
        assert main(["load", table, path, "--database", "one_by_one"]) == 0
    assert (
        capsys.readouterr().out
        == "added 2 rooms and 0 students\nadded 0 rooms and 1 students\n"
    )


def test_query_writes_result_as_parquet(spark, tmp_path):
    input_dir = write_data_dir(tmp_path / "tables", {"rooms": [(1, "Attic")]})
    assert main(["query", "room_occupancy", input_dir, f"{tmp_path}/result"]) == 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result")) == [(1, "Attic", 0)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["run", "absent.json", "absent.json", "json", "--database", "db"],
            "No such file",
        ),
        (
            ["run", "absent.json", "absent.json", "csv", "--database", "db"],
            "invalid choice",
        ),
        (["report", "xml", "--database", "mistyped"], "No database"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert complaint in capsys.readouterr().err
