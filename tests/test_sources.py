"""Tests for the JSON file readers. The malformed inputs are synthetic."""

import json
from random import Random

import pytest
from pyspark.errors import PySparkException

from bunkhouse.schema import ROOMS
from bunkhouse.sources import large_arrays
from bunkhouse.sources.deliveries import parse_delivery_records
from bunkhouse.sources.json_arrays import read_json_arrays
from bunkhouse.sources.json_lines import read_json_lines
from bunkhouse.sources.large_arrays import parse_in_segments, read_segments
from bunkhouse.sources.numbered_files import find_files
from tests import model
from tests.support import MANY_PARTITIONS, NUMBERS, to_multiset, make_df, collect_tuples

COLUMNS = "id bigint, name string"


def test_array_reader_preserves_positions_and_reports_malformed_files(
    spark, tmp_path, caplog
):
    files = {
        1: '[{"name": " Дом ", "id": 7, "extra": {"id": 8}},\n {"id": "7"}, {}]'.encode(),
        -2: b"[]",
        3: b'[{"id": 1}, {"id": 2',
        4: b"",
        5: '[{"name": "é"}]'.encode("latin-1"),
    }
    for file_id, content in files.items():
        (tmp_path / f"{file_id}.json").write_bytes(content)
    (tmp_path / "_SUCCESS").touch()

    result = read_json_arrays(spark, str(tmp_path), ["id", "name"])

    assert to_multiset(result.records) == to_multiset(
        [(1, 1, "7", " Дом "), (1, 2, "7", None), (1, 3, None, None)]
    )
    assert to_multiset(result.malformed) == to_multiset([(3,), (4,), (5,)])
    assert result.malformed_path in caplog.text


def test_all_malformed_file_ids_are_written_to_parquet(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_id in range(60):
        (tmp_path / f"inbox/{file_id}.json").write_text(
            "[{}" if file_id % 2 else "[{}]"
        )
    read_json_arrays(
        spark, f"{tmp_path}/inbox", ["id"], malformed_path=f"{tmp_path}/malformed"
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/malformed")) == to_multiset(
        (file_id,) for file_id in range(1, 60, 2)
    )


def test_all_readers_preserve_numeric_literals(spark, tmp_path):
    json_objects = [f'{{"name": {number}}}' for number in NUMBERS]
    json_array = f"[{', '.join(json_objects)}]"
    (tmp_path / "rooms.json").write_text(json_array)
    (tmp_path / "rooms.jsonl").write_text("\n".join(json_objects))
    result_dfs = [
        read_json_arrays(spark, f"{tmp_path}/rooms.json", ["name"]).records,
        read_json_arrays(
            spark, f"{tmp_path}/rooms.json", ["name"], task_bytes=10
        ).records,
        read_json_lines(spark, f"{tmp_path}/rooms.jsonl", "name string"),
        parse_delivery_records(
            make_df(spark, [(1, None, None, json_array, None)], "deliveries"), ROOMS
        ),
    ]
    for df in result_dfs:
        assert to_multiset(df, "name") == to_multiset((number,) for number in NUMBERS)


def edge_case_records(count, rng):
    values = [
        "}",
        '"}',
        "},{",
        "\\",
        '\\"}]',
        "{{",
        "é}🏠",
        {"id": {}},
        [{"a": "}"}, {}],
        None,
    ]
    return [
        {"note": rng.choice(values), "id": index, "name": rng.choice(values)}
        for index in range(count)
    ]


def test_large_and_small_arrays_parse_consistently(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50000",
            "spark.sql.sources.binaryFile.maxLength": "1000",
        }
    )
    large_json = json.dumps(edge_case_records(6000, Random(1)), ensure_ascii=False)
    texts = {1: large_json, 2: '[{"id": 1}]', 3: large_json[:-1]}
    for file_id, text in texts.items():
        (tmp_path / f"{file_id}.json").write_bytes(text.encode())

    result = read_json_arrays(spark, str(tmp_path), model.ROOM_FIELDS, task_bytes=1000)

    assert to_multiset(result.malformed) == to_multiset([(3,)])
    assert to_multiset(result.records) == to_multiset(
        (file_id, pos, *record)
        for file_id in (1, 2)
        for pos, record in enumerate(model.parse(texts[file_id], model.ROOM_FIELDS), 1)
    )


def test_malformed_large_file_is_rejected_with_bounded_segment_size(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    valid_json = json.dumps(
        [
            {"id": index, "name": f"r{index}", "tags": [{"a": 1}]}
            for index in range(3000)
        ]
    )
    missing_quote = valid_json.replace('"r9"', '"r9', 1)
    missing_brace = valid_json.replace("}]}", "}]", 1)
    texts = [
        valid_json,
        *(missing_quote, missing_quote.replace('"r2990"', 'r2990"')),
        *(
            missing_brace,
            missing_brace.replace('{"id": 2990', '"id": 2990'),
            missing_brace[:-1] + "}]",
        ),
        *(
            f'{{"students": {valid_json}}}',
            valid_json[:-1],
            f"[{valid_json}]",
            valid_json.replace(": 1500", ": 01500"),
        ),
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.json").write_text(text)

    files = find_files(spark, str(tmp_path))
    assert (
        read_segments(files, files.arrays, block_bytes=2000)
        .selectExpr("max(length(text))")
        .first()[0]
        < 2100
    )
    result = read_json_arrays(spark, str(tmp_path), ["id"], task_bytes=2000)
    assert to_multiset(result.malformed) == to_multiset(
        (file_id,) for file_id in range(1, len(texts))
    )
    assert to_multiset(result.records) == to_multiset(
        (0, index + 1, str(index)) for index in range(3000)
    )


@pytest.mark.parametrize("splits", [1, 8])
def test_long_null_byte_run_is_rejected_with_bounded_block_size(
    spark, configure, tmp_path, monkeypatch, splits
):
    configure({"spark.sql.files.minPartitionNum": str(splits)})
    monkeypatch.setattr(large_arrays, "BRACELESS_BYTES", 1000)
    (tmp_path / "1.json").write_bytes(b'[{"id": 1}, {"id": 2}' + bytes(100_000))
    files = find_files(spark, str(tmp_path))
    assert (
        large_arrays._read_blocks(files, files.arrays, 100)
        .selectExpr("max(size)")
        .first()[0]
        <= 100 + 1000
    )
    assert collect_tuples(read_segments(files, files.arrays), "file_id", "text") == [
        (1, None)
    ]


@pytest.mark.parametrize("block_bytes", [1, 150])
def test_segmented_parse_matches_whole_file_records_and_errors(
    spark, configure, tmp_path, block_bytes
):
    configure(
        {
            **MANY_PARTITIONS,
            "spark.sql.files.maxPartitionBytes": "600",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = Random(2)
    texts = [
        "[]",
        "}",
        "[{}",
        "[{}]}",
        "[{}] ",
        "[{}][{}]",
        "{}",
        "[{},1]",
        "[[{}]]",
        "\N{BYTE ORDER MARK}[{}]",
    ]
    for case_index in range(120):
        chars = list(
            json.dumps(
                edge_case_records(rng.randrange(25), rng), indent=rng.choice([None, 0])
            )
        )
        if case_index % 2:
            chars[rng.randrange(len(chars))] = rng.choice(["", *'[]{},"\\'])
        texts.append("".join(chars))
    expected, actual = {}, {}
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.json").write_bytes(text.encode())
        try:
            expected[file_id] = dict(enumerate(model.parse(text, model.ROOM_FIELDS)))
        except model.Refused:
            expected[file_id] = None

    files = find_files(spark, str(tmp_path))
    segments = collect_tuples(
        parse_in_segments(files, files.arrays, model.ROOM_FIELDS, block_bytes)
    )

    for file_id, records, offset in sorted(
        segments, key=lambda segment: segment[1] is None
    ):
        actual[file_id] = (
            None
            if records is None
            else actual.get(file_id, {}) | dict(enumerate(records, offset))
        )
    assert actual == expected
    assert len(segments) > 2 * len(texts)


def test_single_empty_file_is_malformed(spark, tmp_path):
    (tmp_path / "rooms.json").touch()
    assert collect_tuples(
        read_json_arrays(spark, f"{tmp_path}/rooms.json", ["id"]).malformed
    ) == [(0,)]


def test_empty_directory_has_no_records(spark, tmp_path):
    assert read_json_arrays(spark, str(tmp_path), ["id"]).records.isEmpty()
    assert read_json_lines(spark, str(tmp_path), COLUMNS).isEmpty()


@pytest.mark.parametrize(
    "names", [["rooms.json"], ["1.json", "01.json"], ["1.json", "1.jsonl"]]
)
def test_find_files_rejects_missing_or_duplicate_file_numbers(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text("[]")
    with pytest.raises(ValueError, match="number"):
        find_files(spark, str(tmp_path))


def test_directory_with_special_characters_is_listed_with_file_sizes(spark, tmp_path):
    input_dir = tmp_path / "a b%20; length=9;"
    input_dir.mkdir()
    (input_dir / "1.json").write_text("[{}]")
    (input_dir / "2.json").touch()
    assert sorted(
        (file.number, file.size) for file in find_files(spark, str(input_dir)).arrays
    ) == [(1, 4), (2, 0)]
    assert to_multiset(
        read_json_arrays(spark, str(input_dir), ["id"], task_bytes=1).records
    ) == to_multiset([(1, 1, None)])


def test_readers_reject_mixed_json_and_jsonl_files(spark, tmp_path):
    (tmp_path / "1.json").write_text("[{}]")
    (tmp_path / "2.jsonl").write_text("{}")
    with pytest.raises(ValueError, match="has JSON Lines"):
        read_json_arrays(spark, str(tmp_path), ["id"])
    with pytest.raises(ValueError, match="Not every file"):
        read_json_lines(spark, str(tmp_path), COLUMNS)


def test_line_numbers_are_contiguous_across_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    names = [None, "", " a ", "🏠\n\N{LINE SEPARATOR}", '"\\']
    expected = []
    for file_id, line_count in ((3, 2000), (10, 1), (11, 20)):
        rows = [
            (file_id, line, None if line % 5 == 0 else -line, names[line % 5])
            for line in range(1, line_count + 1)
        ]
        lines = (
            json.dumps({"id": row[2], "name": row[3]}, ensure_ascii=False)
            for row in rows
        )
        (tmp_path / f"{file_id}.jsonl").write_bytes(
            ("\r\n" if file_id == 11 else "\n").join(lines).encode()
        )
        expected += rows
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert to_multiset(read_json_lines(spark, str(tmp_path), COLUMNS)) == to_multiset(
        expected
    )


def test_blank_lines_are_skipped_but_counted(spark, tmp_path):
    (tmp_path / "students.jsonl").write_text('{"id": 1}\n\n \n{"id": 2}\n')
    assert to_multiset(
        read_json_lines(spark, f"{tmp_path}/students.jsonl", "id bigint")
    ) == to_multiset([(0, 1, 1), (0, 4, 2)])


@pytest.mark.parametrize(
    "line",
    ['{"id": 2', '{"id": 2} x', '{"id": 2}, {"id": 3}', '[{"id": 2}]', '{"id": "two"}'],
)
def test_malformed_line_fails_the_read(spark, tmp_path, line):
    (tmp_path / "9.jsonl").write_text(f'{{"id": 1}}\n{line}\n')
    with pytest.raises(PySparkException, match="Malformed line 2 in file 9"):
        read_json_lines(spark, str(tmp_path), COLUMNS).count()
