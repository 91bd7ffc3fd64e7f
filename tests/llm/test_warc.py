"""Test WARC reading and writing. The embedded records and corrupt archives are synthetic."""

import gzip
from datetime import UTC, datetime
from hashlib import sha256

import pytest

from bunkhouse.llm.warc import index_pages, read_pages, write_warc
from bunkhouse.llm.warc_reader import read_warc
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import to_multiset, make_df, collect_tuples


def make_pages(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    ).repartition(2)


def record(block, length=None):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (length or len(block), block)
    )


def read_warc_records(data):
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, data[length : length + 4]) == ("WARC/1.1", b"\r\n\r\n")
        yield fields, data[:length].partition(b"\r\n\r\n")[2]
        data = data[length + 4 :]


@pytest.mark.parametrize("split_bytes", [37, 500, 1 << 20])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    inner = record(b"inner")
    # The last two embedded cases end exactly on a real record boundary, so their offset chains merge with the real one.
    blocks = [b"", inner * 6, record(inner), b"WARC/1.0\r\n", b"\xff\0" * 200]
    blocks += [inner[:-4], b"x" + inner + inner[:-4], b"z"]
    (tmp_path / "with space%20.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "empty.warc").touch()
    archives = read_warc(spark, str(tmp_path), split_bytes)
    assert [
        block
        for _, block in sorted(collect_tuples(archives.records, "offset", "block"))
    ] == blocks
    assert archives.breaks.isEmpty()


def test_ignores_gzip_members_embedded_in_payloads(spark, tmp_path):
    # With compresslevel=0, gzip members inside a payload appear verbatim in the archive.
    blocks = [
        gzip.compress(record(b"inner")) * 3,
        b"\x1f\x8b\x08" * 9,
        random_text(20_000, 1).encode(),
        b"",
    ]
    archive = b"".join(
        gzip.compress(record(block), compresslevel=0) for block in blocks
    )
    (tmp_path / "whole.warc.gz").write_bytes(archive)
    (tmp_path / "cut.warc.gz").write_bytes(archive[:-1])
    archives = read_warc(spark, str(tmp_path), 20_000)
    assert to_multiset(archives.records, "block") == to_multiset(
        (block,) for block in blocks + blocks[:-1]
    )
    assert [path.rpartition("/")[2] for path, _ in collect_tuples(archives.breaks)] == [
        "cut.warc.gz"
    ]


def test_corrupt_archive_is_read_up_to_first_error_and_reported(spark, tmp_path):
    valid_record = record(b"whole")
    files = {
        "cut": valid_record + valid_record[:-1],
        "junk": b"junk" + valid_record,
        "length": valid_record + record(b"wrong", 3) + valid_record * 9,
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    archives = read_warc(spark, str(tmp_path), 100)
    name = "substring_index(path, '/', -1)"
    assert to_multiset(archives.records.selectExpr(name, "offset")) == to_multiset(
        [("cut", 0), ("length", 0)]
    )
    errors_df = archives.breaks.selectExpr(name, "offset")
    assert to_multiset(errors_df) == to_multiset(
        [("cut", len(valid_record)), ("junk", 0), ("length", len(valid_record))]
    )
    with pytest.raises(ValueError, match="no whole record"):
        read_pages(spark, str(tmp_path))


def test_parses_case_insensitive_header_names_and_folded_lines(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        b"WARC/1.1\r\nNote: one\r\n\ttwo\r\nnote: 3\r\nCONTENT-LENGTH:0\r\n\r\n\r\n\r\n"
    )
    actual = collect_tuples(read_warc(spark, f"{tmp_path}/a.warc").records, "headers")
    assert actual == [({"note": "one two", "content-length": "0"},)]


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "s" * 99
    embedded_warc = record(b"forged").decode() * 3
    long_html = random_text(200_000, 1)
    rows = [
        (7, "http://a", duplicate_html),
        (3, "http://b c\r\nX: y", duplicate_html),
        (3, None, duplicate_html),
        (None, "http://d", duplicate_html),
    ]
    rows += [(1, "", short_html), (2, "u" * 10**6, short_html), (4, "http://e", None)]
    rows += [(5, "http://f", embedded_warc), (6, "http://g", long_html)]
    path = f"{tmp_path}/archives"
    write_warc(make_pages(spark, rows), path, datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC))

    written_records = [
        entry
        for file in tmp_path.glob("archives/*.warc")
        for entry in read_warc_records(file.read_bytes())
    ]
    expected_payloads = [
        b"" if page_id in (7, None) else (html or "").encode()
        for page_id, _, html in rows
    ]
    assert to_multiset(payload for _, payload in written_records) == to_multiset(
        expected_payloads
    )
    assert {fields["WARC-Date"] for fields, _ in written_records} == {
        "2020-01-02T03:04:05Z"
    }

    records_df = read_pages(spark, path, split_bytes=100_000)
    assert to_multiset(records_df, "page_id", "payload") == to_multiset(
        zip((row[0] for row in rows), expected_payloads)
    )
    assert to_multiset(records_df.where("page_id < 4"), "url") == to_multiset(
        [("",), (None,), (None,), ("http://b%20c%0D%0AX:%20y",)]
    )
    input_payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected_revisits = dict.fromkeys((7, None), ("revisit", 3))
    assert to_multiset(index_pages(records_df)) == to_multiset(
        (
            page_id,
            len(data),
            sha256(data).hexdigest(),
            *expected_revisits.get(page_id, ("response", None)),
        )
        for page_id, data in input_payloads
    )
