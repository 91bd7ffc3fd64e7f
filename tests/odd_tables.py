"""Generate small random input tables with many key conflicts, nulls, invalid values and edge-case strings.

All names and malformed JSON are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests import model

ROOM_NAMES = [
    *(
        "",
        " ",
        " a ",
        "None",
        "null",
        "007",
        "<&>]]>",
        'q"\\',
        "a\nb",
        "a\r\nb",
        "a\tb",
        "🏠" * 10,
        "北楼",
    ),
    *(
        "Café",
        "CAFE",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "Дом",
        "ДОМ",
        "a b",
        "a\N{NO-BREAK SPACE}b",
        "a-b",
    ),
    *(f"{letter}{number}" for letter in "Rr" for number in range(25)),
]
ROOM_IDS = [-(2**63), 2**63 - 1, *range(-2, 45)]
STUDENT_NAMES = ["", "Ana Vel", "ANA VÉL", "Ana  Vel", "Bo Tarn", "x" * 100]
BIRTHDAYS = [
    *(
        "2000-12-18",
        "2000-12-18T00:00:01",
        "2000-12-17 23:59:59.5",
        "2000-02-29T12:00:00.499999",
    ),
    *(
        "2017-10-15 00:00:00",
        "1000-01-01",
        "1582-10-10",
        "2022-06-01",
        "2024-06-01",
        "9999-12-31T23:59:59",
    ),
]
BAD_STUDENT_VALUES = [
    (1, "x" * 101),
    (2, "2001-02-29"),
    (2, "2001"),
    (2, ""),
    (3, "X"),
    (3, " F"),
]


def make_edge_case_tables(seed):
    """Return the six input tables as lists of tuples, keyed by table name."""
    rng = Random(seed)

    def inject_nulls(row):
        return tuple(None if rng.random() < 0.04 else value for value in row)

    def make_room():
        return rng.choice(ROOM_IDS), rng.choice(ROOM_NAMES)

    def make_student():
        field_choices = (STUDENT_NAMES, BIRTHDAYS, "MFmf", ROOM_IDS)
        return rng.randrange(200), *map(rng.choice, field_choices)

    def make_raw_room():
        return inject_nulls((1, "x" * 11) if rng.random() < 0.02 else make_room())

    def make_raw_student():
        row = list(make_student())
        if rng.random() < 0.015:
            field_index, row[field_index] = rng.choice(BAD_STUDENT_VALUES)
        return inject_nulls(row)

    def make_timestamp():
        offset = timedelta(
            days=rng.randrange(20), microseconds=rng.choice([0, 0, 1, 1_500_000])
        )
        return inject_nulls([datetime(2017, 10, 5) + offset])[0]

    def make_json_payload(make_record, fields, record_limit):
        records = [
            dict(zip(fields, make_record())) for _ in range(rng.randrange(record_limit))
        ]
        for record in records:
            if rng.random() < 0.2:
                record[rng.choice(["ID", "note"])] = rng.choice([None, {"id": 1}, "}]"])
        text = json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        invalid_payloads = [
            None,
            "",
            text[:-1],
            f"{text} x",
            f"{text[:-1]},]",
            f'{{"all": {text}}}',
        ]
        return rng.choice(invalid_payloads) if rng.random() < 0.1 else text

    def make_feed(make_record, count):
        return [
            (3 * seq - 50, seq // 8, make_timestamp(), *make_record())
            for seq in range(count)
        ]

    initial_tables = model.Tables()
    for _ in range(16):
        initial_tables.add_room(make_room())
    for _ in range(70):
        initial_tables.add_student(model.typed(make_student()))
    for student_id, name, *other_fields in list(initial_tables.students.values())[:4]:
        initial_tables.add_student((-1 - student_id, name.upper(), *other_fields))
    deliveries = [
        (
            7 * i - 30,
            rng.choice(["north", "North", "", "a/b 'c'", None]),
            make_timestamp(),
            make_json_payload(make_raw_room, model.ROOM_FIELDS, 6),
            make_json_payload(make_raw_student, model.STUDENT_FIELDS, 14),
        )
        for i in range(30)
    ]
    return {
        "rooms": list(initial_tables.rooms.values()),
        "students": list(initial_tables.students.values()),
        "deliveries": deliveries,
        "room_records": make_feed(make_raw_room, 120),
        "student_records": make_feed(make_raw_student, 320),
        "room_deletes": 2
        * [
            (*inject_nulls([rng.choice(ROOM_IDS)]), make_timestamp()) for _ in range(20)
        ],
    }
