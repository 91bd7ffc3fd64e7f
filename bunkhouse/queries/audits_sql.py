"""DuckDB SQL equivalents of the queries in `queries.audits`."""

from bunkhouse.queries.rules_sql import (
    BAD_STUDENT_VALUE,
    NULL_STUDENT_FIELD,
    TYPED_STUDENT_RECORDS,
    name_key,
    to_datetime,
)

BAD_VALUE_REPORT = f"""
SELECT 'room_records' AS table_name, seq, 'name' AS field_name, file_id, name AS raw_value
FROM room_records WHERE length(name) > 10
UNION ALL SELECT 'student_records', seq, 'name', file_id, name FROM student_records WHERE length(name) > 100
UNION ALL SELECT 'student_records', seq, 'sex', file_id, sex FROM student_records WHERE sex NOT IN ('M', 'F', 'm', 'f')
UNION ALL SELECT 'student_records', seq, 'birthday', file_id, birthday FROM student_records
WHERE birthday IS NOT NULL AND {to_datetime("birthday")} IS NULL"""

_ROOM_RULES = f"""count(*) AS rows_checked, count(*) FILTER (id IS NULL OR name IS NULL) AS null_field,
    count(*) FILTER (length(name) > 10) AS bad_value, count(id) - count(DISTINCT id) AS repeated_id,
    count(name) - count(DISTINCT {name_key("name")}) AS repeated_name"""
_STUDENT_RULES = f"""count(*) AS rows_checked, count(*) FILTER ({NULL_STUDENT_FIELD}) AS null_field,
    count(id) - count(DISTINCT id) AS repeated_id"""

CONSTRAINT_AUDIT = f"""
WITH counts AS (
    SELECT 'rooms' AS table_name, {_ROOM_RULES} FROM rooms
    UNION ALL BY NAME SELECT 'room_records' AS table_name, {_ROOM_RULES} FROM room_records
    UNION ALL BY NAME
    SELECT 'students' AS table_name, {_STUDENT_RULES},
           count(*) FILTER (length(name) > 100 OR sex NOT IN ('M', 'F', 'm', 'f')) AS bad_value,
           count(room) FILTER (room NOT IN (SELECT id FROM rooms)) AS unknown_room
    FROM students
    UNION ALL BY NAME
    SELECT 'student_records' AS table_name, {_STUDENT_RULES}, count(*) FILTER ({BAD_STUDENT_VALUE}) AS bad_value,
           count(room) FILTER (room NOT IN (
               SELECT id FROM rooms UNION SELECT id FROM room_records WHERE id IS NOT NULL)) AS unknown_room
    FROM student_records)
SELECT table_name, rule_name, violations, rows_checked FROM counts
UNPIVOT (violations FOR rule_name IN (null_field, bad_value, repeated_id, repeated_name, unknown_room))"""

IGNORED_STUDENT_CHANGES = f"""WITH {TYPED_STUDENT_RECORDS}
SELECT seq, id,
       concat_ws(',', if(r.name != s.name, 'name', NULL), if(r.birthday != s.birthday, 'birthday', NULL),
                 if(r.sex != s.sex, 'sex', NULL), if(r.room != s.room, 'room', NULL)) AS changed_fields,
       s.room AS stored_room, r.room AS incoming_room
FROM typed_student_records r JOIN students s USING (id) WHERE changed_fields != ''"""

ROOM_NAME_COLLISIONS = f"""
SELECT min(name) AS name, count(DISTINCT id) AS id_count, count(DISTINCT name) AS spelling_count,
       min(id) FILTER (stored) AS stored_room_id
FROM (SELECT id, name, true AS stored FROM rooms UNION ALL SELECT id, name, false FROM room_records) claims
WHERE id IS NOT NULL AND claims.name IS NOT NULL GROUP BY {name_key("claims.name")} HAVING id_count > 1"""

ROOM_CONFLICT_GROUPS = f"""
WITH RECURSIVE spread AS (
    SELECT seq, id, name, seq AS label, true AS changed FROM room_records WHERE id IS NOT NULL AND name IS NOT NULL
    UNION ALL
    SELECT seq, id, name,
           least(min(label) OVER (PARTITION BY id), min(label) OVER (PARTITION BY {name_key("name")})) AS lowest,
           lowest < label
    FROM spread QUALIFY bool_or(changed) OVER ())
SELECT *, count(*) OVER (PARTITION BY group_seq) AS group_size
FROM (SELECT seq, id, name, min(label) AS group_seq FROM spread GROUP BY ALL) QUALIFY group_size > 1"""

DUPLICATE_STUDENTS = f"""
SELECT id, room, min(id) OVER person AS first_id, count(*) OVER person AS id_count FROM students
WINDOW person AS (PARTITION BY {name_key("name")}, birthday, sex) QUALIFY id_count > 1"""
