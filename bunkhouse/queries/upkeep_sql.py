"""DuckDB SQL equivalents of the queries in `queries.upkeep`."""

from bunkhouse.queries.rules_sql import feed_load, statistics

_REMAINING_ROWS_CTE = """
    kept_rooms AS (SELECT * FROM rooms ANTI JOIN room_deletes ON id = room_id),
    kept_students AS (
        SELECT * FROM students WHERE room NOT IN (SELECT id FROM rooms EXCEPT SELECT id FROM kept_rooms))"""

STORE_AND_REOPEN_TABLES = """
SELECT 'rooms' AS table_name, * FROM rooms UNION ALL BY NAME SELECT 'students' AS table_name, * FROM students"""

CASCADE_DELETE_PREVIEW = """
SELECT room_id, name AS room_name, count(*) AS request_count, min(requested_at) AS first_requested_at,
       (SELECT count(*) FROM students WHERE room = r.id) AS students_removed
FROM room_deletes LEFT JOIN rooms r ON r.id = room_id WHERE room_id IS NOT NULL GROUP BY room_id, r.id, name"""

CASCADE_DELETE_ROOMS = f"""WITH {_REMAINING_ROWS_CTE}
SELECT 'rooms' AS table_name, * FROM kept_rooms
UNION ALL BY NAME SELECT 'students' AS table_name, * FROM kept_students"""

DELETE_THEN_LOAD = f"""
WITH RECURSIVE {_REMAINING_ROWS_CTE}, {feed_load("kept_rooms", "kept_students")}, {statistics("final_rooms", "final_students")}
SELECT room_id, room_name, number_of_students,
       CASE WHEN room_id IN (SELECT id FROM kept_rooms) THEN 'kept'
            WHEN room_id IN (SELECT id FROM rooms) THEN 'reloaded' ELSE 'new' END AS origin
FROM statistics"""
