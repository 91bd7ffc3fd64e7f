"""DuckDB SQL equivalents of the queries in `queries.feeds`."""

from bunkhouse.queries.rules_sql import (
    BAD_STUDENT_VALUE,
    NULL_STUDENT_FIELD,
    feed_load,
    name_key,
    statistics,
    first_wins_cte,
)

COMPLETE_STUDENT_RECORDS = f"""
SELECT seq, id, name, birthday, sex, room FROM student_records WHERE NOT {NULL_STUDENT_FIELD}"""

STUDENT_RECORDS_WITH_STORED_ROOM = """
SELECT seq, id, name, birthday, sex, room FROM student_records WHERE room IN (SELECT id FROM rooms)"""

FIRST_WINS_STUDENTS = f"""
SELECT id, name, birthday, sex, room, seq, count(*) OVER (PARTITION BY id) - 1 AS later_copies
FROM student_records WHERE NOT {NULL_STUDENT_FIELD} AND room IN (SELECT id FROM rooms)
QUALIFY seq = min(seq) OVER (PARTITION BY id)"""

FIRST_WINS_ROOMS = f"""
WITH RECURSIVE {first_wins_cte("SELECT seq AS turn, id, name FROM room_records WHERE id IS NOT NULL AND name IS NOT NULL")}
SELECT id, name, turn AS seq FROM winners"""

INCREMENTAL_ROOM_LOAD = f"WITH RECURSIVE {feed_load()} SELECT * FROM final_rooms"

INCREMENTAL_STUDENT_LOAD = f"WITH RECURSIVE {feed_load()} SELECT * FROM final_students"

RERUN_FEED_LOAD = f"""WITH RECURSIVE {feed_load()},
totals AS (
    SELECT 'rooms' AS table_name, 1 AS adding_attempt, count(seq) AS added, count(*) AS stored FROM final_rooms
    UNION ALL SELECT 'students', 2, count(seq), count(*) FROM final_students)
SELECT attempt, table_name, if(attempt = adding_attempt, added, 0) AS rows_added,
       if(attempt < adding_attempt, stored - added, stored) AS rows_stored
FROM (SELECT unnest([1, 2, 3]) AS attempt, * FROM totals)"""

REFRESH_ROOM_SUMMARY = f"""WITH RECURSIVE {feed_load()}, {statistics("final_rooms", "final_students")}
SELECT room_id, room_name, number_of_students, average_age, age_difference,
       CASE WHEN room_id NOT IN (SELECT id FROM rooms) THEN 'inserted'
            WHEN room_id IN (SELECT room FROM final_students WHERE seq IS NOT NULL) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM statistics"""

ROOM_LOAD_QUARANTINE = f"""WITH RECURSIVE {feed_load()},
dropped AS (
    SELECT *,
           (SELECT min(f.id) FROM final_rooms f WHERE f.id = r.id AND coalesce(f.seq < r.seq, true)) AS id_holder,
           (SELECT min(f.id) FROM final_rooms f
            WHERE {name_key("f.name")} = {name_key("r.name")} AND coalesce(f.seq < r.seq, true)) AS name_holder
    FROM room_records r WHERE seq NOT IN (SELECT turn FROM winners))
SELECT seq, id, name, reason,
       CASE reason WHEN 'id_taken' THEN id_holder WHEN 'name_taken' THEN name_holder END AS blocking_room_id
FROM (
    SELECT *, CASE WHEN length(name) > 10 THEN 'bad_value'
                   WHEN file_id IN (SELECT file_id FROM room_records WHERE length(name) > 10) THEN 'bad_file'
                   WHEN id IS NULL OR name IS NULL THEN 'null_field'
                   WHEN id_holder IS NOT NULL THEN 'id_taken' ELSE 'name_taken' END AS reason
    FROM dropped)"""

STUDENT_LOAD_QUARANTINE = f"""WITH RECURSIVE {feed_load()}
SELECT seq, file_id, id, room,
       CASE WHEN {BAD_STUDENT_VALUE} THEN 'bad_value'
            WHEN file_id IN (SELECT file_id FROM student_records WHERE {BAD_STUDENT_VALUE}) THEN 'bad_file'
            WHEN {NULL_STUDENT_FIELD} THEN 'null_field'
            WHEN room NOT IN (SELECT id FROM final_rooms) THEN 'unknown_room'
            WHEN id IN (SELECT id FROM students) THEN 'stored_id' ELSE 'repeated_id' END AS reason
FROM student_records ANTI JOIN final_students USING (seq)"""

MISSING_ROOMS = f"""WITH RECURSIVE {feed_load()}
SELECT room AS room_id, if(room IN (SELECT id FROM room_records), 'rejected', 'never_sent') AS cause,
       count(*) AS record_count, count(DISTINCT id) AS student_count, min(seq) AS first_seq
FROM student_records WHERE room IS NOT NULL AND room NOT IN (SELECT id FROM final_rooms) GROUP BY room"""
