"""DuckDB SQL equivalents of the queries in `queries.deliveries`."""

from bunkhouse.queries.rules_sql import (
    DELIVERED_RECORDS,
    NO_ROOMS,
    NO_STUDENTS,
    delivery_load,
)

VALIDATE_DELIVERIES = f"WITH {DELIVERED_RECORDS} SELECT * FROM verdicts"

REFUSED_DELIVERY_FILES = f"""WITH {DELIVERED_RECORDS}
SELECT delivery_id, kind AS table_name,
       CASE WHEN missing THEN 'missing_file' WHEN records IS NULL THEN 'malformed_file'
            WHEN bad > 0 THEN 'bad_value' ELSE 'partner_refused' END AS reason
FROM counted_files JOIN verdicts USING (delivery_id)
WHERE status != 'ok' AND (kind = 'students' OR status != 'bad_student_value')"""

INPUT_FIELD_CENSUS = f"""WITH {DELIVERED_RECORDS}
SELECT kind AS file_kind, field.key AS field_name,
       field.key IN ('id', 'name') OR (kind = 'students' AND field.key IN ('birthday', 'sex', 'room')) AS in_schema,
       count(*) AS record_count, count(*) FILTER (field.type = 'NULL') AS null_count,
       count(DISTINCT delivery_id) AS file_count, min(delivery_id) AS first_delivery_id
FROM objects, json_each(object) field GROUP BY ALL"""

COERCE_DELIVERED_ROOMS = f"""WITH {DELIVERED_RECORDS}
SELECT delivery_id, pos, id, name, bad_fields FROM typed_records WHERE kind = 'rooms'"""

COERCE_DELIVERED_STUDENTS = f"""WITH {DELIVERED_RECORDS}
SELECT delivery_id, pos, id, name, birthday, sex, room, bad_fields FROM typed_records WHERE kind = 'students'"""

DELIVERY_RECONCILIATION = f"""WITH RECURSIVE {delivery_load()},
ledger AS (
    SELECT delivery_id, room_count AS rooms_read, student_count AS students_read,
           (SELECT count(*) FROM final_rooms r WHERE r.delivery_id = v.delivery_id) AS rooms_added,
           (SELECT count(*) FROM final_students s WHERE s.delivery_id = v.delivery_id) AS students_added
    FROM verdicts v)
SELECT *, (SELECT count(*) FROM rooms) + (sum(rooms_added) OVER (ORDER BY delivery_id))::BIGINT AS rooms_stored,
       (SELECT count(*) FROM students) + (sum(students_added) OVER (ORDER BY delivery_id))::BIGINT AS students_stored
FROM ledger"""

OCCUPANCY_HISTORY = f"""WITH RECURSIVE {delivery_load()}
SELECT room AS room_id, delivery_id, count(*) AS students_added,
       (sum(count(*)) OVER (PARTITION BY room ORDER BY delivery_id NULLS FIRST))::BIGINT AS number_of_students
FROM final_students GROUP BY room, delivery_id QUALIFY delivery_id IS NOT NULL"""

RELOAD_DELIVERIES = f"""WITH RECURSIVE {delivery_load()}
SELECT id, name, birthday, sex, room, delivery_id FROM offered_students
WHERE room IN (SELECT id FROM final_rooms) AND id NOT IN (SELECT id FROM final_students)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id, pos) = 1"""

RESTART_STOPPED_LOAD = f"""WITH RECURSIVE {delivery_load()}
SELECT r.id AS room_id, r.name AS room_name, count(s.id) AS number_of_students, count(s.delivery_id) AS students_added
FROM final_rooms r LEFT JOIN final_students s ON s.room = r.id GROUP BY ALL"""

LOAD_DATABASE_PER_CAMPUS = f"""WITH RECURSIVE {delivery_load(NO_ROOMS, NO_STUDENTS, "campus")}
SELECT r.db AS campus, r.id AS room_id, r.name AS room_name, count(s.id) AS number_of_students
FROM final_rooms r LEFT JOIN final_students s ON s.db = r.db AND s.room = r.id GROUP BY ALL"""
