"""DuckDB SQL fragments that implement the load and report rules, shared by the other `*_sql` modules.

Fragments that define named results are lists of CTEs, to be placed after `WITH RECURSIVE`.
"""


def name_key(name: str) -> str:
    return f"lower(strip_accents({name}))"


def to_bigint(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def to_datetime(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    timestamp = f"date_trunc('second', TRY_CAST({text} AS TIMESTAMP) + INTERVAL 500 MILLISECOND)"
    return f"if(regexp_full_match({text}, '{pattern}') AND year({timestamp}) BETWEEN 1000 AND 9999, {timestamp}, NULL)"


def age(as_of: str) -> str:
    """Return an expression for the age in completed years from `birthday` to the date expression `as_of`."""
    return f"((strftime({as_of}, '%Y%m%d000000')::BIGINT - strftime(birthday, '%Y%m%d%H%M%S')::BIGINT) // 10000000000)"


BAD_STUDENT_VALUE = f"""coalesce(length(name) > 100 OR sex NOT IN ('M', 'F', 'm', 'f')
    OR (birthday IS NOT NULL AND {to_datetime("birthday")} IS NULL), false)"""
NULL_STUDENT_FIELD = (
    "(id IS NULL OR name IS NULL OR birthday IS NULL OR sex IS NULL OR room IS NULL)"
)


def first_wins_cte(candidates: str, partition_key: str = "1") -> str:
    """Build the `winners` CTE, which deduplicates `candidates` in `turn` order.

    A candidate is accepted unless an earlier accepted row has the same `id` or normalized `name`.
    """
    by_id = f"PARTITION BY {partition_key}, id"
    by_name = f"PARTITION BY {partition_key}, {name_key('name')}"
    return f"""
    passes AS (
        SELECT *, false AS kept FROM ({candidates})
        UNION ALL
        SELECT * FROM (
            SELECT * REPLACE (turn = min(turn) OVER ({by_id}) AND turn = min(turn) OVER ({by_name}) AS kept)
            FROM passes WHERE NOT kept)
        QUALIFY kept OR NOT (bool_or(kept) OVER ({by_id}) OR bool_or(kept) OVER ({by_name}))),
    winners AS (SELECT * EXCLUDE (kept) FROM passes WHERE kept)"""


def is_new_room(target_table: str) -> str:
    """Return a predicate that checks a record's `id` and `name` are both non-null and not in `target_table`."""
    return f"""id IS NOT NULL AND name IS NOT NULL AND id NOT IN (SELECT id FROM {target_table})
        AND {name_key("name")} NOT IN (SELECT {name_key("name")} FROM {target_table})"""


TYPED_STUDENT_RECORDS = f"""
    typed_student_records AS (
        SELECT id, name, {to_datetime("birthday")} AS birthday, upper(sex) AS sex, room, seq, file_id
        FROM student_records WHERE NOT {NULL_STUDENT_FIELD} AND NOT {BAD_STUDENT_VALUE})"""


def feed_load(rooms: str = "rooms", students: str = "students") -> str:
    """Build the `final_rooms` and `final_students` CTEs by loading both feeds. New rows carry their `seq`."""
    candidates = f"""
        SELECT seq AS turn, id, name FROM room_records
        WHERE {is_new_room(rooms)} AND file_id NOT IN (SELECT file_id FROM room_records WHERE length(name) > 10)"""
    return f"""{first_wins_cte(candidates)}, {TYPED_STUDENT_RECORDS},
    final_rooms AS (SELECT id, name, turn AS seq FROM winners UNION ALL SELECT id, name, NULL FROM {rooms}),
    final_students AS (
        SELECT * EXCLUDE (file_id) FROM typed_student_records
        WHERE file_id NOT IN (SELECT file_id FROM student_records WHERE {BAD_STUDENT_VALUE})
          AND room IN (SELECT id FROM final_rooms) AND id NOT IN (SELECT id FROM {students})
        QUALIFY seq = min(seq) OVER (PARTITION BY id)
        UNION ALL SELECT id, name, birthday, sex, room, NULL FROM {students})"""


# DuckDB accepts trailing commas, NaN and Infinity as valid JSON, so check for them outside string literals.
DELIVERED_RECORDS = rf"""
    texts AS (
        SELECT delivery_id, 'rooms' AS kind, rooms_json AS text FROM deliveries
        UNION ALL SELECT delivery_id, 'students', students_json FROM deliveries),
    arrays AS (
        SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'ARRAY' AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
            THEN json_extract(text, '$[*]') END END AS elements
        FROM texts),
    files AS (
        SELECT delivery_id, kind, text IS NULL AS missing,
               CASE WHEN len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
                    THEN elements END AS objects
        FROM arrays),
    objects AS (SELECT delivery_id, kind, generate_subscripts(objects, 1) AS pos, unnest(objects) AS object FROM files),
    raw_records AS (
        SELECT delivery_id, kind, pos, object ->> 'id' AS id, object ->> 'name' AS name,
               CASE kind WHEN 'students' THEN object ->> 'birthday' END AS birthday,
               CASE kind WHEN 'students' THEN object ->> 'sex' END AS sex,
               CASE kind WHEN 'students' THEN object ->> 'room' END AS room
        FROM objects),
    converted AS (
        SELECT delivery_id, kind, pos, raw_records AS raw, {to_bigint("id")} AS id,
               CASE WHEN length(name) <= if(kind = 'rooms', 10, 100) THEN name END AS name,
               {to_datetime("birthday")} AS birthday, CASE WHEN sex IN ('M', 'F', 'm', 'f') THEN upper(sex) END AS sex,
               {to_bigint("room")} AS room
        FROM raw_records),
    typed_records AS (
        SELECT * EXCLUDE (raw), concat_ws(',',
            if(raw.id IS NOT NULL AND id IS NULL, 'id', NULL),
            if(raw.name IS NOT NULL AND name IS NULL, 'name', NULL),
            if(raw.birthday IS NOT NULL AND birthday IS NULL, 'birthday', NULL),
            if(raw.sex IS NOT NULL AND sex IS NULL, 'sex', NULL),
            if(raw.room IS NOT NULL AND room IS NULL, 'room', NULL)) AS bad_fields
        FROM converted),
    counted_files AS (
        SELECT delivery_id, kind, missing, len(objects) AS records, if(objects IS NULL, NULL, (
            SELECT count(*) FROM typed_records t
            WHERE t.delivery_id = files.delivery_id AND t.kind = files.kind AND bad_fields != '')) AS bad
        FROM files),
    verdicts AS (
        SELECT delivery_id,
               CASE WHEN r.missing OR s.missing THEN 'missing_file'
                    WHEN r.records IS NULL OR s.records IS NULL THEN 'malformed_file'
                    WHEN r.bad > 0 THEN 'bad_room_value'
                    WHEN s.bad > 0 THEN 'bad_student_value' ELSE 'ok' END AS status,
               r.records AS room_count, s.records AS student_count, r.bad AS bad_room_count, s.bad AS bad_student_count
        FROM counted_files r JOIN counted_files s USING (delivery_id) WHERE r.kind = 'rooms' AND s.kind = 'students')"""

NO_ROOMS = "(SELECT * FROM rooms LIMIT 0)"
NO_STUDENTS = "(SELECT * FROM students LIMIT 0)"


def delivery_load(
    rooms: str = "rooms", students: str = "students", database_expr: str = "''"
) -> str:
    """Build the `final_rooms` and `final_students` CTEs by loading all deliveries. New rows carry their `delivery_id`.

    `database_expr` is an expression over `deliveries` that routes each delivery to its target database.
    """
    candidates = f"""
        SELECT db, (delivery_id, pos) AS turn, id, name, delivery_id FROM offered
        WHERE kind = 'rooms' AND status IN ('ok', 'bad_student_value') AND {is_new_room(rooms)}"""
    return f"""{DELIVERED_RECORDS},
    offered AS (
        SELECT typed_records.*, status, {database_expr} AS db
        FROM typed_records JOIN verdicts USING (delivery_id) JOIN deliveries USING (delivery_id) WHERE db IS NOT NULL),
    offered_students AS (SELECT * FROM offered WHERE kind = 'students' AND status = 'ok' AND NOT {NULL_STUDENT_FIELD}),
    {first_wins_cte(candidates, "db")},
    final_rooms AS (SELECT db, id, name, delivery_id FROM winners UNION ALL SELECT '', id, name, NULL FROM {rooms}),
    final_students AS (
        SELECT db, id, name, birthday, sex, room, delivery_id FROM offered_students s
        WHERE id NOT IN (SELECT id FROM {students}) AND EXISTS (
            SELECT 1 FROM final_rooms r
            WHERE r.db = s.db AND r.id = s.room AND coalesce(r.delivery_id <= s.delivery_id, true))
        QUALIFY row_number() OVER (PARTITION BY db, id ORDER BY delivery_id, pos) = 1
        UNION ALL SELECT '', id, name, birthday, sex, room, NULL FROM {students})"""


def statistics(
    rooms: str = "rooms", students: str = "students", as_of: str = "2021-12-18"
) -> str:
    """Build the `statistics` CTE, which aggregates all report metrics for each room."""
    return f"""
    statistics AS (
        SELECT r.id AS room_id, r.name AS room_name, count(s.room) AS number_of_students,
               count(*) FILTER (sex = 'F') AS female_count, count(*) FILTER (sex = 'M') AS male_count,
               avg(age) AS mean_age, round(avg(age))::BIGINT AS average_age,
               min(age) AS min_age, max(age) AS max_age, max(age) - min(age) AS age_difference
        FROM {rooms} r LEFT JOIN (SELECT *, {age(f"DATE '{as_of}'")} AS age FROM {students}) s ON s.room = r.id
        GROUP BY r.id, r.name)"""


def report_rows(metric_template: str = "{}", youngest: int = 6, widest: int = 5) -> str:
    """Build a query for the rows of all four reports over `statistics`. `metric_template` wraps each numeric metric."""
    student_count, avg_age, age_diff = map(
        metric_template.format, ("number_of_students", "average_age", "age_difference")
    )
    return f"""
    SELECT 1 AS report_pos, 'by_students' AS report, row_number() OVER (ORDER BY room_id) AS row_pos,
           room_id, room_name, {student_count} AS number_of_students, NULL AS average_age, NULL AS age_difference,
           NULL AS female_students_number, NULL AS male_students_number
    FROM statistics
    UNION ALL
    SELECT 2, 'by_minimal_average_age', row_number() OVER (ORDER BY average_age, room_id) AS row_pos,
           room_id, room_name, NULL, {avg_age}, NULL, NULL, NULL
    FROM statistics WHERE number_of_students > 0 QUALIFY row_pos <= {youngest}
    UNION ALL
    SELECT 3, 'by_age_difference', row_number() OVER (ORDER BY age_difference DESC NULLS LAST, room_id) AS row_pos,
           room_id, room_name, NULL, NULL, {age_diff}, NULL, NULL
    FROM statistics QUALIFY row_pos <= {widest}
    UNION ALL
    SELECT 4, 'that_have_both_sex_students', row_number() OVER (ORDER BY room_id),
           room_id, room_name, {student_count}, NULL, NULL, format('{{:,}}', female_count), format('{{:,}}', male_count)
    FROM statistics WHERE female_count > 0 AND male_count > 0"""


XML_MEASURE = "coalesce({}::VARCHAR, 'None')"
