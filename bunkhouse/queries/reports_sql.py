"""DuckDB SQL equivalents of the queries in `queries.reports`."""

from bunkhouse.queries.rules_sql import age, statistics

ROOM_STATISTICS = f"WITH {statistics()} SELECT * FROM statistics"

ROOM_OCCUPANCY = (
    f"WITH {statistics()} SELECT room_id, room_name, number_of_students FROM statistics"
)

YOUNGEST_ROOMS = f"""WITH {statistics()}
SELECT room_id, room_name, average_age FROM statistics
WHERE number_of_students > 0 ORDER BY average_age, room_id LIMIT 6"""

WIDEST_AGE_SPREAD = f"""WITH {statistics()}
SELECT room_id, room_name, age_difference FROM statistics ORDER BY age_difference DESC NULLS LAST, room_id LIMIT 5"""

MIXED_SEX_ROOMS = f"""WITH {statistics()}
SELECT room_id, room_name, number_of_students,
       format('{{:,}}', female_count) AS female_students_number, format('{{:,}}', male_count) AS male_students_number
FROM statistics WHERE female_count > 0 AND male_count > 0 ORDER BY room_id"""

ROOM_ROSTER = """
SELECT r.id AS room_id, r.name AS room_name, s.id AS student_id, s.name AS student_name, birthday, sex
FROM rooms r LEFT JOIN students s ON s.room = r.id"""

STUDENT_AGES = (
    f"""SELECT id, room, birthday, {age("DATE '2021-12-18'")} AS age FROM students"""
)

ROOMS_RANKED_BY_AVERAGE_AGE = f"""WITH {statistics()}
SELECT room_id, room_name, average_age, row_number() OVER (ORDER BY average_age, room_id) AS place,
       rank() OVER (ORDER BY average_age) AS shared_rank
FROM statistics WHERE number_of_students > 0"""

AGE_REPORTS_BY_DATE = f"""
WITH dated AS (
    SELECT r.id AS room_id, r.name AS room_name, birthday,
           unnest([make_date(2021, m, 1) FOR m IN range(1, 13)] || [DATE '2021-02-28']) AS as_of
    FROM rooms r LEFT JOIN students s ON s.room = r.id),
measured AS (
    SELECT as_of, room_id, room_name, round(avg(age))::BIGINT AS average, max(age) - min(age) AS spread
    FROM (SELECT *, {age("as_of")} AS age FROM dated) GROUP BY ALL)
SELECT as_of, 'by_minimal_average_age' AS report,
       row_number() OVER (PARTITION BY as_of ORDER BY average, room_id) AS row_pos,
       room_id, room_name, average AS measure
FROM measured WHERE average IS NOT NULL QUALIFY row_pos <= 6
UNION ALL
SELECT as_of, 'by_age_difference',
       row_number() OVER (PARTITION BY as_of ORDER BY spread DESC NULLS LAST, room_id) AS row_pos,
       room_id, room_name, spread
FROM measured QUALIFY row_pos <= 5"""

OCCUPANCY_DISTRIBUTION = f"""WITH {statistics()}
SELECT number_of_students, count(*) AS room_count,
       count(*) FILTER (female_count > 0 AND male_count > 0) AS mixed_room_count,
       sum(count(*)) OVER (ORDER BY number_of_students) / sum(count(*)) OVER () AS cumulative_share
FROM statistics GROUP BY number_of_students"""
