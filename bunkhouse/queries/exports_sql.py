"""DuckDB SQL equivalents of the queries in `queries.exports`."""

from bunkhouse.queries.reports_sql import ROOM_OCCUPANCY
from bunkhouse.queries.rules_sql import XML_MEASURE, report_rows, statistics

EXPORT_REPORTS_JSON = f"WITH {statistics()} {report_rows()}"

EXPORT_REPORTS_XML = f"WITH {statistics()} {report_rows(XML_MEASURE)}"

EXPORT_SELECTED_REPORTS = f"""WITH {statistics(as_of="2021-03-01")}
SELECT if(report = 'by_age_difference', 1, 2) AS report_pos, report, row_pos, room_id, room_name,
       coalesce(age_difference, average_age) AS measure
FROM ({report_rows(youngest=50, widest=20)}) WHERE report IN ('by_age_difference', 'by_minimal_average_age')"""

EXPORT_OCCUPANCY_JSON_FOLDER = ROOM_OCCUPANCY

EXPORT_AGE_SPREAD_XML_FOLDER = f"""WITH {statistics()}
SELECT room_id, room_name, {XML_MEASURE.format("age_difference")} AS age_difference FROM statistics"""
