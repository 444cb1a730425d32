"""DuckDB statement of the open items per doctor."""

from __future__ import annotations

from wardline.plans import checkups_sql, kpi22_sql, kpi55_sql
from wardline.plans.sql_rules import division_of

OPEN_ITEMS_SQL = f"""
WITH items AS (
    SELECT division, doctor, 1 AS list FROM ({kpi22_sql.UNBOOKED_TODAY_SQL})
    UNION ALL SELECT {division_of("unit")}, doctor, 2 FROM ({kpi22_sql.UNMARKED_ATTENDANCE_SQL})
    UNION ALL SELECT division, doctor, 3 FROM ({checkups_sql.KPI24_WORKLIST_SQL})
    UNION ALL SELECT division, doctor, 4 FROM ({kpi55_sql.WORKLIST_SQL})
)
SELECT division, trim(doctor) AS doctor, count_if(list = 1) AS unbooked, count_if(list = 2) AS unmarked,
       count_if(list = 3) AS no_teleconsultation, count_if(list = 4) AS missing_certificate, count(*) AS total
FROM items GROUP BY ALL
"""
