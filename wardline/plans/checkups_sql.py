"""DuckDB statements of the check-up KPIs (7 and 24) and the teleconsultation reconciliation."""

from __future__ import annotations

from wardline.plans.sql_rules import (
    EXAM_TYPES,
    HOME_ORG,
    distinct_rows,
    division_by_prefix,
    monday,
    pct_divided_first,
    report_date,
    report_ts,
    surname,
)

AS_OF = "DATE '${as_of}'"
FIRST = "DATE '${first}'"

_PASSED_ALL = f"""
passed_all AS (
    SELECT exported_at, file_name, row_no, org_id, unit, person, record_no, doctor,
           {report_date("closed_at")} AS closed_on, {report_ts("closed_at")} AS closed_ts,
           {division_by_prefix("unit")} AS division
    FROM {distinct_rows("checkups", f"close_reason = 'Обследование пройдено' AND exam_type IN {EXAM_TYPES}")}
    WHERE {report_date("closed_at")} IS NOT NULL
)"""

_CLOSURES_ALL = f"""
closures_all AS (
    SELECT file_name, row_no, person, {surname("person")} AS surname, {report_date("closed_at")} AS closed_on
    FROM {distinct_rows("tele_closures", f"org_id = {HOME_ORG}")}
)"""

_HEAD = f"WITH {_PASSED_ALL}, {_CLOSURES_ALL},\n" + f"""
passed AS (SELECT * FROM passed_all WHERE closed_on BETWEEN {FIRST} AND {AS_OF}),
home_passed AS (SELECT * FROM passed WHERE org_id = {HOME_ORG}),
plan AS (SELECT division, weekly_target FROM division_plan)
"""

WEEKDAY_SUMMARY_SQL = _HEAD + """
, counts AS (
    SELECT division,
           count_if(isodow(closed_on) = 1) AS monday, count_if(isodow(closed_on) = 2) AS tuesday,
           count_if(isodow(closed_on) = 3) AS wednesday, count_if(isodow(closed_on) = 4) AS thursday,
           count_if(isodow(closed_on) = 5) AS friday, count_if(isodow(closed_on) = 6) AS saturday,
           count_if(isodow(closed_on) = 7) AS sunday
    FROM home_passed GROUP BY division
)
SELECT coalesce(c.division, p.division) AS division,
       nullif(c.monday, 0) AS monday, nullif(c.tuesday, 0) AS tuesday, nullif(c.wednesday, 0) AS wednesday,
       nullif(c.thursday, 0) AS thursday, nullif(c.friday, 0) AS friday, nullif(c.saturday, 0) AS saturday,
       nullif(c.sunday, 0) AS sunday,
       CAST(coalesce(c.monday + c.tuesday + c.wednesday + c.thursday + c.friday + c.saturday + c.sunday, 0)
            AS BIGINT) AS total,
       CAST(p.weekly_target AS INTEGER) AS weekly_target
FROM counts c FULL OUTER JOIN plan p ON c.division = p.division
"""

PLAN_ATTAINMENT_SQL = _HEAD + f"""
, joined AS (
    SELECT coalesce(c.division, p.division) AS division, CAST(coalesce(c.passed, 0) AS BIGINT) AS passed,
           CAST(p.weekly_target AS BIGINT) AS weekly_target
    FROM (SELECT division, count(*) AS passed FROM home_passed GROUP BY division) c
    FULL OUTER JOIN plan p ON c.division = p.division
),
rows AS (
    SELECT division, false AS is_total, passed, weekly_target FROM joined
    UNION ALL
    SELECT 'ВСЕГО', true, CAST(sum(passed) AS BIGINT), CAST(sum(weekly_target) AS BIGINT) FROM joined
    HAVING count(*) > 0
)
SELECT division, is_total, passed, weekly_target, {pct_divided_first("passed", "weekly_target")} AS pct
FROM rows
"""

WEEKLY_HISTORY_SQL = f"WITH {_PASSED_ALL}" + f"""
, counts AS (
    SELECT {monday("closed_on")} AS week_start, division, count(*) AS passed
    FROM passed_all WHERE org_id = {HOME_ORG} GROUP BY ALL
)
SELECT c.week_start, c.division, c.passed, CAST(p.weekly_target AS INTEGER) AS weekly_target,
       {pct_divided_first("c.passed", "p.weekly_target")} AS pct
FROM counts c LEFT JOIN division_plan p ON c.division = p.division
"""

KPI24_WORKLIST_SQL = _HEAD + """
SELECT division, unit, doctor, person, record_no, closed_on FROM passed p
WHERE NOT EXISTS (SELECT 1 FROM closures_all c
                  WHERE c.surname IS NOT DISTINCT FROM p.person AND c.closed_on IS NOT DISTINCT FROM p.closed_on)
"""

_SHARE = """
    SELECT p.division, p.file_name, p.row_no, count(c.file_name) AS n
    FROM {passed} p LEFT JOIN closures_all c
      ON c.surname IS NOT DISTINCT FROM p.person AND c.closed_on IS NOT DISTINCT FROM p.closed_on
    GROUP BY ALL
"""

REMOTE_SHARE_SQL = _HEAD + f"""
, per_checkup AS ({_SHARE.format(passed="passed")}),
rows AS (
    SELECT division, false AS is_total, CAST(sum(n) AS BIGINT) AS matched, count_if(n = 0) AS unmatched
    FROM per_checkup GROUP BY division
    UNION ALL
    SELECT 'ВСЕГО', true, CAST(coalesce(sum(n), 0) AS BIGINT), count(*) FILTER (n = 0) FROM per_checkup
)
SELECT division, is_total, matched, unmatched, {pct_divided_first("matched", "matched + unmatched")} AS pct
FROM rows
"""

KPI24_WEEKLY_HISTORY_SQL = f"WITH {_PASSED_ALL}, {_CLOSURES_ALL}" + f"""
, per_checkup AS (
    SELECT p.division, {monday("p.closed_on")} AS week_start, p.file_name, p.row_no, count(c.file_name) AS n
    FROM passed_all p LEFT JOIN closures_all c
      ON c.surname IS NOT DISTINCT FROM p.person AND c.closed_on IS NOT DISTINCT FROM p.closed_on
    GROUP BY ALL
)
SELECT week_start, division, CAST(sum(n) AS BIGINT) AS matched, count_if(n = 0) AS unmatched,
       {pct_divided_first("sum(n)", "sum(n) + count_if(n = 0)")} AS pct
FROM per_checkup GROUP BY week_start, division
"""

RECONCILE_STATUS_SQL = _HEAD + f"""
, closures AS (SELECT * FROM closures_all WHERE closed_on BETWEEN {FIRST} AND {AS_OF}),
pairs AS (
    SELECT p.division AS division,
           CASE WHEN p.file_name IS NULL THEN 'right_only' WHEN c.file_name IS NULL THEN 'left_only'
                ELSE 'both' END AS status
    FROM passed p FULL OUTER JOIN closures c
      ON c.surname IS NOT DISTINCT FROM p.person AND c.closed_on IS NOT DISTINCT FROM p.closed_on
),
dense AS (
    SELECT d.division, s.status FROM (SELECT DISTINCT division FROM passed) d
    CROSS JOIN (VALUES ('both'), ('left_only'), ('right_only')) s(status)
    UNION SELECT DISTINCT NULL, 'right_only' FROM pairs WHERE status = 'right_only'
)
SELECT d.division, d.status, count(pr.status) AS row_count
FROM dense d LEFT JOIN pairs pr ON pr.division IS NOT DISTINCT FROM d.division AND pr.status = d.status
GROUP BY d.division, d.status
"""

CLOSURE_ORPHANS_SQL = _HEAD + f"""
SELECT file_name, row_no, person, surname, closed_on
FROM closures_all c
WHERE closed_on BETWEEN {FIRST} AND {AS_OF}
  AND NOT EXISTS (SELECT 1 FROM passed p
                  WHERE p.person IS NOT DISTINCT FROM c.surname AND p.closed_on IS NOT DISTINCT FROM c.closed_on)
"""

CLOSURE_LAG_SQL = f"WITH {_PASSED_ALL}, {_CLOSURES_ALL}" + """
, lone_checkups AS (
    SELECT p.* FROM passed_all p
    WHERE NOT EXISTS (SELECT 1 FROM closures_all c
                      WHERE c.surname IS NOT DISTINCT FROM p.person AND c.closed_on = p.closed_on)
),
lone_closures AS (
    SELECT c.* FROM closures_all c
    WHERE c.closed_on IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM passed_all p
                      WHERE c.surname IS NOT DISTINCT FROM p.person AND c.closed_on = p.closed_on)
),
pairs AS (
    SELECT p.division, CAST(c.closed_on - p.closed_on AS INTEGER) AS lag_days
    FROM lone_closures c JOIN lone_checkups p ON c.surname IS NOT DISTINCT FROM p.person
    QUALIFY row_number() OVER (PARTITION BY c.file_name, c.row_no
                               ORDER BY abs(c.closed_on - p.closed_on), p.closed_on,
                                        p.exported_at, p.file_name, p.row_no) = 1
)
SELECT division, lag_days, count(*) AS closures FROM pairs GROUP BY ALL
"""

RUNNING_SHARE_SQL = f"WITH {_PASSED_ALL}, {_CLOSURES_ALL}" + """
, rows AS (
    SELECT *, EXISTS (SELECT 1 FROM closures_all c
                      WHERE c.surname IS NOT DISTINCT FROM p.person AND c.closed_on = p.closed_on) AS remote
    FROM passed_all p
)
SELECT file_name, row_no, division, closed_ts, remote,
       CASE WHEN count(*) OVER latest = 100 THEN count_if(remote) OVER latest END AS remote_count
FROM rows
WINDOW latest AS (PARTITION BY division ORDER BY closed_ts, exported_at, file_name, row_no ROWS 99 PRECEDING)
"""
