"""DuckDB statements of the KPI 55 results."""

from __future__ import annotations

from wardline.plans.sql_rules import HOME_ORG, distinct_rows, division_of, monday, pct_complement, report_date

_REQUIRED = f"""
WITH required_all AS (
    SELECT unit, {division_of("unit")} AS division, surname, birth_date, doctor,
           {report_date("diagnosed_at")} AS diagnosed_on, certificate_no IS NULL AS missing
    FROM {distinct_rows("certificates", f"org_id = {HOME_ORG} AND required = 1")}
    WHERE {report_date("diagnosed_at")} IS NOT NULL
),
required AS (SELECT * FROM required_all WHERE diagnosed_on BETWEEN DATE '${{first}}' AND DATE '${{as_of}}'),
known AS (SELECT * FROM required WHERE surname IS NOT NULL AND birth_date IS NOT NULL)
"""

ISSUE_RATE_SQL = _REQUIRED + f"""
, rows AS (
    SELECT division, false AS is_total, count(*) AS required, count_if(missing) AS missing
    FROM known GROUP BY division
    UNION ALL
    SELECT 'ВСЕГО', true, count(*), count(*) FILTER (missing) FROM known
)
SELECT division, is_total, required, missing, {pct_complement("missing", "required")} AS pct FROM rows
"""

WORKLIST_SQL = _REQUIRED + """
SELECT division, unit, doctor, surname, birth_date, diagnosed_on FROM required WHERE missing
"""

PERSON_REQUIRED_SQL = _REQUIRED + """
SELECT division, surname, birth_date, count(*) AS required, count_if(missing) AS missing
FROM known GROUP BY division, surname, birth_date
"""

WEEKLY_HISTORY_SQL = _REQUIRED + f"""
SELECT {monday("diagnosed_on")} AS week_start, division, count(*) AS required, count_if(missing) AS missing,
       {pct_complement("count_if(missing)", "count(*)")} AS pct
FROM required_all WHERE surname IS NOT NULL AND birth_date IS NOT NULL
GROUP BY ALL
"""
