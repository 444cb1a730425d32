"""DuckDB statements of the scorecard and its published table."""

from __future__ import annotations

from wardline.plans.checkups_sql import PLAN_ATTAINMENT_SQL
from wardline.plans.kpi22_sql import DIVISION_RATE_SQL
from wardline.plans.kpi55_sql import ISSUE_RATE_SQL

SCORECARD_SQL = f"""
SELECT coalesce(a.division, b.division, c.division) AS division,
       coalesce(a.is_total, b.is_total, c.is_total) AS is_total,
       coalesce(CAST(a.pct AS VARCHAR), 'нет данных') AS kpi07,
       coalesce(CAST(b.pct AS VARCHAR), 'нет данных') AS kpi22,
       coalesce(CAST(c.pct AS VARCHAR), 'нет данных') AS kpi55
FROM ({PLAN_ATTAINMENT_SQL}) a
FULL OUTER JOIN ({DIVISION_RATE_SQL}) b ON a.division = b.division AND a.is_total = b.is_total
FULL OUTER JOIN ({ISSUE_RATE_SQL}) c
  ON coalesce(a.division, b.division) = c.division AND coalesce(a.is_total, b.is_total) = c.is_total
"""

PUBLISH_SQL = f"""
SELECT 0 AS line_no, 'Подразделение' AS division, '% по показателю 7' AS kpi07,
       '% по показателю 22' AS kpi22, '% по показателю 55' AS kpi55
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY is_total, division) AS INTEGER),
       CASE WHEN is_total THEN 'ВСЕГО' ELSE division END, kpi07, kpi22, kpi55
FROM ({SCORECARD_SQL})
"""
