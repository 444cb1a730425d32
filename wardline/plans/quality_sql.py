"""DuckDB statement of the per-export-day data quality summary."""

from __future__ import annotations

from wardline.plans.ingest_sql import DATE_CHECKS
from wardline.sources.tables import REPORT_TABLES


def _bad(table: str) -> str:
    terms = [f"CASE WHEN {c} IS NOT NULL AND ({parse(c)}) IS NULL THEN 1 ELSE 0 END"
             for t, c, parse in DATE_CHECKS if t == table]
    return " + ".join(terms) if terms else "0"


DATA_QUALITY_SQL = "WITH rows AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(exported_at AS DATE) AS export_day, file_name, row_no, "
    f"{_bad(t)} AS bad FROM {t}"
    for t in REPORT_TABLES
) + """
),
per_row AS (
    SELECT table_name, export_day, file_name, row_no, count(*) AS n, max(bad) AS bad FROM rows GROUP BY ALL
)
SELECT table_name, export_day, count(DISTINCT file_name) AS files, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       CAST(sum(bad) AS BIGINT) AS rejected_dates
FROM per_row GROUP BY table_name, export_day
"""
