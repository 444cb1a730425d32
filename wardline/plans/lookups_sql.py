"""DuckDB statements of the rule tables and the snapshot selections."""

from __future__ import annotations

from wardline.constants import LEGACY_DIVISION_RULES
from wardline.plans.sql_rules import (
    day_first_date,
    division_by_prefix,
    division_of,
    iso_date,
    person_norm,
    report_date,
    report_ts,
)
from wardline.sources.tables import REPORT_TABLES

DIVISION_OF_SQL = f"""
SELECT unit, {division_of("unit")} AS division FROM (
    SELECT unit FROM prescriptions UNION SELECT unit FROM certificates UNION SELECT unit FROM palliative_register
)
"""

DIVISION_BY_PREFIX_SQL = f"""
SELECT unit, {division_by_prefix("unit")} AS division FROM (SELECT DISTINCT unit FROM checkups)
"""

NORMALIZE_PERSON_NAME_SQL = f"""
SELECT person_raw, {person_norm("person_raw")} AS person FROM (SELECT DISTINCT person_raw FROM bookings)
"""

PARSE_REPORT_DATE_SQL = f"""
SELECT closed_at, {report_ts("closed_at")} AS closed_ts, {report_date("closed_at")} AS closed_on
FROM (SELECT DISTINCT closed_at FROM checkups)
"""

PARSE_FLEXIBLE_DATE_SQL = f"""
SELECT issued_on, {day_first_date("issued_on")} AS issued FROM (SELECT DISTINCT issued_on FROM prescriptions)
"""

REPORTING_PERIOD_SQL = """
SELECT as_of, CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) AS first_date, as_of AS last_date,
       CAST(as_of - INTERVAL 1 DAY AS DATE) AS yesterday, CAST(as_of AS TIMESTAMP) AS midnight
FROM (SELECT DISTINCT CAST(slot_at AS DATE) AS as_of FROM bookings WHERE slot_at IS NOT NULL)
"""

SLOT_LABEL_SQL = """
SELECT slot_at, CASE WHEN strftime(slot_at, '%H:%M') = '00:00'
                     THEN strftime(slot_at, '%Y-%m-%d') || ' вне расписания'
                     ELSE strftime(slot_at, '%Y-%m-%d %H:%M') END AS label
FROM (SELECT DISTINCT slot_at FROM bookings WHERE slot_at IS NOT NULL)
"""

RECENCY_BAND_SQL = f"""
SELECT tap_date, tap, days,
       CASE WHEN days >= 30 THEN 'red' WHEN days >= 20 THEN 'yellow' ELSE '' END AS band
FROM (SELECT tap_date, tap, CAST(date_diff('day', tap, DATE '${{as_of}}') AS INTEGER) AS days
      FROM (SELECT tap_date, {iso_date("tap_date")} AS tap FROM (SELECT DISTINCT tap_date FROM visits)))
"""

WEEKDAY_NAME_SQL = f"""
SELECT closed_on,
       ['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота', 'Воскресенье'][isodow(closed_on)]
           AS weekday,
       CAST(isodow(closed_on) AS INTEGER) AS weekday_no
FROM (SELECT DISTINCT {report_date("closed_at")} AS closed_on FROM checkups)
WHERE closed_on IS NOT NULL
"""

_FOLLOWUP = ("file_name, row_no, exported_at, org_id, short_name, age, opened_on, diagnosis, mkab_id")

FRESH_SNAPSHOTS_SQL = f"""
SELECT DISTINCT {_FOLLOWUP} FROM followup_cards
WHERE CAST(exported_at AS DATE) BETWEEN DATE '${{as_of}}' - INTERVAL 14 DAY AND DATE '${{as_of}}'
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT DISTINCT {_FOLLOWUP} FROM followup_cards
WHERE CAST(exported_at AS DATE) = (SELECT max(CAST(exported_at AS DATE)) FROM followup_cards
                                   WHERE CAST(exported_at AS DATE) <= DATE '${{as_of}}')
"""

SNAPSHOT_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, newest_export,
       CAST(date_diff('day', CAST(newest_export AS DATE), DATE '${{as_of}}') AS INTEGER) AS age_days,
       coalesce(date_diff('day', CAST(newest_export AS DATE), DATE '${{as_of}}') <= {14 if t == "followup_cards" else 0},
                false) AS fresh
FROM (SELECT max(exported_at) AS newest_export FROM {t} WHERE CAST(exported_at AS DATE) <= DATE '${{as_of}}')"""
    for t in REPORT_TABLES
)

EXPORT_FILE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, file_name, max(exported_at) AS exported_at, count(*) AS row_count,
       count(DISTINCT row_no) AS distinct_rows, count(*) - count(DISTINCT row_no) AS copies
FROM {t} GROUP BY file_name"""
    for t in REPORT_TABLES
)


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _legacy_case(c: str) -> str:
    branches = " ".join(
        f"WHEN contains({c}, {_quoted(needle)}) THEN {_quoted(division)}"
        for needle, division in LEGACY_DIVISION_RULES
    )
    return f"CASE {branches} ELSE {c} END"


LEGACY_DIVISION_SQL = f"""
SELECT unit, {_legacy_case("unit")} AS division FROM (
    SELECT unit FROM prescriptions UNION SELECT unit FROM certificates UNION SELECT unit FROM palliative_register
    UNION SELECT unit FROM checkups UNION SELECT division FROM bookings UNION SELECT division FROM doctor_schedule
)
"""
