"""DuckDB statements of the clean tables the ingest jobs land."""

from __future__ import annotations

from wardline.plans.sql_rules import (
    FILE_ORDER,
    day_first_date,
    distinct_rows,
    division_by_prefix,
    division_of,
    iso_date,
    is_summary,
    person_norm,
    report_date,
    report_ts,
    strict_day_first_date,
    surname,
)

BOOKINGS_CLEAN_SQL = f"""
SELECT file_name, row_no, exported_at, division, office, person_raw, {person_norm("person_raw")} AS person,
       slot_at, CAST(slot_at AS DATE) AS slot_day, status, {is_summary("division")} AS is_summary
FROM {distinct_rows("bookings")}
WHERE {is_summary("division")} OR {person_norm("person_raw")} IS NOT NULL
"""

PRESCRIPTIONS_CLEAN_SQL = f"""
SELECT file_name, row_no, exported_at, unit, {division_of("unit")} AS division, serial_no,
       {day_first_date("issued_on")} AS issued, person, upper(person) AS person_key,
       doctor, insurance_no, drug, quantity
FROM {distinct_rows("prescriptions", "NOT coalesce(starts_with(serial_no, 'Всего'), false)")}
WHERE person IS NOT NULL AND {day_first_date("issued_on")} IS NOT NULL
"""

CHECKUPS_CLEAN_SQL = f"""
SELECT file_name, row_no, exported_at, org_id, unit, {division_by_prefix("unit")} AS division, person, record_no,
       doctor, close_reason, coalesce(close_reason = 'Обследование пройдено', false) AS passed, exam_type,
       {report_date("closed_at")} AS closed_on, {strict_day_first_date("birth_date")} AS birth_date
FROM {distinct_rows("checkups")}
WHERE {report_date("closed_at")} IS NOT NULL
"""

TELE_CLOSURES_CLEAN_SQL = f"""
SELECT file_name, row_no, exported_at, org_id, person, {surname("person")} AS surname,
       {report_date("closed_at")} AS closed_on
FROM {distinct_rows("tele_closures")}
WHERE {report_date("closed_at")} IS NOT NULL
"""

AMBULANCE_CALLS_CLEAN_SQL = f"""
SELECT file_name, row_no, exported_at, org_id, surname, age, sex, {report_ts("called_at")} AS called_ts,
       CAST({report_ts("called_at")} AS DATE) AS called_on, smp_diagnosis,
       coalesce(diagnosis_match = 'Да', false) AS diagnosis_matched, enrolled_on,
       coalesce((sex = 'Женский' AND age BETWEEN 18 AND 55) OR (sex = 'Мужской' AND age BETWEEN 18 AND 60), false)
           AS in_cohort
FROM {distinct_rows("ambulance_calls")}
WHERE {report_ts("called_at")} IS NOT NULL
"""

CERTIFICATES_CLEAN_SQL = f"""
SELECT file_name, row_no, exported_at, org_id, unit, {division_of("unit")} AS division, surname, birth_date,
       {report_date("diagnosed_at")} AS diagnosed_on, doctor, certificate_no,
       coalesce(required = 1, false) AS is_required, certificate_no IS NULL AS missing, correct
FROM {distinct_rows("certificates")}
WHERE {report_date("diagnosed_at")} IS NOT NULL
"""

VISITS_CLEAN_SQL = f"""
SELECT file_name, row_no, exported_at, last_name, first_name, middle_name, birth_year, mkab_number,
       {iso_date("tap_date")} AS tap,
       row_number() OVER (PARTITION BY last_name, first_name, middle_name, birth_year ORDER BY {FILE_ORDER}) = 1
           AS first_for_person
FROM {distinct_rows("visits")}
"""

DATE_CHECKS = (
    ("checkups", "closed_at", report_ts),
    ("checkups", "card_created_at", report_ts),
    ("tele_closures", "closed_at", report_ts),
    ("ambulance_calls", "called_at", report_ts),
    ("certificates", "diagnosed_at", report_ts),
    ("palliative_register", "last_visit_at", report_ts),
    ("prescriptions", "issued_on", day_first_date),
    ("doctor_slots", "slot_day", strict_day_first_date),
    ("visits", "tap_date", iso_date),
)

PARSE_REJECTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS checked,
       count_if(({parse(c)}) IS NULL) AS rejected
FROM {distinct_rows(t, f"{c} IS NOT NULL")}"""
    for t, c, parse in DATE_CHECKS
)
