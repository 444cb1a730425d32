"""DuckDB statements of the person-matching KPIs: 53 (ambulance calls), 19 (doctors), 187 (visits)."""

from __future__ import annotations

from wardline.plans.sql_rules import (
    FILE_ORDER,
    HOME_ORG,
    band,
    distinct_rows,
    division_of,
    iso_date,
    monday,
    pct_divided_first,
    pct_scaled_first,
    report_ts,
    strict_day_first_date,
    strip,
    surname,
)

_CALLS = f"""
WITH calls AS (
    SELECT exported_at, file_name, row_no, surname, age, sex, smp_diagnosis, enrolled_on,
           CAST({report_ts("called_at")} AS DATE) AS called_on
    FROM {distinct_rows("ambulance_calls", f"org_id = {HOME_ORG} AND diagnosis_match = 'Да'")}
    WHERE ((sex = 'Женский' AND age BETWEEN 18 AND 55) OR (sex = 'Мужской' AND age BETWEEN 18 AND 60))
      AND CAST({report_ts("called_at")} AS DATE) BETWEEN DATE '${{first}}' AND DATE '${{as_of}}'
),
flagged AS (
    SELECT *, row_number() OVER (PARTITION BY surname, age ORDER BY {FILE_ORDER}) = 1 AS first_in_key
    FROM calls
)
"""

AMBULANCE_FOLLOWUP_SQL = _CALLS + f"""
, cards AS (
    SELECT {surname("short_name")} AS card_surname, age, opened_on, short_name, diagnosis, mkab_id
    FROM {distinct_rows("followup_cards", f"org_id = {HOME_ORG}")}
    WHERE CAST(exported_at AS DATE) BETWEEN DATE '${{as_of}}' - INTERVAL 14 DAY AND DATE '${{as_of}}'
)
SELECT f.surname, f.age, f.smp_diagnosis, f.enrolled_on, c.short_name, c.opened_on, c.diagnosis, c.mkab_id
FROM flagged f LEFT JOIN cards c
  ON c.card_surname IS NOT DISTINCT FROM f.surname AND c.age IS NOT DISTINCT FROM f.age
 AND c.opened_on IS NOT DISTINCT FROM f.enrolled_on
WHERE f.first_in_key
"""

COHORT_CALLS_SQL = _CALLS + """
SELECT file_name, row_no, surname, age, sex, called_on, first_in_key FROM flagged
"""

DOCTOR_DIVISION_SQL = f"""
WITH slots AS (
    SELECT file_name, row_no, doctor, slot_day, booked, {strip("doctor")} AS doctor_key
    FROM {distinct_rows("doctor_slots", f"org_id = {HOME_ORG}")}
    WHERE booked IS DISTINCT FROM 0
),
sched AS (
    SELECT {strip("doctor")} AS s_doctor, split_part(division, ' [', 1) AS s_division
    FROM {distinct_rows("doctor_schedule", f"org_id = {HOME_ORG}")}
)
SELECT s.file_name, s.row_no, s.doctor, s.slot_day, s.booked, d.s_division AS division,
       coalesce(d.hit, false) AS matched
FROM slots s LEFT JOIN (SELECT *, true AS hit FROM sched) d ON d.s_doctor IS NOT DISTINCT FROM s.doctor_key
"""

DIVISION_CONFLICTS_SQL = f"""
WITH rows AS (
    SELECT {strip("doctor")} AS doctor, split_part(division, ' [', 1) AS division
    FROM {distinct_rows("doctor_schedule", f"org_id = {HOME_ORG} AND doctor IS NOT NULL")}
)
SELECT doctor, list_sort(list(DISTINCT division) FILTER (WHERE division IS NOT NULL)) AS divisions,
       count(*) AS schedule_rows
FROM rows GROUP BY doctor
HAVING count(DISTINCT division) >= 2
"""

_REGISTER = f"""
register AS (
    SELECT file_name, row_no, unit, last_name, first_name, middle_name, birth_year, age
    FROM {distinct_rows("palliative_register", f"org_id = {HOME_ORG}")}
)"""

_SAME_PERSON = """v.last_name IS NOT DISTINCT FROM r.last_name AND v.first_name IS NOT DISTINCT FROM r.first_name
 AND v.middle_name IS NOT DISTINCT FROM r.middle_name AND v.birth_year IS NOT DISTINCT FROM r.birth_year"""

OVERDUE_VISITS_SQL = f"WITH {_REGISTER}," + f"""
firsts AS (
    SELECT last_name, first_name, middle_name, birth_year, mkab_number, {iso_date("tap_date")} AS tap_date
    FROM visits
    QUALIFY row_number() OVER (PARTITION BY last_name, first_name, middle_name, birth_year
                               ORDER BY {FILE_ORDER}) = 1
)
SELECT {division_of("r.unit")} AS division, r.unit, v.mkab_number, r.last_name, r.first_name, r.middle_name,
       r.birth_year, r.age, v.tap_date, {band("date_diff('day', v.tap_date, DATE '${as_of}')")} AS band
FROM register r LEFT JOIN firsts v ON {_SAME_PERSON}
"""

LATEST_VISIT_SQL = f"WITH {_REGISTER}," + f"""
dated AS (
    SELECT last_name, first_name, middle_name, birth_year, {iso_date("tap_date")} AS tap
    FROM {distinct_rows("visits")}
),
per_person AS (
    SELECT last_name, first_name, middle_name, birth_year, max(tap) AS tap_date, count(*) AS visit_count
    FROM dated WHERE tap <= DATE '${{as_of}}' GROUP BY ALL
)
SELECT r.file_name, r.row_no, r.unit, r.last_name, r.first_name, r.middle_name, r.birth_year, v.tap_date,
       coalesce(v.visit_count, 0) AS visit_count,
       {band("date_diff('day', v.tap_date, DATE '${as_of}')")} AS band
FROM register r LEFT JOIN per_person v ON {_SAME_PERSON}
"""

MONTHLY_COVERAGE_SQL = f"""
WITH patients AS (
    SELECT DISTINCT {division_of("unit")} AS division, last_name, first_name, middle_name, birth_year
    FROM palliative_register WHERE org_id = {HOME_ORG}
),
seen AS (
    SELECT last_name, first_name, middle_name, birth_year, CAST(date_trunc('month', {iso_date("tap_date")}) AS DATE) AS month
    FROM visits WHERE {iso_date("tap_date")} IS NOT NULL
),
due AS (
    SELECT m.month, r.division, EXISTS (SELECT 1 FROM seen v WHERE v.month = m.month AND {_SAME_PERSON}) AS visited
    FROM (SELECT DISTINCT month FROM seen) m CROSS JOIN patients r
),
rows AS (
    SELECT month, division, false AS is_total, count(*) AS patients, count_if(visited) AS visited FROM due GROUP BY ALL
    UNION ALL
    SELECT m.month, 'ВСЕГО', true, count(d.division), count_if(coalesce(d.visited, false))
    FROM (SELECT DISTINCT month FROM seen) m LEFT JOIN due d USING (month) GROUP BY m.month
)
SELECT month, division, is_total, patients, visited, {pct_scaled_first("visited", "patients")} AS pct FROM rows
"""

SLOT_USE_SQL = f"""
WITH slots AS (
    SELECT file_name, row_no, {strip("doctor")} AS doctor, {monday(strict_day_first_date("slot_day"))} AS week_start,
           coalesce(slots_total, 0) AS slots, coalesce(booked, 0) AS booked
    FROM {distinct_rows("doctor_slots", f"org_id = {HOME_ORG}")}
    WHERE {strict_day_first_date("slot_day")} IS NOT NULL
),
divisions AS (
    SELECT DISTINCT {strip("doctor")} AS s_doctor, {division_of("split_part(division, ' [', 1)")} AS division
    FROM doctor_schedule WHERE org_id = {HOME_ORG}
),
rows AS (
    SELECT week_start, coalesce(division, 'Не указано') AS division, false AS is_total,
           CAST(sum(slots) AS BIGINT) AS slots, CAST(sum(booked) AS BIGINT) AS booked
    FROM slots LEFT JOIN divisions ON s_doctor IS NOT DISTINCT FROM doctor GROUP BY ALL
    UNION ALL
    SELECT week_start, 'ВСЕГО', true, CAST(sum(slots) AS BIGINT), CAST(sum(booked) AS BIGINT) FROM slots GROUP BY ALL
)
SELECT *, {pct_divided_first("booked", "slots")} AS pct FROM rows
"""


def _plain(name: str) -> str:
    return f"trim(regexp_replace(replace(upper({name}), 'Ё', 'Е'), '\\s+', ' ', 'g'))"


MISTYPED_VISITS_SQL = f"""
WITH patients AS (
    SELECT DISTINCT {_plain("concat_ws(' ', last_name, first_name, middle_name)")} AS meant, birth_year
    FROM palliative_register WHERE org_id = {HOME_ORG}
),
typed AS (
    SELECT *, {_plain("patient")} AS typed FROM {distinct_rows("home_visits")} WHERE patient IS NOT NULL
),
compared AS (
    SELECT v.*, p.meant, range(1, greatest(len(typed), len(meant)) + 1) AS places
    FROM typed v JOIN patients p USING (birth_year)
    WHERE abs(len(typed) - len(meant)) <= 1
      AND NOT EXISTS (SELECT 1 FROM patients q WHERE q.meant = v.typed AND q.birth_year = v.birth_year)
)
SELECT file_name, row_no, patient, birth_year, visited_on, visited_by, meant
FROM compared
WHERE len(list_filter(places, lambda i: left(typed, i - 1) = left(meant, i - 1) AND (
    typed[i + 1:] = meant[i + 1:] OR typed[i:] = meant[i + 1:] OR typed[i + 1:] = meant[i:]
    OR (typed[i] = meant[i + 1] AND typed[i + 1] = meant[i] AND typed[i + 2:] = meant[i + 2:])))) > 0
"""
