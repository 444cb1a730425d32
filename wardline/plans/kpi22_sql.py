"""DuckDB statements of the KPI 22 results (see ``kpi22_prescription_match.sql``)."""

from __future__ import annotations

from wardline.plans.sql_rules import day_first_date, distinct_rows, division_of, is_summary, pct_divided_first
from wardline.plans.sqltext import load

_COUNTED = load("kpi22_prescription_match")

UNIT_SUMMARY_SQL = _COUNTED + """
SELECT unit, count(*) AS prescriptions, count_if(matched) AS matched,
       CAST(round_even(100.0 * count_if(matched) / count(*), 0) AS INTEGER) AS pct
FROM counted WHERE unit IS NOT NULL GROUP BY unit
"""

DIVISION_RATE_SQL = _COUNTED + """
, per_division AS (
    SELECT division, false AS is_total, count(*) AS prescriptions, count_if(matched) AS matched
    FROM counted WHERE unit IS NOT NULL GROUP BY division
    UNION ALL
    SELECT 'ВСЕГО', true, count(*), count(*) FILTER (matched) FROM counted WHERE unit IS NOT NULL
)
SELECT division, is_total, prescriptions, matched,
       CAST(round_even(CAST(matched AS DOUBLE) / nullif(prescriptions, 0) * 100.0, 0) AS INTEGER) AS pct
FROM per_division
"""

SCORE_POINTS_SQL = """
SELECT division, is_total, pct,
       CASE WHEN pct IS NULL THEN NULL WHEN pct < 40 THEN 0 WHEN pct < 60 THEN 1
            WHEN pct <= 70 THEN 3 ELSE 5 END AS points
FROM (""" + DIVISION_RATE_SQL + """)
"""

_DIVISION = division_of("unit")

PRESCRIPTION_DAYS_SQL = _COUNTED + f"""
SELECT person, issued_on, unit, {_DIVISION} AS division, serial_no, doctor, insurance_no, drug
FROM pdays
"""

BOOKING_SETS_SQL = _COUNTED + """
SELECT person, slot_day, slot_at, division, office,
       CASE WHEN status = 'Неявка' AND slot_day >= DATE '${as_of}' THEN 'Запланирован' ELSE status END AS status,
       CASE WHEN status = 'Неявка' AND slot_day < DATE '${as_of}' THEN 'past_noshow' ELSE 'valid' END AS booking_set
FROM bdays
WHERE (status = 'Неявка' AND slot_day < DATE '${as_of}')
   OR (status IS NOT NULL AND status NOT IN ('Запись отменена', 'Запись перенесена'))
"""

UNBOOKED_TODAY_SQL = _COUNTED + f"""
SELECT {_DIVISION} AS division, unit, person, issued_on, serial_no, doctor, insurance_no, drug
FROM pdays p
WHERE issued_on = DATE '${{as_of}}'
  AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.person = p.person)
"""

UNMARKED_ATTENDANCE_SQL = _COUNTED + """
SELECT b.person, b.slot_day,
       CASE WHEN strftime(b.slot_at, '%H:%M') = '00:00' THEN strftime(b.slot_at, '%Y-%m-%d') || ' вне расписания'
            ELSE strftime(b.slot_at, '%Y-%m-%d %H:%M') END AS slot_label,
       b.division AS booking_division, b.office, p.unit, p.serial_no, p.doctor
FROM bdays b JOIN pdays p ON p.person = b.person AND p.issued_on = b.slot_day
WHERE b.status = 'Неявка' AND b.slot_day < DATE '${as_of}'
"""

UNIT_DIVISION_ROLLUP_SQL = _COUNTED + f"""
, units AS (SELECT division, unit, count(*) AS prescriptions, count_if(matched) AS matched
            FROM counted WHERE unit IS NOT NULL GROUP BY division, unit),
grains AS (
    SELECT 'unit' AS grain, division, unit, prescriptions, matched FROM units
    UNION ALL SELECT 'division', division, NULL, sum(prescriptions), sum(matched) FROM units GROUP BY division
    UNION ALL SELECT 'org', NULL, NULL, coalesce(sum(prescriptions), 0), coalesce(sum(matched), 0) FROM units
)
SELECT grain, division, unit, CAST(prescriptions AS BIGINT) AS prescriptions, CAST(matched AS BIGINT) AS matched,
       {pct_divided_first("matched", "prescriptions")} AS pct
FROM grains
"""

_PLAIN = "trim(regexp_replace(replace(upper({}), 'Ё', 'Е'), ' +', ' ', 'g'))"
_BOOKED_NAME = r"regexp_replace(regexp_replace(b.person_raw, ',[^,]*$', ''), '^ *[^ ]+', '')"

NAME_MISMATCHES_SQL = _COUNTED + f"""
, valid_rows AS (
    SELECT b.exported_at, b.file_name, b.row_no, b.person_raw, b.slot_at, d.slot_day,
           {_PLAIN.format(_BOOKED_NAME)} AS plain
    FROM {distinct_rows("bookings")} b JOIN bdays d USING (exported_at, file_name, row_no)
    WHERE NOT (d.status = 'Неявка' AND d.slot_day < DATE '${{as_of}}')
      AND d.status NOT IN ('Запись отменена', 'Запись перенесена')
)
SELECT c.division, c.unit, c.person, c.issued_on, c.serial_no, c.doctor, v.person_raw AS booked_as, v.slot_at
FROM counted c JOIN valid_rows v ON v.slot_day = c.issued_on AND v.plain = {_PLAIN.format("c.person")}
WHERE NOT c.matched AND v.plain != ''
QUALIFY row_number() OVER (PARTITION BY c.person, c.issued_on ORDER BY v.exported_at, v.file_name, v.row_no) = 1
"""

OFFICE_LOAD_SQL = f"""
WITH slots AS (
    SELECT {division_of("division")} AS division, CAST(slot_at AS DATE) AS day, slot_at,
           CAST(slot_at AS TIME) = TIME '00:00:00' AS off_schedule, count(*) AS bookings
    FROM {distinct_rows("bookings")}
    WHERE office = 'Кабинет выписки рецептов' AND slot_at IS NOT NULL AND NOT {is_summary("division")}
      AND status NOT IN ('Запись отменена', 'Запись перенесена')
    GROUP BY ALL
),
issued AS (
    SELECT {division_of("unit")} AS division, day FROM (
        SELECT unit, person, {day_first_date("issued_on")} AS day, exported_at, file_name, row_no FROM prescriptions
    )
    WHERE person IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upper(person), day ORDER BY exported_at, file_name, row_no) = 1
),
days AS (SELECT division, day FROM slots UNION SELECT division, day FROM issued),
counted AS (
    SELECT division, day,
           (SELECT count(*) FROM slots s WHERE s.division = d.division AND s.day = d.day AND NOT off_schedule) AS day_slots,
           (SELECT CAST(coalesce(sum(bookings), 0) AS BIGINT) FROM slots s WHERE s.division = d.division AND s.day = d.day) AS day_bookings,
           (SELECT count(*) FROM issued i WHERE i.division = d.division AND i.day = d.day) AS day_prescriptions
    FROM days d
)
SELECT division, day, slot_at, off_schedule, coalesce(bookings, 0) AS bookings, day_slots, day_bookings, day_prescriptions,
       day_prescriptions - day_bookings AS shortfall
FROM counted LEFT JOIN slots USING (division, day)
"""
