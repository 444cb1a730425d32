-- KPI 22 prescription days and their same-day valid prescription-office bookings, in DuckDB.
-- Parameters: ${as_of} (run date), ${first} (first day of its period).
-- Ends in the CTE "counted": prescription days issued before the run date with a match flag.
WITH pres AS (
    SELECT exported_at, file_name, row_no, unit, serial_no, doctor, insurance_no, drug,
           upper(person) AS person,
           CASE WHEN regexp_full_match(issued_on, '\d{2}\.\d{2}\.\d{4}( \d{2}:\d{2}:\d{2})?')
                THEN CAST(try_strptime(issued_on, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y']) AS DATE) END AS issued_on
    FROM prescriptions
),
pdays AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY person, issued_on
                                     ORDER BY exported_at, file_name, row_no) AS rn
        FROM pres
        WHERE person IS NOT NULL AND issued_on IS NOT NULL
          AND issued_on BETWEEN DATE '${first}' AND DATE '${as_of}'
    ) WHERE rn = 1
),
book AS (
    SELECT exported_at, file_name, row_no, slot_at, division, office, status,
           CAST(slot_at AS DATE) AS slot_day,
           CASE WHEN len(string_split(person_raw, ' ')) >= 4 THEN upper(
                string_split(person_raw, ' ')[2] || ' ' || string_split(person_raw, ' ')[3] || ' ' ||
                replace(string_split(person_raw, ' ')[4], ',', '')) END AS person
    FROM bookings
    WHERE office = 'Кабинет выписки рецептов'
      AND NOT coalesce(regexp_matches(division, '(?i)Максимум|Итог|Среднее|Количество'), false)
),
bdays AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY person, slot_day
                                     ORDER BY exported_at, file_name, row_no) AS rn
        FROM book
        WHERE person IS NOT NULL AND slot_day BETWEEN DATE '${first}' AND DATE '${as_of}'
    ) WHERE rn = 1
),
valid AS (
    SELECT person, slot_day FROM bdays
    WHERE NOT (status = 'Неявка' AND slot_day < DATE '${as_of}')
      AND status IS NOT NULL AND status NOT IN ('Запись отменена', 'Запись перенесена')
),
counted AS (
    SELECT p.*, v.person IS NOT NULL AS matched,
           CASE WHEN regexp_matches(p.unit, 'ОСП №?\d') THEN regexp_extract(p.unit, 'ОСП №?\d', 0)
                WHEN p.unit IS NULL THEN 'Не указано'
                WHEN contains(p.unit, 'ЦАОП') THEN 'ЦАОП'
                WHEN contains(p.unit, 'Ленинградская') THEN 'Ленинградская 9'
                ELSE p.unit END AS division
    FROM pdays p LEFT JOIN valid v ON p.person = v.person AND p.issued_on = v.slot_day
    WHERE p.issued_on < DATE '${as_of}'
)
