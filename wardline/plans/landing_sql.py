"""DuckDB statements of the final tables of the landing, streaming and backfill jobs."""

from __future__ import annotations

from wardline.plans.sql_rules import (
    EXAM_TYPES,
    FILE_ORDER,
    HOME_ORG,
    day_first_date,
    distinct_rows,
    division_by_prefix,
    division_of,
    is_summary,
    person_norm,
    report_date,
    report_ts,
    surname,
)

BOOKINGS_HISTORY_SQL = f"""
SELECT file_name, row_no, exported_at, division, office, person_raw, {person_norm("person_raw")} AS person,
       slot_at, CAST(slot_at AS DATE) AS slot_day, status
FROM {distinct_rows("bookings")}
"""

CHECKUP_DAILY_COUNTS_SQL = f"""
SELECT {division_by_prefix("unit")} AS division, {report_date("closed_at")} AS closed_on, count(*) AS passed
FROM {distinct_rows("checkups", f"org_id = {HOME_ORG} AND close_reason = 'Обследование пройдено' "
                                f"AND exam_type IN {EXAM_TYPES}")}
WHERE {report_date("closed_at")} IS NOT NULL
GROUP BY ALL
"""

# Prescription days of the whole history with their same-day valid booking flag.
_MATCHED_DAYS = f"""
WITH pres AS (
    SELECT exported_at, file_name, row_no, unit, upper(person) AS person, {day_first_date("issued_on")} AS issued
    FROM prescriptions
),
pdays AS (
    SELECT * FROM pres WHERE person IS NOT NULL AND issued IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person, issued ORDER BY {FILE_ORDER}) = 1
),
book AS (
    SELECT exported_at, file_name, row_no, status, CAST(slot_at AS DATE) AS slot_day,
           {person_norm("person_raw")} AS person
    FROM bookings
    WHERE office = 'Кабинет выписки рецептов' AND NOT {is_summary("division")} AND slot_at IS NOT NULL
),
bdays AS (
    SELECT * FROM book WHERE person IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person, slot_day ORDER BY {FILE_ORDER}) = 1
),
valid AS (
    SELECT person, slot_day FROM bdays
    WHERE status IS NOT NULL AND status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена')
),
matched_days AS (
    SELECT p.*, {division_of("p.unit")} AS division, v.person IS NOT NULL AS matched
    FROM pdays p LEFT JOIN valid v ON v.person = p.person AND v.slot_day = p.issued
)
"""

KPI22_DAILY_MATCH_SQL = _MATCHED_DAYS + """
SELECT division, issued, count(*) AS prescriptions, count_if(matched) AS matched
FROM matched_days GROUP BY division, issued
"""

KPI22_DAILY_HISTORY_SQL = _MATCHED_DAYS + f"""
, bounds AS (
    SELECT min({day_first_date("issued_on")}) + 1 AS lo, max({day_first_date("issued_on")}) AS hi
    FROM prescriptions WHERE person IS NOT NULL
),
runs AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS as_of FROM bounds),
counted AS (
    SELECT r.as_of, m.division, m.matched
    FROM runs r JOIN matched_days m
      ON m.issued >= CAST(date_trunc('week', r.as_of - INTERVAL 1 DAY) AS DATE) AND m.issued < r.as_of
    WHERE m.unit IS NOT NULL
),
per_run AS (
    SELECT as_of, division, false AS is_total, count(*) AS prescriptions, count_if(matched) AS matched
    FROM counted GROUP BY as_of, division
    UNION ALL
    SELECT as_of, 'ВСЕГО', true, count(*), count_if(matched) FROM counted GROUP BY as_of
)
SELECT as_of, division, is_total, prescriptions, matched,
       CAST(round_even(CAST(matched AS DOUBLE) / prescriptions * 100.0, 0) AS INTEGER) AS pct
FROM per_run
"""

AMBULANCE_ALERTS_SQL = f"""
WITH calls AS (
    SELECT exported_at, file_name, row_no, surname, age, smp_diagnosis, enrolled_on,
           CAST({report_ts("called_at")} AS DATE) AS called_on
    FROM ambulance_calls
    WHERE org_id = {HOME_ORG} AND diagnosis_match = 'Да'
      AND ((sex = 'Женский' AND age BETWEEN 18 AND 55) OR (sex = 'Мужской' AND age BETWEEN 18 AND 60))
      AND {report_ts("called_at")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY surname, age ORDER BY {FILE_ORDER}) = 1
),
cards AS (
    SELECT {surname("short_name")} AS card_surname, age, opened_on, short_name, mkab_id
    FROM {distinct_rows("followup_cards", f"org_id = {HOME_ORG}")}
)
SELECT c.surname, c.age, c.called_on, c.smp_diagnosis, c.enrolled_on, k.short_name, k.opened_on, k.mkab_id
FROM calls c LEFT JOIN cards k
  ON k.card_surname IS NOT DISTINCT FROM c.surname AND k.age IS NOT DISTINCT FROM c.age
 AND k.opened_on IS NOT DISTINCT FROM c.enrolled_on
"""

SCORECARD_HISTORY_SQL = f"""
WITH bounds AS (
    SELECT min({day_first_date("issued_on")}) + 1 AS lo, max({day_first_date("issued_on")}) AS hi
    FROM prescriptions WHERE person IS NOT NULL
),
runs AS (
    SELECT as_of, CAST(date_trunc('week', as_of - INTERVAL 1 DAY) AS DATE) AS first_day
    FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS as_of FROM bounds)
),
passed AS (
    SELECT {division_by_prefix("unit")} AS division, {report_date("closed_at")} AS closed_on
    FROM {distinct_rows("checkups", f"org_id = {HOME_ORG} AND close_reason = 'Обследование пройдено' "
                                    f"AND exam_type IN {EXAM_TYPES}")}
    WHERE {report_date("closed_at")} IS NOT NULL
),
k07_counts AS (
    SELECT r.as_of, p.division, count(*) AS passed
    FROM runs r JOIN passed p ON p.closed_on BETWEEN r.first_day AND r.as_of GROUP BY ALL
),
k07_rows AS (
    SELECT coalesce(c.as_of, pl.as_of) AS as_of, coalesce(c.division, pl.division) AS division,
           coalesce(c.passed, 0) AS passed, pl.weekly_target
    FROM k07_counts c FULL OUTER JOIN (SELECT r.as_of, d.division, d.weekly_target FROM runs r, division_plan d) pl
      ON c.as_of = pl.as_of AND c.division = pl.division
),
k07 AS (
    SELECT as_of, division, false AS is_total, passed, weekly_target FROM k07_rows
    UNION ALL SELECT as_of, 'ВСЕГО', true, sum(passed), sum(weekly_target) FROM k07_rows GROUP BY as_of
),
required AS (
    SELECT {division_of("unit")} AS division, {report_date("diagnosed_at")} AS diagnosed_on,
           certificate_no IS NULL AS missing
    FROM {distinct_rows("certificates", f"org_id = {HOME_ORG} AND required = 1")}
    WHERE {report_date("diagnosed_at")} IS NOT NULL AND surname IS NOT NULL AND birth_date IS NOT NULL
),
k55_rows AS (
    SELECT r.as_of, q.division, q.missing
    FROM runs r JOIN required q ON q.diagnosed_on BETWEEN r.first_day AND r.as_of
),
k55 AS (
    SELECT as_of, division, false AS is_total, count(*) AS required, count_if(missing) AS missing
    FROM k55_rows GROUP BY as_of, division
    UNION ALL SELECT as_of, 'ВСЕГО', true, count(*), count_if(missing) FROM k55_rows GROUP BY as_of
),
k22 AS ({KPI22_DAILY_HISTORY_SQL}),
keys AS (
    SELECT as_of, division, is_total FROM k07 UNION SELECT as_of, division, is_total FROM k22
    UNION SELECT as_of, division, is_total FROM k55
)
SELECT k.as_of, k.division, k.is_total,
       coalesce(CAST(CAST(round_even(CAST(a.passed AS DOUBLE) / nullif(a.weekly_target, 0) * 100.0, 0) AS INTEGER)
                     AS VARCHAR), 'нет данных') AS kpi07,
       coalesce(CAST(b.pct AS VARCHAR), 'нет данных') AS kpi22,
       coalesce(CAST(CAST(round_even(100.0 * (1.0 - CAST(c.missing AS DOUBLE) / nullif(c.required, 0)), 0)
                          AS INTEGER) AS VARCHAR), 'нет данных') AS kpi55
FROM keys k
LEFT JOIN k07 a ON a.as_of = k.as_of AND a.division = k.division AND a.is_total = k.is_total
LEFT JOIN k22 b ON b.as_of = k.as_of AND b.division = k.division AND b.is_total = k.is_total
LEFT JOIN k55 c ON c.as_of = k.as_of AND c.division = k.division AND c.is_total = k.is_total
"""

# Connected name/card clusters as the closure of reachable pairs (fine for a check, where
# components are small; the Spark job uses star contraction instead).
IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE rows AS (
    SELECT 'name:' || upper(trim(coalesce(last_name, ''))) || ' ' || upper(trim(coalesce(first_name, ''))) || ' '
               || upper(trim(coalesce(middle_name, ''))) || '|' || coalesce(CAST(birth_year AS VARCHAR), '')
               AS name_id,
           CASE WHEN mkab_number IS NOT NULL THEN 'card:' || mkab_number END AS card_id
    FROM visits
),
nodes AS (
    SELECT name_id AS node FROM rows UNION SELECT card_id FROM rows WHERE card_id IS NOT NULL
),
edges AS (
    SELECT name_id AS a, card_id AS b FROM rows WHERE card_id IS NOT NULL
    UNION SELECT card_id, name_id FROM rows WHERE card_id IS NOT NULL
),
reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
)
SELECT split_part(node, ':', 1) AS kind, substr(node, strpos(node, ':') + 1) AS node,
       min(other) AS cluster, count(DISTINCT other) AS size
FROM reach GROUP BY node
"""
