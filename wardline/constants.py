"""Values the reports and the KPI rules depend on.

These are the literal texts found in the hospital's exports and in the indicator rules, so
they must match the source systems exactly.
"""

from __future__ import annotations

# Registration number (ОГРН) of the home organisation whose indicators are computed.
HOME_ORG_ID = 1997700012345

# Check-up closing reason meaning the check-up was passed.
PASSED_REASON = "Обследование пройдено"

# The two check-up exam types that count towards KPIs 7 and 24.
CHECKUP_EXAM_TYPES = ("404н Диспансеризация", "404н Профилактические медицинские осмотры")

# Booking statuses: no-show, cancelled, moved and planned.
STATUS_NO_SHOW = "Неявка"
STATUS_CANCELLED = "Запись отменена"
STATUS_MOVED = "Запись перенесена"
STATUS_PLANNED = "Запланирован"

# The prescription office whose bookings count for KPI 22.
PRESCRIPTION_OFFICE = "Кабинет выписки рецептов"

# Markers of summary rows embedded in booking exports (matched ignoring case).
SUMMARY_MARKERS = ("Максимум", "Итог", "Среднее", "Количество")

# Prefix of the footer row that closes each prescription export.
PRESCRIPTION_FOOTER_PREFIX = "Всего"

# Sex values and the "yes" answer of the ambulance diagnosis match column.
SEX_FEMALE = "Женский"
SEX_MALE = "Мужской"
ANSWER_YES = "Да"

# Working-age cohort bounds, inclusive: women 18-55, men 18-60.
WOMEN_AGE_BOUNDS = (18, 55)
MEN_AGE_BOUNDS = (18, 60)

# Display labels: no data, unspecified division, the total row and off-schedule slots.
NO_DATA = "нет данных"
UNSPECIFIED_DIVISION = "Не указано"
TOTAL_LABEL = "ВСЕГО"
OFF_SCHEDULE = "вне расписания"

# Division that units without a recognised division prefix belong to.
DEFAULT_DIVISION = "Ленинградская 9"

# Russian weekday names, Monday first.
WEEKDAY_NAMES = (
    "Понедельник",
    "Вторник",
    "Среда",
    "Четверг",
    "Пятница",
    "Суббота",
    "Воскресенье",
)

# English column names of the weekday summary, Monday first.
WEEKDAY_COLUMNS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# Former facility names and the current divisions they now belong to, in rule order:
# the first rule whose text is contained in the value wins.
LEGACY_DIVISION_RULES = (
    ("Филиал №6 ГБУЗ МО Подольская ОКБ (Закрыто)", "ОСП 6"),
    ("Климовская ЦГБ", "ОСП 6"),
    ("ГБУЗ МО «Подольская РБ» (Закрыто)", "ОСП 4"),
    ('ГБУЗ МО "Подольская городская больница №2" (Закрыто)', "ОСП 2"),
    ("ГБУЗ МО Львовская Районная Больница (Закрыто)", "ОСП 7"),
    ("ГБУЗ МО Подольская ГКБ №3 (Закрыто)", "ОСП 3"),
    ("ПГКБ № 3", "ОСП 3"),
    ("ГБУЗ МО Подольская ГП №1 (Закрыто)", "ОСП 1"),
    ("ПГП №1", "ОСП 1"),
    ("Подольская городская поликлиника №1", "ОСП 1"),
    ("ГБУЗ МО «Климовская ГБ №2» (Закрыто)", "ОСП 5"),
)

# Header cells of the published scorecard.
SCORECARD_HEADER = (
    "Подразделение",
    "% по показателю 7",
    "% по показателю 22",
    "% по показателю 55",
)

# KPI 22 rating bands: below 40% gives 0 points, 40-60% 1, 60-70% 3, above 70% 5.
KPI22_POINT_BANDS = ((40, 0), (60, 1), (70, 3))
KPI22_TOP_POINTS = 5

# Overdue-visit bands in days since the last visit.
RED_AFTER_DAYS = 30
YELLOW_AFTER_DAYS = 20

# Days an export stays usable: same day by default, two weeks for follow-up cards.
DEFAULT_FRESH_DAYS = 0
FOLLOWUP_FRESH_DAYS = 14
