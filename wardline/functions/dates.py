"""Date and time rules: text formats of the exports, weekdays and display labels.

Every parser is strict about the whole text (a regular expression gates the shape) and
returns null instead of failing for junk such as empty text, ``нет данных`` or
``31.02.2026``; ``try_to_date`` rejects impossible calendar values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.constants import OFF_SCHEDULE, RED_AFTER_DAYS, WEEKDAY_NAMES, YELLOW_AFTER_DAYS

# Report timestamps: day.month.year hour:minute:second, day/month/hour padding optional.
REPORT_TS_SHAPE = r"^(\d{1,2}\.\d{1,2}\.\d{4}) ([01]?\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
REPORT_DAY_FORMAT = "d.M.yyyy"

# Day-first dates, optionally followed by a valid 24-hour time: 07.09.2026 or 07.09.2026 00:00:00.
DAY_FIRST_SHAPE = r"^\d{2}\.\d{2}\.\d{4}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
DAY_FIRST_DATE_SHAPE = r"^\d{2}\.\d{2}\.\d{4}\z"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"


def parse_report_ts(text: Column) -> Column:
    """Naive timestamp of report text like ``7.9.2026 4:48:26``; null for junk."""
    shaped = F.when(text.rlike(REPORT_TS_SHAPE), text)
    day, hour, minute, second = (F.regexp_extract(shaped, REPORT_TS_SHAPE, i) for i in range(1, 5))
    clock = F.make_dt_interval(F.lit(0), hour.cast("int"), minute.cast("int"), second.cast("decimal(18,6)"))
    return F.try_to_date(day, REPORT_DAY_FORMAT).cast("timestamp_ntz") + clock


def parse_report_date(text: Column) -> Column:
    """Date of a report timestamp text; null for junk.

    The pattern checks the time, so only the text before the space is parsed.
    """
    return F.when(text.rlike(REPORT_TS_SHAPE), F.try_to_date(F.substring_index(text, " ", 1), REPORT_DAY_FORMAT))


def parse_day_first_date(text: Column) -> Column:
    """Date of ``dd.MM.yyyy`` text with an optional `` HH:mm:ss`` part; null otherwise.

    The shape, time included, is checked by the pattern, so only the date part is parsed:
    a failed parse costs an exception inside Spark, which then happens only for impossible
    calendar dates, not for every text without a time.
    """
    return F.when(text.rlike(DAY_FIRST_SHAPE), F.try_to_date(F.substring(text, 1, 10), "dd.MM.yyyy"))


def parse_strict_day_first_date(text: Column) -> Column:
    """Date of exactly ``dd.MM.yyyy`` text; null otherwise."""
    return F.when(text.rlike(DAY_FIRST_DATE_SHAPE), F.try_to_date(text, "dd.MM.yyyy"))


def parse_iso_date(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` text; null otherwise (``0000-00-00`` included)."""
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def week_start(day: Column) -> Column:
    """Monday of the day's Monday-to-Sunday week."""
    return F.date_sub(day, F.weekday(day))


def weekday_no(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(day) + 1


def weekday_name(day: Column) -> Column:
    """Russian weekday name of a date, Monday first; no locale is needed."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, weekday_no(day))


def slot_label(slot_at: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a slot time; midnight slots read ``yyyy-MM-dd вне расписания``."""
    return F.when(
        F.date_format(slot_at, "HH:mm") == "00:00",
        F.concat(F.date_format(slot_at, "yyyy-MM-dd"), F.lit(" " + OFF_SCHEDULE)),
    ).otherwise(F.date_format(slot_at, "yyyy-MM-dd HH:mm"))


def recency_band(days: Column) -> Column:
    """``red`` from 30 days since the last visit, ``yellow`` from 20, otherwise ``''``."""
    return (
        F.when(days >= RED_AFTER_DAYS, F.lit("red"))
        .when(days >= YELLOW_AFTER_DAYS, F.lit("yellow"))
        .otherwise(F.lit(""))
    )
