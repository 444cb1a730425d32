"""Column rules on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from wardline.functions.dates import (
    parse_day_first_date,
    parse_iso_date,
    parse_report_ts,
    recency_band,
    slot_label,
    weekday_name,
)
from wardline.functions.divisions import division_by_prefix, division_of, legacy_division
from wardline.functions.names import is_summary_row, normalize_person_name, strip_outer_space, surname
from wardline.functions.periods import Period
from wardline.functions.rates import pct_complement, pct_divided_first, pct_scaled_first, score_points


def _apply(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_division_of_first_matching_rule(spark):
    values = ["Терапия ОСП №3", "ОСП 12", "Корпус ЦАОП", None, "Архив", "осп 6 терапия",
              "Поликлиника на Ленинградской", "Ленинградская 9, корпус 2", "ОСП 2 и ЦАОП"]
    assert _apply(spark, values, division_of) == [
        "ОСП №3", "ОСП 1", "ЦАОП", "Не указано", "Архив", "осп 6 терапия",
        "Поликлиника на Ленинградской", "Ленинградская 9", "ОСП 2",
    ]


def test_division_by_prefix_reads_leading_digit_only(spark):
    values = ["ОСП 4 терапия", "Терапия ОСП 4", "ОСП №4", "  ОСП 4  участок 7 ", None, "ОСП 12 кабинет"]
    assert _apply(spark, values, division_by_prefix) == [
        "ОСП 4", "Ленинградская 9", "Ленинградская 9", "Ленинградская 9", "Ленинградская 9", "ОСП 1",
    ]


def test_legacy_division_rules_in_order(spark):
    values = ["Климовская ЦГБ, корпус 1", "ПГКБ № 3 терапия", "Подольская городская поликлиника №1", "Архив", None]
    assert _apply(spark, values, legacy_division) == ["ОСП 6", "ОСП 3", "ОСП 1", "Архив", None]


def test_normalize_person_name(spark):
    # Made-up patient cells for the test.
    values = ["17 Тестов Иван Ильич, 1970", "12 Тестов Иван, 1980", "Тестов Иван", None,
              "5 тестов  ёлка, 1990", "", "3 Тестова Анна Петровна,, 1975"]
    assert _apply(spark, values, normalize_person_name) == [
        "ТЕСТОВ ИВАН ИЛЬИЧ", "ТЕСТОВ ИВАН, 1980", None, None, "ТЕСТОВ  ЁЛКА", None, "ТЕСТОВА АННА ПЕТРОВНА",
    ]


def test_surname_and_strip(spark):
    assert _apply(spark, ["Иванов И.И.", "Петров", None, " Сидоров"], surname) == ["Иванов", "Петров", None, ""]
    assert _apply(spark, ["Врач Один ", " Два\t", None], strip_outer_space) == ["Врач Один", "Два", None]


def test_summary_rows_ignore_cyrillic_case(spark):
    values = ["ИТОГО по подразделению", "итог за период", "Среднее", "ОСП 1", None, "КОЛИЧЕСТВО"]
    assert _apply(spark, values, is_summary_row) == [True, True, True, False, False, True]


def test_report_timestamp_is_strict(spark):
    values = ["7.9.2026 4:48:26", "07.09.2026 15:09:47", "31.02.2026 10:00:00", "", " ", "нет данных",
              "00.00.0000 00:00:00", "7.9.2026 4:8:26", None, "07.09.2026 15:09:47 "]
    got = _apply(spark, values, parse_report_ts)
    assert got[0] == datetime.datetime(2026, 9, 7, 4, 48, 26)
    assert got[1] == datetime.datetime(2026, 9, 7, 15, 9, 47)
    assert got[2:] == [None] * 8


def test_day_first_and_iso_dates(spark):
    values = ["07.09.2026 00:00:00", "07.09.2026", "7.9.2026", "Всего выписано рецептов: 3", None, "31.02.2026"]
    assert _apply(spark, values, parse_day_first_date) == [
        datetime.date(2026, 9, 7), datetime.date(2026, 9, 7), None, None, None, None,
    ]
    assert _apply(spark, ["2026-11-25", "0000-00-00", None, "2026-02-30", "25.11.2026"], parse_iso_date) == [
        datetime.date(2026, 11, 25), None, None, None, None,
    ]


def test_slot_label_marks_midnight(spark):
    values = [datetime.datetime(2024, 1, 16, 0, 0), datetime.datetime(2024, 1, 16, 10, 0),
              datetime.datetime(2024, 1, 16, 0, 5)]
    assert _apply(spark, values, slot_label, "v timestamp_ntz") == [
        "2024-01-16 вне расписания", "2024-01-16 10:00", "2024-01-16 00:05",
    ]


def test_reporting_period():
    monday = Period(datetime.date(2024, 1, 22))
    assert (monday.first, monday.last) == (datetime.date(2024, 1, 15), datetime.date(2024, 1, 22))
    thursday = Period(datetime.date(2024, 1, 25))
    assert (thursday.first, thursday.last) == (datetime.date(2024, 1, 22), datetime.date(2024, 1, 25))
    sunday = Period(datetime.date(2026, 11, 29))
    assert sunday.first == datetime.date(2026, 11, 23)
    assert sunday.yesterday == datetime.date(2026, 11, 28)


def test_recency_band_and_weekday(spark):
    assert _apply(spark, [19, 20, 29, 30, None, -3], recency_band, "v int") == [
        "", "yellow", "yellow", "red", "", "",
    ]
    days = [datetime.date(2026, 9, 7), datetime.date(2026, 9, 13)]
    assert _apply(spark, days, weekday_name, "v date") == ["Понедельник", "Воскресенье"]


def test_percentages_keep_operand_order(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (23, 40), (0, 0), (1, 3)], "a long, b long")
    got = df.select(
        pct_scaled_first(F.col("a"), F.col("b")),
        pct_divided_first(F.col("a"), F.col("b")),
        pct_complement(F.col("a"), F.col("b")),
    ).collect()
    assert [tuple(r) for r in got] == [
        (12, 12, 88), (38, 38, 62), (58, 57, 43), (None, None, None), (33, 33, 67),
    ]


def test_score_points_bands(spark):
    assert _apply(spark, [39, 40, 59, 60, 70, 71, None], score_points, "v int") == [0, 1, 1, 3, 3, 5, None]


def test_cohort_bounds_are_inclusive(spark):
    from wardline.plans.kpi53 import in_cohort

    rows = [("Женский", 17), ("Женский", 18), ("Женский", 55), ("Женский", 56),
            ("Мужской", 60), ("Мужской", 61), (None, 30), ("Мужской", None)]
    df = spark.createDataFrame(rows, "sex string, age int")
    got = [r[0] for r in df.select(in_cohort(F.col("sex"), F.col("age"))).collect()]
    assert got == [False, True, True, False, True, False, False, False]
