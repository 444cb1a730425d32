"""KPI rules on hand-built tables whose expected results are worked out by hand.

Names, cards and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from builders import write_tables
from wardline.operators.dedupe import first_per_key
from wardline.plans import kpi22, kpi187, scorecard

AS_OF = datetime.date(2026, 11, 26)  # Thursday; period 2026-11-23 .. 2026-11-26
OFFICE = "Кабинет выписки рецептов"
HOME = 1997700012345


def _ts(day, hour=10, minute=0):
    return datetime.datetime(2026, 11, day, hour, minute)


def _booking(person, day, status, hour=10, division="ОСП 1 поликлиника"):
    return {"division": division, "office": OFFICE, "person_raw": f"1 {person}, 1970",
            "slot_at": _ts(day, hour), "status": status}


def _prescription(person, day, unit="ОСП 1 поликлиника", serial="S1"):
    return {"unit": unit, "serial_no": serial, "issued_on": f"{day:02d}.11.2026", "person": person,
            "doctor": "Врач Первый"}


def test_first_row_per_key_and_null_keys(spark):
    df = spark.createDataFrame(
        [(None, "f", 1), (None, "f", 2), ("a", "f", 3), ("a", "f", 4)],
        "k string, file_name string, row_no long",
    ).withColumn("exported_at", F.lit(datetime.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    dropping = sorted(r["row_no"] for r in first_per_key(df, ["k"], drop_null_keys=True).collect())
    keeping = sorted(r["row_no"] for r in first_per_key(df, ["k"]).collect())
    assert dropping == [3]
    assert keeping == [1, 3]


def test_booking_status_rules(spark):
    folder = write_tables(spark, {
        "bookings": [
            # cancelled first, attended later the same day: the first row decides, no valid booking
            _booking("Тестов Иван Ильич", 24, "Запись отменена", 9),
            _booking("Тестов Иван Ильич", 24, "Прием проведен", 11),
            # no-show yesterday is a past no-show; no-show today stays valid as planned
            _booking("Пробова Анна Петровна", 25, "Неявка"),
            _booking("Пробова Анна Петровна", 26, "Неявка"),
            # a summary row is dropped
            {"division": "ИТОГО по подразделению", "office": OFFICE, "person_raw": "9 Итог Итог Итогович, 1900",
             "slot_at": _ts(24), "status": "Прием проведен"},
        ],
    })
    sets = {(r["person"], r["slot_day"].day): (r["booking_set"], r["status"])
            for r in kpi22.booking_sets_report(spark, folder, AS_OF).collect()}
    assert sets == {
        ("ПРОБОВА АННА ПЕТРОВНА", 25): ("past_noshow", "Неявка"),
        ("ПРОБОВА АННА ПЕТРОВНА", 26): ("valid", "Запланирован"),
    }


def test_unbooked_today_looks_at_the_whole_period(spark):
    folder = write_tables(spark, {
        "bookings": [_booking("Тестов Иван Ильич", 24, "Прием проведен")],
        "prescriptions": [
            _prescription("Тестов Иван Ильич", 26, serial="A"),
            _prescription("Пробов Петр Петрович", 26, serial="B"),
        ],
    })
    rows = kpi22.unbooked_today(spark, folder, AS_OF).collect()
    assert [(r["person"], r["serial_no"]) for r in rows] == [("ПРОБОВ ПЕТР ПЕТРОВИЧ", "B")]


def test_kpi22_rounding_order_differs_between_unit_and_division(spark):
    # 23 of 40 prescription days matched in one unit: 58 per unit, 57 per division.
    bookings, prescriptions = [], []
    for i in range(40):
        name = f"Тестов{i:02d} Иван Ильич"
        prescriptions.append(_prescription(name, 24, serial=str(i)))
        if i < 23:
            bookings.append(_booking(name, 24, "Прием проведен"))
    folder = write_tables(spark, {"bookings": bookings, "prescriptions": prescriptions})
    unit = kpi22.unit_summary(spark, folder, AS_OF).collect()
    division = kpi22.division_rate(spark, folder, AS_OF).where("not is_total").collect()
    assert [(r["prescriptions"], r["matched"], r["pct"]) for r in unit] == [(40, 23, 58)]
    assert [(r["division"], r["pct"]) for r in division] == [("ОСП 1", 57)]


def test_scorecard_gaps_and_total_last(spark):
    folder = write_tables(spark, {
        "checkups": [],
        "division_plan": [{"division": "ОСП 1", "weekly_target": 4}],
        "bookings": [_booking("Тестов Иван Ильич", 24, "Прием проведен")],
        "prescriptions": [_prescription("Тестов Иван Ильич", 24, unit="Корпус ЦАОП")],
        "certificates": [],
    })
    published = [tuple(r) for r in scorecard.publish(spark, folder, AS_OF).orderBy("line_no").collect()]
    assert published == [
        (0, "Подразделение", "% по показателю 7", "% по показателю 22", "% по показателю 55"),
        (1, "ОСП 1", "0", "нет данных", "нет данных"),
        (2, "ЦАОП", "нет данных", "100", "нет данных"),
        (3, "ВСЕГО", "0", "100", "нет данных"),
    ]


def test_palliative_match_with_missing_middle_name(spark):
    folder = write_tables(spark, {
        "palliative_register": [{"org_id": HOME, "unit": "ОСП 4 поликлиника", "last_name": "Тестов",
                                 "first_name": "Иван", "middle_name": None, "birth_year": 1940}],
        "visits": [
            {"last_name": "Тестов", "first_name": "Иван", "middle_name": None, "birth_year": 1940,
             "mkab_number": "C1", "tap_date": "2026-10-27"},
            {"last_name": "Тестов", "first_name": "Иван", "middle_name": None, "birth_year": 1940,
             "mkab_number": "C1", "tap_date": "2026-11-20"},
        ],
    })
    first = kpi187.overdue_visits(spark, folder, AS_OF).collect()
    assert [(r["mkab_number"], r["tap_date"], r["band"]) for r in first] == [
        ("C1", datetime.date(2026, 10, 27), "red")
    ]
    latest = kpi187.latest_visit(spark, folder, AS_OF).collect()
    assert [(r["tap_date"], r["visit_count"], r["band"]) for r in latest] == [
        (datetime.date(2026, 11, 20), 2, "")
    ]


def test_published_scorecard_is_replaced_whole_with_header_first(spark):
    folder = write_tables(spark, {
        "checkups": [],
        "division_plan": [{"division": "ОСП 1", "weekly_target": 4}],
        "bookings": [],
        "prescriptions": [],
        "certificates": [],
    })
    target = os.path.join(tempfile.mkdtemp(prefix="wardline-published-"), "scorecard")
    for _ in range(2):
        scorecard.write_published(scorecard.publish(spark, folder, AS_OF), target)
    lines = spark.read.option("header", True).csv(target).collect()
    assert [(r["line_no"], r["division"]) for r in lines] == [
        ("0", "Подразделение"), ("1", "ОСП 1"), ("2", "ВСЕГО"),
    ]
