"""KPI 22: prescriptions matched to a same-day booking in the prescription office.

The indicator is the share of prescription days (first prescription per person and issue
day) that had a valid booking in the prescription office on the same day. Around it sit
the worklists staff use to fix the rate: prescriptions issued today whose holder has no
valid booking at all, and past no-shows who nevertheless got a prescription.

Plan shape: both sides are reduced to one row per (person, day), the first in file order,
with a window limit that Spark applies in every map task before the shuffle; the join
that follows is one-to-one and skew-free even when a single placeholder patient holds a
large share of booking rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.constants import (
    PRESCRIPTION_OFFICE,
    STATUS_CANCELLED,
    STATUS_MOVED,
    STATUS_NO_SHOW,
    STATUS_PLANNED,
)
from wardline.functions.dates import parse_day_first_date, slot_label
from wardline.functions.divisions import division_of
from wardline.functions.names import is_summary_row, normalize_person_name, person_key, plain_name
from wardline.functions.periods import Period
from wardline.functions.rates import pct_divided_first, pct_scaled_first, score_points
from wardline.operators.dedupe import drop_copies, first_per_key
from wardline.operators.totals import count_where, rollup_with_total, with_row
from wardline.session import run_date
from wardline.sources.tables import FILE_ORDER, Tables

PRESCRIPTION_PAYLOAD = ("unit", "serial_no", "doctor", "insurance_no", "drug")


# ---------------------------------------------------------------------------
# Building blocks (DataFrame -> DataFrame)
# ---------------------------------------------------------------------------


def prescription_days(prescriptions: DataFrame, period: Period | None = None) -> DataFrame:
    """First prescription per (person key, issue day) in file order, with its division.

    person = upper-cased name (untrimmed); issued_on = day-first issue date. Rows with
    either missing are dropped (footer rows fall out this way). With a period, only
    days inside it are kept.
    """
    rows = prescriptions.select(
        *FILE_ORDER,
        person_key(F.col("person")).alias("person"),
        parse_day_first_date(F.col("issued_on")).alias("issued_on"),
        *PRESCRIPTION_PAYLOAD,
    )
    if period is not None:
        rows = rows.where(period.contains(F.col("issued_on")))
    firsts = first_per_key(rows, ["person", "issued_on"], drop_null_keys=True)
    return firsts.withColumn("division", division_of(F.col("unit")))


def booking_days(bookings: DataFrame, period: Period | None = None) -> DataFrame:
    """First prescription-office booking per (person key, slot day) in file order.

    Summary rows are dropped and the person key is normalised before deduplication;
    the status is not looked at yet, so a cancelled first booking hides a later one.
    """
    rows = (
        bookings.where(F.col("office") == PRESCRIPTION_OFFICE)
        .select(
            *FILE_ORDER,
            normalize_person_name(F.col("person_raw")).alias("person"),
            F.to_date("slot_at").alias("slot_day"),
            "slot_at",
            "division",
            "office",
            "status",
            "person_raw",
        )
        .where(~is_summary_row(F.col("division")))
    )
    if period is not None:
        rows = rows.where(period.contains(F.col("slot_day")))
    return first_per_key(rows, ["person", "slot_day"], drop_null_keys=True)


def label_booking_sets(days: DataFrame, as_of: date) -> DataFrame:
    """Label first bookings ``past_noshow`` or ``valid`` against the run date's midnight.

    A no-show before ``as_of`` 00:00 is a past no-show; otherwise null, cancelled and
    moved bookings are dropped and the rest are valid, a remaining no-show being
    relabelled as planned.
    """
    status = F.col("status")
    past_noshow = (status == STATUS_NO_SHOW) & (F.col("slot_day") < F.lit(as_of))
    dropped = status.isNull() | status.isin(STATUS_CANCELLED, STATUS_MOVED)
    booking_set = F.when(past_noshow, F.lit("past_noshow")).when(~dropped, F.lit("valid"))
    return (
        days.withColumn("booking_set", booking_set)
        .where(F.col("booking_set").isNotNull())
        .withColumn(
            "status",
            F.when(
                (F.col("booking_set") == "valid") & (status == STATUS_NO_SHOW),
                F.lit(STATUS_PLANNED),
            ).otherwise(status),
        )
    )


def booking_sets(bookings: DataFrame, period: Period) -> DataFrame:
    """The period's prescription-office bookings, one per person and day, labelled."""
    return label_booking_sets(booking_days(bookings, period), period.as_of)


def matched_prescription_days(pdays: DataFrame, sets: DataFrame) -> DataFrame:
    """Prescription days with ``matched``: a valid booking of the same person and day."""
    valid = sets.where(F.col("booking_set") == "valid").select(
        "person", F.col("slot_day").alias("issued_on"), F.lit(True).alias("matched")
    )
    return pdays.join(valid, ["person", "issued_on"], "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )


def counted_days(pdays: DataFrame, sets: DataFrame, as_of: date) -> DataFrame:
    """Prescription days issued before the run date, with their match flag."""
    before = pdays.where(F.col("issued_on") < F.lit(as_of))
    return matched_prescription_days(before, sets)


def _measures():
    return [
        F.count(F.lit(1)).alias("prescriptions"),
        count_where(F.col("matched")).alias("matched"),
    ]


def unit_summary_frame(counted: DataFrame) -> DataFrame:
    """Per non-null unit: prescription days, matched ones and ``100 * matched / days``."""
    agg = counted.where(F.col("unit").isNotNull()).groupBy("unit").agg(*_measures())
    return agg.withColumn("pct", pct_scaled_first(F.col("matched"), F.col("prescriptions")))


def division_rate_frame(counted: DataFrame) -> DataFrame:
    """Per first-rule division plus a total row: ``matched / days * 100``.

    Rows without a unit are left out, exactly as the unit summary leaves them out.
    """
    rows = counted.where(F.col("unit").isNotNull())
    out = rollup_with_total(rows, _measures(), key="division")
    return out.withColumn("pct", pct_divided_first(F.col("matched"), F.col("prescriptions")))


# ---------------------------------------------------------------------------
# Jobs of (spark, folder)
# ---------------------------------------------------------------------------


def _inputs(spark: SparkSession, folder: str, as_of: date | None):
    tables = Tables(spark, folder)
    period = Period(as_of or run_date(spark))
    return tables, period


def prescription_days_report(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """The period's prescriptions reduced to the first one per person and issue day."""
    tables, period = _inputs(spark, folder, as_of)
    return prescription_days(tables.prescriptions, period).select(
        "person", "issued_on", "unit", "division", "serial_no", "doctor", "insurance_no", "drug"
    )


def booking_sets_report(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """The period's prescription-office bookings labelled valid or past no-show."""
    tables, period = _inputs(spark, folder, as_of)
    return booking_sets(tables.bookings, period).select(
        "person", "slot_day", "slot_at", "division", "office", "status", "booking_set"
    )


def _counted(spark, folder, as_of):
    tables, period = _inputs(spark, folder, as_of)
    pdays = prescription_days(tables.prescriptions, period)
    sets = booking_sets(tables.bookings, period)
    return counted_days(pdays, sets, period.as_of)


def unit_summary(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Per unit: prescription days before the run date, matched ones and the percentage."""
    return unit_summary_frame(_counted(spark, folder, as_of)).select(
        "unit", "prescriptions", "matched", "pct"
    )


def division_rate(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """KPI 22 per division and overall."""
    return division_rate_frame(_counted(spark, folder, as_of)).select(
        "division", "is_total", "prescriptions", "matched", "pct"
    )


def score_points_report(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """KPI 22 percentages turned into rating points by the documented bands."""
    rate = division_rate(spark, folder, as_of)
    return rate.select("division", "is_total", "pct", score_points(F.col("pct")).alias("points"))


def unit_division_rollup(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """KPI 22 counts at unit, division and organisation grain."""
    counted = _counted(spark, folder, as_of).where(F.col("unit").isNotNull())
    agg = counted.rollup("division", "unit").agg(
        *_measures(),
        F.grouping("division").alias("_gd"),
        F.grouping("unit").alias("_gu"),
    )
    grain = F.when(F.col("_gd") == 1, F.lit("org")).when(F.col("_gu") == 1, F.lit("division")).otherwise(
        F.lit("unit")
    )
    whole = spark.range(1).select(
        F.lit("org").alias("grain"), F.lit(None).cast("string").alias("division"), F.lit(None).cast("string").alias("unit")
    )
    rows = agg.select(grain.alias("grain"), "division", "unit", "prescriptions", "matched")
    return with_row(rows, ["grain", "division", "unit"], whole).select(
        "grain",
        "division",
        "unit",
        "prescriptions",
        "matched",
        pct_divided_first(F.col("matched"), F.col("prescriptions")).alias("pct"),
    )


def unbooked_today(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Today's prescription days whose holder has no valid booking on any day of the period."""
    tables, period = _inputs(spark, folder, as_of)
    pdays = prescription_days(tables.prescriptions, period).where(
        F.col("issued_on") == F.lit(period.as_of)
    )
    valid_people = (
        booking_sets(tables.bookings, period)
        .where(F.col("booking_set") == "valid")
        .select("person")
        .distinct()
    )
    return pdays.join(valid_people, ["person"], "left_anti").select(
        "division", "unit", "person", "issued_on", "serial_no", "doctor", "insurance_no", "drug"
    )


def unmarked_attendance(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Past no-shows who received a prescription on the same day."""
    tables, period = _inputs(spark, folder, as_of)
    pdays = prescription_days(tables.prescriptions, period).select(
        "person", F.col("issued_on").alias("slot_day"), "unit", "serial_no", "doctor"
    )
    noshows = booking_sets(tables.bookings, period).where(F.col("booking_set") == "past_noshow")
    return noshows.join(pdays, ["person", "slot_day"], "inner").select(
        "person",
        "slot_day",
        slot_label(F.col("slot_at")).alias("slot_label"),
        F.col("division").alias("booking_division"),
        "office",
        "unit",
        "serial_no",
        "doctor",
    )


def name_mismatches(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Prescription days without a valid booking only because the name is written differently there.

    Both names are compared in upper case, with Ё as Е and single spaces. Of several such
    bookings on the day the first in file order is shown.
    """
    tables, period = _inputs(spark, folder, as_of)
    sets = booking_sets(tables.bookings, period)
    unbooked = counted_days(prescription_days(tables.prescriptions, period), sets, period.as_of).where(~F.col("matched"))
    booked_name = F.regexp_replace(F.regexp_replace("person_raw", r",[^,]*\z", ""), r"^ *[^ ]+", "")
    named = sets.where(F.col("booking_set") == "valid").withColumn("plain", plain_name(booked_name)).where("plain != ''")
    bookings = first_per_key(named, ["plain", "slot_day"]).select(
        "plain", F.col("slot_day").alias("issued_on"), F.col("person_raw").alias("booked_as"), "slot_at"
    )
    return unbooked.withColumn("plain", plain_name(F.col("person"))).join(bookings, ["plain", "issued_on"]).select(
        "division", "unit", "person", "issued_on", "serial_no", "doctor", "booked_as", "slot_at"
    )


def office_load(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings per prescription-office slot beside the day's slots, bookings and prescription days.

    Cancelled and moved bookings are no load. A day with prescriptions but no bookings has
    one row without a slot.
    """
    tables = Tables(spark, folder)
    bookings = drop_copies(
        tables.bookings.where(F.col("office") == PRESCRIPTION_OFFICE)
        .where(F.col("slot_at").isNotNull() & ~is_summary_row(F.col("division")))
        .where(~F.col("status").isin(STATUS_CANCELLED, STATUS_MOVED))
        .select("file_name", "row_no", "slot_at", "division")
    )
    slots = (
        bookings.groupBy(division_of(F.col("division")).alias("division"), "slot_at")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .withColumn("day", F.to_date("slot_at"))
        .withColumn("off_schedule", F.date_format("slot_at", "HH:mm:ss") == "00:00:00")
    )
    issued = prescription_days(tables.prescriptions).groupBy("division", F.col("issued_on").alias("day")).agg(
        F.count(F.lit(1)).alias("day_prescriptions")
    )
    booked = slots.groupBy("division", "day").agg(
        count_where(~F.col("off_schedule")).alias("day_slots"), F.sum("bookings").alias("day_bookings")
    )
    days = booked.join(issued, ["division", "day"], "full").na.fill(0, ["day_slots", "day_bookings", "day_prescriptions"])
    return days.join(slots, ["division", "day"], "left").select(
        "division", "day", "slot_at", "off_schedule", F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        "day_slots", "day_bookings", "day_prescriptions",
        (F.col("day_prescriptions") - F.col("day_bookings")).alias("shortfall"),
    )
