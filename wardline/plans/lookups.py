"""Rule tables: every distinct raw value found in the reports next to what a rule makes of it.

These let staff review how names, units, dates and labels are normalised before the
KPIs use them. Each is a ``distinct`` over one column (pre-aggregated per map task)
followed by the rule's column expression.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import (
    parse_day_first_date,
    parse_iso_date,
    parse_report_date,
    parse_report_ts,
    recency_band,
    slot_label,
    weekday_name,
    weekday_no,
)
from wardline.functions.divisions import division_by_prefix, division_of, legacy_division
from wardline.functions.names import normalize_person_name
from wardline.functions.periods import period_first_col
from wardline.session import run_date
from wardline.sources.tables import Tables

# Report columns holding raw unit or ward names.
UNIT_COLUMNS = (
    ("prescriptions", "unit"),
    ("certificates", "unit"),
    ("palliative_register", "unit"),
    ("checkups", "unit"),
    ("bookings", "division"),
    ("doctor_schedule", "division"),
)


def _distinct_units(tables: Tables, sources) -> DataFrame:
    parts = [tables.read(t).select(F.col(c).alias("unit")) for t, c in sources]
    return reduce(DataFrame.unionByName, parts).distinct()


def division_of_report(spark: SparkSession, folder: str) -> DataFrame:
    """Units of prescriptions, certificates and the palliative register by the first-match rule."""
    units = _distinct_units(Tables(spark, folder), UNIT_COLUMNS[:3])
    return units.select("unit", division_of(F.col("unit")).alias("division"))


def division_by_prefix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check-up units by the leading-prefix rule."""
    units = Tables(spark, folder).checkups.select("unit").distinct()
    return units.select("unit", division_by_prefix(F.col("unit")).alias("division"))


def legacy_division_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit or ward name of the reports mapped by the former-facility rules."""
    units = _distinct_units(Tables(spark, folder), UNIT_COLUMNS)
    return units.select("unit", legacy_division(F.col("unit")).alias("division"))


def normalize_person_name_report(spark: SparkSession, folder: str) -> DataFrame:
    """Booking patient cells and the person key made of them."""
    raw = Tables(spark, folder).bookings.select("person_raw").distinct()
    return raw.select("person_raw", normalize_person_name(F.col("person_raw")).alias("person"))


def parse_report_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check-up closing texts with the parsed timestamp and date."""
    raw = Tables(spark, folder).checkups.select("closed_at").distinct()
    return raw.select(
        "closed_at",
        parse_report_ts(F.col("closed_at")).alias("closed_ts"),
        parse_report_date(F.col("closed_at")).alias("closed_on"),
    )


def parse_flexible_date_report(spark: SparkSession, folder: str) -> DataFrame:
    """Prescription issue-date texts with the parsed day-first date."""
    raw = Tables(spark, folder).prescriptions.select("issued_on").distinct()
    return raw.select("issued_on", parse_day_first_date(F.col("issued_on")).alias("issued"))


def reporting_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each booking slot date taken as a run date, with its period and cut-offs."""
    days = Tables(spark, folder).bookings.select(F.to_date("slot_at").alias("as_of")).where(
        F.col("as_of").isNotNull()
    ).distinct()
    return days.select(
        "as_of",
        period_first_col(F.col("as_of")).alias("first_date"),
        F.col("as_of").alias("last_date"),
        F.date_sub("as_of", 1).alias("yesterday"),
        F.col("as_of").cast("timestamp_ntz").alias("midnight"),
    )


def slot_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Booking slot times with their display label."""
    slots = Tables(spark, folder).bookings.select("slot_at").where(F.col("slot_at").isNotNull()).distinct()
    return slots.select("slot_at", slot_label(F.col("slot_at")).alias("label"))


def recency_band_report(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Visit-log date texts with days since the visit and the overdue band."""
    as_of = as_of or run_date(spark)
    raw = Tables(spark, folder).visits.select("tap_date").distinct()
    tap = parse_iso_date(F.col("tap_date"))
    days = F.datediff(F.lit(as_of), tap)
    return raw.select("tap_date", tap.alias("tap"), days.alias("days"), recency_band(days).alias("band"))


def weekday_name_report(spark: SparkSession, folder: str) -> DataFrame:
    """Check-up closing dates with their Russian weekday name and Monday-first number."""
    days = Tables(spark, folder).checkups.select(parse_report_date(F.col("closed_at")).alias("closed_on"))
    days = days.where(F.col("closed_on").isNotNull()).distinct()
    return days.select(
        "closed_on",
        weekday_name(F.col("closed_on")).alias("weekday"),
        weekday_no(F.col("closed_on")).cast("int").alias("weekday_no"),
    )
