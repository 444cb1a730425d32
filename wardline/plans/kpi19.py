"""KPI 19: which division each doctor with booked teleconsultation slots belongs to.

Slot rows are looked up in the doctor schedule by trimmed doctor name; a doctor listed in
several divisions fans out into several rows, which ``division_conflicts`` reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.constants import HOME_ORG_ID, TOTAL_LABEL, UNSPECIFIED_DIVISION
from wardline.functions.dates import parse_strict_day_first_date, week_start
from wardline.functions.divisions import division_of, schedule_division
from wardline.functions.names import strip_outer_space
from wardline.functions.rates import pct_divided_first
from wardline.operators.dedupe import drop_copies
from wardline.operators.joins import null_safe_join
from wardline.sources.tables import Tables


def booked_slots(slots: DataFrame, org_id: int = HOME_ORG_ID) -> DataFrame:
    """The org's slot rows, copies once, without zero bookings (missing counts stay)."""
    rows = slots.where(F.col("org_id") == F.lit(org_id)).where(~F.col("booked").eqNullSafe(0))
    rows = rows.select("file_name", "row_no", "doctor", "slot_day", "booked")
    return drop_copies(rows).withColumn("doctor_key", strip_outer_space(F.col("doctor")))


def schedule_rows(schedule: DataFrame, org_id: int = HOME_ORG_ID) -> DataFrame:
    """The org's schedule rows, copies once, with trimmed doctor and plain division."""
    rows = schedule.where(F.col("org_id") == F.lit(org_id)).select(
        "file_name", "row_no", "doctor", "division"
    )
    return drop_copies(rows).select(
        strip_outer_space(F.col("doctor")).alias("s_doctor"),
        schedule_division(F.col("division")).alias("s_division"),
    )


def doctor_division(spark: SparkSession, folder: str, org_id: int = HOME_ORG_ID) -> DataFrame:
    """Booked slot rows with the schedule's division(s); unmatched rows are flagged."""
    tables = Tables(spark, folder)
    slots = booked_slots(tables.doctor_slots, org_id)
    sched = schedule_rows(tables.doctor_schedule, org_id).withColumn("_hit", F.lit(True))
    joined = null_safe_join(slots, sched, (("doctor_key", "s_doctor"),), "left")
    return joined.select(
        "file_name", "row_no", "doctor", "slot_day", "booked",
        F.col("s_division").alias("division"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"),
    )


def division_conflicts(spark: SparkSession, folder: str, org_id: int = HOME_ORG_ID) -> DataFrame:
    """Doctors the schedule places in two or more divisions, with their divisions sorted.

    Rows are first reduced per (doctor, division), so the per-doctor list holds at most
    one entry per distinct division.
    """
    tables = Tables(spark, folder)
    rows = tables.doctor_schedule.where(F.col("org_id") == F.lit(org_id)).where(
        F.col("doctor").isNotNull()
    )
    rows = drop_copies(rows.select("file_name", "row_no", "doctor", "division")).select(
        strip_outer_space(F.col("doctor")).alias("doctor"),
        schedule_division(F.col("division")).alias("division"),
    )
    per_pair = rows.groupBy("doctor", "division").agg(F.count(F.lit(1)).alias("n"))
    per_doctor = per_pair.groupBy("doctor").agg(
        F.array_sort(F.collect_list("division")).alias("divisions"),
        F.sum("n").cast("long").alias("schedule_rows"),
    )
    return per_doctor.where(F.size("divisions") >= 2)


def slot_use(spark: SparkSession, folder: str, org_id: int = HOME_ORG_ID) -> DataFrame:
    """Share of teleconsultation slots filled per week and division of the doctors, and per week overall.

    Slots of a doctor with several divisions count in each of them, but once in the total.
    They are summed per week and doctor before they meet the schedule.
    """
    tables = Tables(spark, folder)
    slots = tables.doctor_slots.where(F.col("org_id") == F.lit(org_id)).select(
        "file_name", "row_no", "slots_total", "booked", strip_outer_space(F.col("doctor")).alias("doctor"),
        week_start(parse_strict_day_first_date(F.col("slot_day"))).alias("week_start"),
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("slots_total", "slots"), ("booked", "booked"))]
    per_doctor = drop_copies(slots.where("week_start is not null")).groupBy("week_start", "doctor").agg(*sums)
    divisions = schedule_rows(tables.doctor_schedule, org_id).select("s_doctor", division_of(F.col("s_division")).alias("s_division")).distinct()
    placed = null_safe_join(per_doctor, divisions, (("doctor", "s_doctor"),), "left").withColumn(
        "division", F.coalesce("s_division", F.lit(UNSPECIFIED_DIVISION))
    )
    measures = [F.sum("slots").alias("slots"), F.sum("booked").alias("booked")]
    per_division = placed.groupBy("week_start", "division", F.lit(False).alias("is_total")).agg(*measures)
    per_week = per_doctor.groupBy("week_start", F.lit(TOTAL_LABEL).alias("division"), F.lit(True).alias("is_total")).agg(*measures)
    return per_division.unionByName(per_week).withColumn("pct", pct_divided_first(F.col("booked"), F.col("slots")))
