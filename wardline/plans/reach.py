"""Distinct prescription holders per division and week, for dashboards.

Every group is counted exactly, in two steps: one row per group and person, then a count.
Both pre-aggregate before their shuffle, so a large division spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import parse_day_first_date, week_start
from wardline.functions.divisions import division_of
from wardline.functions.names import person_key
from wardline.sources.tables import Tables


def holder_weeks(prescriptions: DataFrame) -> DataFrame:
    """``(division, week_start, person)`` per prescription with a holder and a valid date."""
    issued = parse_day_first_date(F.col("issued_on"))
    return prescriptions.where(F.col("person").isNotNull()).select(
        division_of(F.col("unit")).alias("division"),
        week_start(issued).alias("week_start"),
        person_key(F.col("person")).alias("person"),
    ).where(F.col("week_start").isNotNull())


def reach_frame(rows: DataFrame) -> DataFrame:
    """``division, week_start, reach`` of ``holder_weeks``; a null person is nobody."""
    keys = ["division", "week_start"]
    return rows.groupBy(*keys, "person").agg(F.lit(1).alias("_one")).groupBy(*keys).agg(
        F.count("person").cast("double").alias("reach")
    )


def approx_patient_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct prescription holders per division and week."""
    return reach_frame(holder_weeks(Tables(spark, folder).prescriptions))
