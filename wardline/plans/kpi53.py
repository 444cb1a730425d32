"""KPI 53: working-age follow-up patients who called an ambulance for the same diagnosis.

Calls of the working-age cohort with a matching diagnosis are reduced to the first call
per (surname, age) in file order and linked to follow-up cards on (surname, age,
enrolment date = card opening date), null equal to null. Follow-up cards come from
exports at most 14 days old.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.constants import (
    ANSWER_YES,
    FOLLOWUP_FRESH_DAYS,
    HOME_ORG_ID,
    MEN_AGE_BOUNDS,
    SEX_FEMALE,
    SEX_MALE,
    WOMEN_AGE_BOUNDS,
)
from wardline.functions.dates import parse_report_date
from wardline.functions.names import surname
from wardline.functions.periods import Period
from wardline.operators.dedupe import drop_copies, first_per_key, flag_first_per_key
from wardline.operators.joins import null_safe_join
from wardline.session import run_date
from wardline.sources.snapshots import fresh_rows
from wardline.sources.tables import FILE_ORDER, Tables

PERSON_KEY = ("surname", "age")


def in_cohort(sex: Column, age: Column, women=WOMEN_AGE_BOUNDS, men=MEN_AGE_BOUNDS) -> Column:
    """Working-age cohort, bounds inclusive; false when sex or age is missing."""
    cond = ((sex == SEX_FEMALE) & age.between(*women)) | ((sex == SEX_MALE) & age.between(*men))
    return F.coalesce(cond, F.lit(False))


def cohort_calls(
    calls: DataFrame,
    period: Period | None = None,
    org_id: int = HOME_ORG_ID,
    women=WOMEN_AGE_BOUNDS,
    men=MEN_AGE_BOUNDS,
) -> DataFrame:
    """The org's parseable calls of the cohort with a matching diagnosis, copies once."""
    rows = calls.where(F.col("org_id") == F.lit(org_id)).where(F.col("diagnosis_match") == ANSWER_YES)
    rows = rows.where(in_cohort(F.col("sex"), F.col("age"), women, men))
    rows = rows.select(
        *FILE_ORDER, "surname", "age", "sex", "smp_diagnosis", "enrolled_on",
        parse_report_date(F.col("called_at")).alias("called_on"),
    ).where(F.col("called_on").isNotNull())
    if period is not None:
        rows = rows.where(period.contains(F.col("called_on")))
    return drop_copies(rows)


def followup_cards(cards: DataFrame, org_id: int = HOME_ORG_ID) -> DataFrame:
    """The org's follow-up cards, copies once, with the card surname key."""
    rows = cards.where(F.col("org_id") == F.lit(org_id)).select(
        "file_name", "row_no", "short_name", "age", "opened_on", "diagnosis", "mkab_id",
        surname(F.col("short_name")).alias("card_surname"),
    )
    return drop_copies(rows)


def link_cards(first_calls: DataFrame, cards: DataFrame) -> DataFrame:
    """Left-join each first call to the cards of the same (surname, age, enrolment date)."""
    right = cards.select(
        "card_surname", F.col("age").alias("card_age"), "opened_on", "short_name", "diagnosis", "mkab_id"
    )
    return null_safe_join(
        first_calls, right,
        (("surname", "card_surname"), ("age", "card_age"), ("enrolled_on", "opened_on")), "left",
    )


def ambulance_followup(spark: SparkSession, folder: str, as_of: date | None = None,
                       fresh_days: int = FOLLOWUP_FRESH_DAYS) -> DataFrame:
    """First in-period cohort calls per person linked to their (fresh) follow-up cards."""
    tables = Tables(spark, folder)
    period = Period(as_of or run_date(spark))
    firsts = first_per_key(cohort_calls(tables.ambulance_calls, period), PERSON_KEY)
    cards = followup_cards(fresh_rows(tables.followup_cards, period.as_of, fresh_days))
    return link_cards(firsts, cards).select(
        "surname", "age", "smp_diagnosis", "enrolled_on", "short_name", "opened_on", "diagnosis", "mkab_id"
    )


def cohort_calls_report(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """All in-period cohort calls before deduplication, with the first-per-person flag."""
    tables = Tables(spark, folder)
    period = Period(as_of or run_date(spark))
    rows = cohort_calls(tables.ambulance_calls, period)
    return flag_first_per_key(rows, PERSON_KEY, "first_in_key").select(
        "file_name", "row_no", "surname", "age", "sex", "called_on", "first_in_key"
    )
