"""KPI 187: palliative patients overdue for their monthly visit.

Register rows are linked to the visit log on (last, first, middle name, birth year), null
equal to null, and banded by days since the visit: 30 or more red, 20-29 yellow. The
methodology takes the first logged visit in file order; ``latest_visit`` offers the
latest visit on or before the run date instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.constants import HOME_ORG_ID
from wardline.functions.dates import parse_iso_date, recency_band
from wardline.functions.divisions import division_of
from wardline.functions.names import plain_name
from wardline.functions.rates import pct_scaled_first
from wardline.operators.dedupe import drop_copies, first_per_key
from wardline.operators.joins import null_safe_join
from wardline.operators.totals import rollup_with_total
from wardline.session import run_date
from wardline.sources.tables import FILE_ORDER, Tables

NAME_KEY = ("last_name", "first_name", "middle_name", "birth_year")
_PAIRS = tuple((k, "v_" + k) for k in NAME_KEY)


def register_rows(register: DataFrame, org_id: int = HOME_ORG_ID) -> DataFrame:
    """The org's palliative register, copies once; repeated patients stay."""
    rows = register.where(F.col("org_id") == F.lit(org_id)).select(
        "file_name", "row_no", "unit", *NAME_KEY, "age"
    )
    return drop_copies(rows)


def first_visits(visits: DataFrame) -> DataFrame:
    """First visit-log row per name key in file order, its date read as ISO."""
    rows = visits.select(*FILE_ORDER, *NAME_KEY, "mkab_number", "tap_date")
    firsts = first_per_key(rows, NAME_KEY)
    return firsts.select(
        *[F.col(k).alias("v_" + k) for k in NAME_KEY],
        "mkab_number",
        parse_iso_date(F.col("tap_date")).alias("tap_date"),
    )


def overdue_visits(spark: SparkSession, folder: str, as_of: date | None = None,
                   org_id: int = HOME_ORG_ID) -> DataFrame:
    """Register rows with the first logged visit and its overdue band, oldest first."""
    tables = Tables(spark, folder)
    as_of = as_of or run_date(spark)
    joined = null_safe_join(register_rows(tables.palliative_register, org_id),
                            first_visits(tables.visits), _PAIRS, "left")
    days = F.datediff(F.lit(as_of), F.col("tap_date"))
    return joined.select(
        division_of(F.col("unit")).alias("division"),
        "unit", "mkab_number", *NAME_KEY, "age", "tap_date",
        recency_band(days).alias("band"),
    ).orderBy(F.col("tap_date").asc_nulls_last())


def latest_visit(spark: SparkSession, folder: str, as_of: date | None = None,
                 org_id: int = HOME_ORG_ID) -> DataFrame:
    """Register rows with the latest readable visit on or before the run date.

    ``visit_count`` counts those visits (readable date on or before the run date, copies
    once); visits are aggregated per name key before the join, so each register row
    meets at most one visit row.
    """
    tables = Tables(spark, folder)
    as_of = as_of or run_date(spark)
    visits = tables.visits.select("file_name", "row_no", *NAME_KEY,
                                  parse_iso_date(F.col("tap_date")).alias("tap"))
    visits = drop_copies(visits.where(F.col("tap") <= F.lit(as_of)))
    per_person = visits.groupBy(*[F.col(k).alias("v_" + k) for k in NAME_KEY]).agg(
        F.max("tap").alias("tap_date"), F.count(F.lit(1)).alias("visit_count")
    )
    joined = null_safe_join(register_rows(tables.palliative_register, org_id), per_person, _PAIRS, "left")
    days = F.datediff(F.lit(as_of), F.col("tap_date"))
    return joined.select(
        "file_name", "row_no", "unit", *NAME_KEY, "tap_date",
        F.coalesce(F.col("visit_count"), F.lit(0)).cast("long").alias("visit_count"),
        recency_band(days).alias("band"),
    )


def monthly_coverage(spark: SparkSession, folder: str, org_id: int = HOME_ORG_ID) -> DataFrame:
    """KPI 187 per calendar month: share of palliative patients visited at least once, per division and overall."""
    tables = Tables(spark, folder)
    patients = tables.palliative_register.where(F.col("org_id") == F.lit(org_id)).select(
        division_of(F.col("unit")).alias("division"), *NAME_KEY
    ).distinct()
    visited = (
        tables.visits.select(
            F.trunc(parse_iso_date(F.col("tap_date")), "month").alias("month"), *[F.col(k).alias("v_" + k) for k in NAME_KEY]
        )
        .where(F.col("month").isNotNull()).distinct()
    )
    months = visited.select("month").distinct()
    every_month = F.array(*[F.lit(r.month) for r in months.collect()]).cast("array<date>")  # a row per calendar month
    due = patients.groupBy("division").agg(F.count(F.lit(1)).alias("patients")).select(
        F.explode(every_month).alias("month"), "division", "patients", F.lit(0).cast("long").alias("visited")
    )
    seen = null_safe_join(patients, visited, _PAIRS, "inner").groupBy("month", "division").agg(
        F.lit(0).cast("long").alias("patients"), F.count(F.lit(1)).alias("visited")
    )
    counts = rollup_with_total(
        due.unionByName(seen), [F.sum("patients").alias("patients"), F.sum("visited").alias("visited")],
        by=["month"], groups=months,
    )
    return counts.select(
        "month", "division", "is_total", "patients", "visited", pct_scaled_first(F.col("visited"), F.col("patients")).alias("pct")
    )


def _slips(name: Column) -> Column:
    """A name, and the name without each of its letters: names one slip apart have one of these in common."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.array_distinct(F.array_append(F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substr(name, i + 1))), name))


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether inserting, deleting or replacing one letter, or swapping two neighbours, turns one name into the other."""
    edits = F.levenshtein(a, b)
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substr(a, i + 2)) == b,
    )
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & swapped)


def mistyped_visits(spark: SparkSession, folder: str, org_id: int = HOME_ORG_ID) -> DataFrame:
    """Home visits whose patient isn't in the register, with each patient of that birth year one slip away.

    Each spelling is compared once, however many visits have it, and only with names that
    share it or a form with one letter less.
    """
    tables = Tables(spark, folder)

    def plain(name: Column) -> Column:
        return plain_name(F.regexp_replace(name, r"\s+", " "))

    patients = tables.palliative_register.where(F.col("org_id") == F.lit(org_id)).select(
        plain(F.concat_ws(" ", "last_name", "first_name", "middle_name")).alias("meant"), F.col("birth_year").alias("born")
    ).where("born is not null").distinct()
    visits = drop_copies(tables.read("home_visits").where("patient is not null and birth_year is not null")).withColumn("typed", plain(F.col("patient")))
    unknown = visits.select("typed", "birth_year").distinct().join(
        patients, (F.col("typed") == F.col("meant")) & (F.col("birth_year") == F.col("born")), "left_anti"
    )
    candidates = unknown.withColumn("form", F.explode(_slips(F.col("typed")))).join(
        patients.withColumn("m_form", F.explode(_slips(F.col("meant")))),
        (F.col("birth_year") == F.col("born")) & (F.col("form") == F.col("m_form")),
    ).select("typed", "birth_year", "meant").distinct()
    found = candidates.where(one_slip_apart(F.col("typed"), F.col("meant")))
    return visits.join(found, ["typed", "birth_year"]).select(
        "file_name", "row_no", "patient", "birth_year", "visited_on", "visited_by", "meant"
    )
