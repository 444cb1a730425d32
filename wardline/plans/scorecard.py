"""The scorecard: KPIs 7, 22 and 55 per division side by side, total row last.

KPI 7 uses prefix divisions while 22 and 55 use first-rule divisions, so some names appear
in only some KPIs; gaps are shown as ``нет данных``. KPI 24 is deliberately not part of
the scorecard. All inputs are division-level results (a few dozen rows), so the joins
and the ordering here never touch row-level data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.constants import SCORECARD_HEADER, TOTAL_LABEL
from wardline.functions.periods import Period
from wardline.functions.rates import pct_text
from wardline.plans import kpi07, kpi22, kpi55
from wardline.plans.checkups import passed_checkups
from wardline.session import run_date
from wardline.sources.tables import Tables

KPI_COLUMNS = ("kpi07", "kpi22", "kpi55")


def scorecard_frame(
    kpi07_rows: DataFrame, kpi22_rows: DataFrame, kpi55_rows: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """The three KPI tables side by side on ``(*by, division, is_total)``; pct as text.

    Each KPI table has at most one row per key, so stacking them and taking each KPI's
    value per key is a full outer join of the three, done in one pre-aggregated
    shuffle instead of two shuffled full outer joins.
    """
    keys = [*by, "division", "is_total"]
    stacked = None
    for df, name in zip((kpi07_rows, kpi22_rows, kpi55_rows), KPI_COLUMNS):
        part = df.select(*keys, F.lit(name).alias("_kpi"), F.col("pct").cast("int").alias("_pct"))
        stacked = part if stacked is None else stacked.unionByName(part)
    side_by_side = stacked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_kpi") == name, F.col("_pct"))).alias(name) for name in KPI_COLUMNS]
    )
    return side_by_side.select(*keys, *[pct_text(F.col(c)).alias(c) for c in KPI_COLUMNS])


def scorecard_inputs(tables: Tables, period: Period):
    """The three KPI results of one run."""
    k07 = kpi07.plan_attainment_frame(
        passed_checkups(tables.checkups, period, kpi07.HOME_ORG_ID, copies_once=False), tables.division_plan
    )
    counted = kpi22.counted_days(
        kpi22.prescription_days(tables.prescriptions, period),
        kpi22.booking_sets(tables.bookings, period),
        period.as_of,
    )
    k22 = kpi22.division_rate_frame(counted)
    k55 = kpi55.issue_rate_frame(kpi55.required_certificates(tables.certificates, period, copies_once=False))
    return k07, k22, k55


def scorecard(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Per-division scorecard of KPIs 7, 22 and 55 for one run date."""
    period = Period(as_of or run_date(spark))
    return scorecard_frame(*scorecard_inputs(Tables(spark, folder), period))


def publish_frame(card: DataFrame) -> DataFrame:
    """The dashboard table: header at line 0, divisions in code-point order, total last.

    The scorecard holds one row per division, so numbering it in one ordered window
    is bounded by the number of divisions, not by the data.
    """
    spark = card.sparkSession
    order = Window.orderBy(F.col("is_total").asc(), F.col("division").asc())
    body = card.select(
        F.row_number().over(order).cast("int").alias("line_no"),
        F.when(F.col("is_total"), F.lit(TOTAL_LABEL)).otherwise(F.col("division")).alias("division"),
        *KPI_COLUMNS,
    )
    header = spark.createDataFrame(
        [(0, *SCORECARD_HEADER)], "line_no int, division string, kpi07 string, kpi22 string, kpi55 string"
    )
    return header.unionByName(body)


def publish(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """The scorecard as the published dashboard table, all cells as text."""
    return publish_frame(scorecard(spark, folder, as_of))


def write_published(table: DataFrame, path: str) -> None:
    """Replace the published table as a whole (never appended), header first."""
    table.coalesce(1).sortWithinPartitions("line_no").write.mode("overwrite").option(
        "header", True
    ).csv(path)
