"""Passed check-ups: the shared input of KPIs 7 and 24."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.constants import CHECKUP_EXAM_TYPES, PASSED_REASON
from wardline.functions.dates import parse_report_date
from wardline.functions.divisions import division_by_prefix
from wardline.functions.periods import Period
from wardline.operators.dedupe import drop_copies

CHECKUP_COLUMNS = ("file_name", "row_no", "exported_at", "org_id", "unit", "person", "record_no", "doctor")


def passed_checkups(
    checkups: DataFrame,
    period: Period | None = None,
    org_id: int | None = None,
    copies_once: bool = True,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Passed check-ups of the two counted exam types, with a closing date.

    ``closed_on`` is the date of ``closed_at``; rows whose closing text does not parse
    are dropped. With a period only closings inside it stay; with an org only its rows.
    ``division`` follows the leading-prefix rule. Copies are dropped unless the caller
    counts distinct rows itself (``copies_once=False``). ``extra`` names further columns to keep.
    """
    rows = checkups.where(F.col("close_reason") == PASSED_REASON).where(
        F.col("exam_type").isin(*CHECKUP_EXAM_TYPES)
    )
    if org_id is not None:
        rows = rows.where(F.col("org_id") == F.lit(org_id))
    rows = rows.select(*CHECKUP_COLUMNS, *extra, parse_report_date(F.col("closed_at")).alias("closed_on"))
    rows = rows.where(F.col("closed_on").isNotNull())
    if period is not None:
        rows = rows.where(period.contains(F.col("closed_on")))
    if copies_once:
        rows = drop_copies(rows)
    return rows.withColumn("division", division_by_prefix(F.col("unit")))
