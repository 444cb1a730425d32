"""Percentages and rating points.

All KPIs report whole-number percentages rounded half to even, computed in doubles. The
operand order differs between indicators and changes results (23 of 40 is 58 as
``100 * a / b`` but 57 as ``a / b * 100``), so each order has its own function. A zero
denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.constants import KPI22_POINT_BANDS, KPI22_TOP_POINTS, NO_DATA


def _round_int(value: Column) -> Column:
    return F.bround(value, 0).cast("int")


def pct_divided_first(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half to even; null when ``whole`` is 0 or null."""
    return _round_int(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))


def pct_scaled_first(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half to even; null when ``whole`` is 0 or null."""
    return _round_int(F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double")))


def pct_complement(missing: Column, required: Column) -> Column:
    """``100 * (1 - missing / required)`` rounded half to even; null when ``required`` is 0."""
    share = F.try_divide(missing.cast("double"), required.cast("double"))
    return _round_int(F.lit(100.0) * (F.lit(1.0) - share))


def score_points(pct: Column, bands=KPI22_POINT_BANDS, top=KPI22_TOP_POINTS) -> Column:
    """Rating points of a percentage by ordered bands ``(upper_bound, points)``.

    With the KPI 22 bands: below 40 -> 0, 40 to below 60 -> 1, 60 to 70 inclusive -> 3,
    above 70 -> 5. The last band's bound is inclusive; null stays null.
    """
    expr = None
    for i, (bound, points) in enumerate(bands):
        cond = pct <= bound if i == len(bands) - 1 else pct < bound
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return F.when(pct.isNull(), F.lit(None).cast("int")).otherwise(expr.otherwise(F.lit(top)))


def pct_text(pct: Column) -> Column:
    """A percentage as decimal text, or ``нет данных`` when it is missing."""
    return F.coalesce(pct.cast("string"), F.lit(NO_DATA))
