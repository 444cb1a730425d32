"""Rules that turn raw unit (ward) names into divisions.

Two rules coexist in the indicator methodology and deliberately disagree:

* ``division_of`` (most KPIs): the first ``ОСП`` + optional ``№`` + one digit found anywhere
  wins, so ``ОСП №1`` and ``ОСП 1`` stay separate divisions;
* ``division_by_prefix`` (check-up KPIs): only a leading ``ОСП <digit>`` counts, everything
  else falls into the default division.

All rules are native column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.constants import DEFAULT_DIVISION, LEGACY_DIVISION_RULES, UNSPECIFIED_DIVISION

_ANYWHERE_OSP = r"ОСП №?\d"
_LEADING_OSP_DIGIT = r"^ОСП (\d)"


def division_of(unit: Column) -> Column:
    """First-matching-rule division of a unit name (case-sensitive).

    ``Терапия ОСП №3`` -> ``ОСП №3``; ``ОСП 12`` -> ``ОСП 1``; ``Корпус ЦАОП`` -> ``ЦАОП``;
    a name containing ``Ленинградская`` -> ``Ленинградская 9``; null -> ``Не указано``;
    anything else is returned unchanged.
    """
    osp = F.regexp_extract(unit, _ANYWHERE_OSP, 0)
    return (
        F.when(unit.isNull(), F.lit(UNSPECIFIED_DIVISION))
        .when(osp != "", osp)
        .when(unit.contains("ЦАОП"), F.lit("ЦАОП"))
        .when(unit.contains("Ленинградская"), F.lit(DEFAULT_DIVISION))
        .otherwise(unit)
    )


def division_by_prefix(unit: Column) -> Column:
    """Leading-prefix division: ``ОСП d`` when the unit starts with ``ОСП `` and a digit.

    Only the first digit is read; leading spaces and case matter; null and every other
    value map to the default division ``Ленинградская 9``.
    """
    digit = F.regexp_extract(unit, _LEADING_OSP_DIGIT, 1)
    return F.when(unit.isNotNull() & (digit != ""), F.concat(F.lit("ОСП "), digit)).otherwise(
        F.lit(DEFAULT_DIVISION)
    )


def legacy_division(value: Column, rules=LEGACY_DIVISION_RULES) -> Column:
    """Map a former facility name to its current division by ordered substring rules.

    The first rule whose text is contained in the value wins; values matching no rule
    (and nulls) are returned unchanged.
    """
    expr = None
    for needle, division in rules:
        cond = value.contains(needle)
        expr = F.when(cond, F.lit(division)) if expr is None else expr.when(cond, F.lit(division))
    return value if expr is None else expr.otherwise(value)


def schedule_division(division: Column) -> Column:
    """Schedule division without its bracketed suffix: text before the first `` [``."""
    return F.substring_index(division, " [", 1)
