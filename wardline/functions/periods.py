"""Reporting periods of a run date.

A run on ``as_of`` covers Monday of its week through ``as_of``; a Monday run covers the
previous Monday through ``as_of`` (8 days), so a period never holds a single day only.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """The dates a run on ``as_of`` uses: ``first`` .. ``last`` inclusive.

    ``start`` replaces the computed first day; backfills use it for the window of days
    that any run of a range can look at.
    """

    as_of: date
    start: date | None = None

    @property
    def first(self) -> date:
        if self.start is not None:
            return self.start
        before = self.as_of - timedelta(days=1)
        return before - timedelta(days=before.weekday())

    @property
    def last(self) -> date:
        return self.as_of

    @property
    def yesterday(self) -> date:
        return self.as_of - timedelta(days=1)

    @property
    def midnight(self) -> datetime:
        return datetime.combine(self.as_of, datetime.min.time())

    def contains(self, day: Column) -> Column:
        """Predicate: the day lies in the period, both ends inclusive."""
        return day.between(F.lit(self.first), F.lit(self.last))


def to_date(value) -> date:
    """A run date from a ``date``, ``datetime`` or ISO text."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def period_first_col(as_of: Column) -> Column:
    """Column form of ``Period.first``: Monday of the week of ``as_of - 1``."""
    before = F.date_sub(as_of, 1)
    return F.date_sub(before, F.weekday(before))


def runs_covering(day: Column) -> Column:
    """Last run date whose period still contains ``day``: the Monday after the day's week.

    A day ``x`` lies in the period of run ``d`` exactly when ``x <= d <= monday(x) + 7``,
    so every day belongs to at most 8 runs.
    """
    return F.date_add(F.date_sub(day, F.weekday(day)), 7)
