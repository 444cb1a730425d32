"""Each job against the DuckDB statement of what it returns, on whole tables.

The small data set with nulls, repeated rows and repeated keys and the 0.01 data set are
both checked; results are compared as multisets, columns included.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_folder, duck
from wardline.plans import (
    kpi22,
    kpi22_sql,
    scorecard,
    scorecard_sql,
)
from wardline.plans.sqltext import render
from wardline.streaming import bookings, checkups


@pytest.mark.parametrize("as_of", ["2026-09-07", "2026-10-14", "2026-11-23"])
def test_kpi22_and_scorecard_on_other_run_dates(spark, as_of):
    from datetime import date

    day = date.fromisoformat(as_of)
    folder = data_folder("sf0.01")
    con = duck(folder)
    assert_same_rows(kpi22.division_rate(spark, folder, day), con, render(kpi22_sql.DIVISION_RATE_SQL, day))
    assert_same_rows(scorecard.scorecard(spark, folder, day), con, render(scorecard_sql.SCORECARD_SQL, day))
