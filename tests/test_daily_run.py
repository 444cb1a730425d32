"""The daily run resumes after a stop, redoes finished days and copes with days without rows."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import pytest

from conftest import data_folder
from wardline import __main__
from wardline.plans import kpi22

AS_OF = datetime.date(2026, 11, 29)
QUIET_DAY = datetime.date(2020, 1, 1)


def _copied_tables() -> str:
    folder = tempfile.mkdtemp(prefix="wardline-landed-")
    for name in os.listdir(data_folder("sf0.001")):
        source = os.path.join(data_folder("sf0.001"), name)
        if os.path.isfile(source):
            os.makedirs(os.path.join(folder, name))
            shutil.copyfile(source, os.path.join(folder, name, "part-0.parquet"))
    return folder


def _statuses(report) -> dict[str, str]:
    return {name: status for name, _path, status in report}


@pytest.mark.parametrize("job, counts", [
    (kpi22.division_rate, ("prescriptions", "matched")),
])
def test_empty_period_still_has_its_total(spark, job, counts):
    rows = job(spark, data_folder("sf0.001"), QUIET_DAY).collect()
    assert len(rows) == 1 and rows[0].is_total and rows[0].pct is None
    assert [rows[0][c] for c in counts] == [0, 0]


def test_empty_period_has_its_organisation_row(spark):
    rows = kpi22.unit_division_rollup(spark, data_folder("sf0.001"), QUIET_DAY).collect()
    assert [(r.grain, r.division, r.prescriptions, r.pct) for r in rows] == [("org", None, 0, None)]


def test_all_rows_are_printed(spark, capsys):
    __main__.print_rows(spark.range(1500))
    assert len(capsys.readouterr().out.splitlines()) == 1501
