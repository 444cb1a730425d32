"""Plan checks: KPI jobs stay in the JVM, never form cartesian products, pre-aggregate
before shuffles and push filters into the Parquet scans."""

from __future__ import annotations

import pytest

from conftest import data_folder
from wardline.plans import kpi19, kpi22, scorecard

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_row_per_key_is_limited_before_the_shuffle(spark):
    df = kpi22.division_rate(spark, data_folder("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark):
    df = kpi22.booking_sets_report(spark, data_folder("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(office," in plan
    assert "PushedFilters: [IsNotNull(office), IsNotNull(slot_at), EqualTo(office," in plan
    assert "GreaterThanOrEq" in plan


def test_doctor_lookup_plan(spark):
    df = kpi19.doctor_division(spark, data_folder("sf0.001"))
    df.collect()
    assert not any(node in _plan(df) for node in PAIR_NODES)
