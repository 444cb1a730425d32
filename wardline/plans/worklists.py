"""Exception worklists handed to each division: one output per division, sorted for staff.

Each worklist keeps the sort its KPI requires: check-up and certificate worklists by unit
then doctor, overdue palliative visits oldest first, unbooked prescriptions by unit and
person; missing values always sort last.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans import kpi22, kpi24, kpi55, kpi187
from wardline.session import output_root, run_date, source_tag
from wardline.sources.sinks import read_division_fanout, write_division_fanout

WORKLISTS = {
    "kpi22_unbooked_today": (kpi22.unbooked_today, ("unit", "person")),
    "kpi24_worklist": (kpi24.worklist, ("unit", "doctor")),
    "kpi55_worklist": (kpi55.worklist, ("unit", "doctor")),
    "kpi187_overdue_visits": (kpi187.overdue_visits, ("tap_date",)),
}


def sort_columns(names):
    return [F.col(n).asc_nulls_last() for n in names]


def write_worklists(spark: SparkSession, folder: str, root: str, as_of: date) -> dict[str, DataFrame]:
    """Write every worklist of one run, fanned out by division; returns what was written."""
    written = {}
    for name, (job, order) in WORKLISTS.items():
        path = f"{root.rstrip('/')}/{name}"
        rows = job(spark, folder, as_of)
        write_division_fanout(rows, path, sort_columns(order))
        written[name] = read_division_fanout(spark, path, rows.schema)
    return written


def worklist_division_fanout(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Write all worklists per division and report the rows each division received."""
    as_of = as_of or run_date(spark)
    root = output_root(spark).rstrip("/") + f"/worklists/{source_tag(folder)}/as_of={as_of.isoformat()}"
    parts = []
    for name, rows in write_worklists(spark, folder, root, as_of).items():
        parts.append(rows.groupBy(F.col("division").cast("string").alias("division")).agg(
            F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("worklist"), "division", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
