"""The daily run: every KPI result, worklist and the scorecard for one run date.

Outputs land under ``<output root>/daily/<source>/as_of=<date>/<name>``, one source folder
per input; the published scorecard has one fixed place beside them. A progress table
records each finished output. A run that was stopped half-way is resumed by running it
again; once a run has finished, the next one computes and replaces everything, so files
that arrived late reach that day's results.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.periods import Period
from wardline.plans import kpi07, kpi19, kpi22, kpi24, kpi53, kpi55, scorecard
from wardline.plans.worklists import WORKLISTS, sort_columns
from wardline.session import checkpoint_root, output_root, run_date, source_tag
from wardline.sources.keyed_history import read_history
from wardline.sources.sinks import read_division_fanout, replace_table, write_division_fanout
from wardline.sources.tables import Tables

_FINISHED = "(finished)"


def _summary_name(period: Period) -> str:
    return f"kpi07_weekday_summary_{period.first.isoformat()}_{period.last.isoformat()}"


def _progress(spark: SparkSession, path: str) -> tuple[int, set[str]]:
    """Number of the run to do now and the outputs it already has."""
    log = read_history(spark, path)
    last = log.agg(F.max("run")).first()[0] if log else None
    if last is None:
        return 1, set()
    done = {r.output for r in log.where(F.col("run") == last).select("output").collect()}
    return (last + 1, set()) if _FINISHED in done else (last, done)


def _results(spark: SparkSession, folder: str, as_of: date, stored: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Each result table by name, in an order in which ``stored`` has what later ones build on."""
    shared: list[DataFrame] = []

    def counted_days() -> DataFrame:
        """The matched prescription days, computed once for all KPI 22 results."""
        if not shared:
            checkpoint_root(spark)
            tables, period = Tables(spark, folder), Period(as_of)
            shared.append(kpi22.counted_days(
                kpi22.prescription_days(tables.prescriptions, period), kpi22.booking_sets(tables.bookings, period), as_of
            ).checkpoint())
        return shared[0]

    return {
        "kpi07_plan_attainment": lambda: kpi07.plan_attainment(spark, folder, as_of),
        _summary_name(Period(as_of)): lambda: kpi07.weekday_summary(spark, folder, as_of),
        "kpi19_doctor_division": lambda: kpi19.doctor_division(spark, folder),
        "kpi22_unit_summary": lambda: kpi22.unit_summary_frame(counted_days()),
        "kpi22_division_rate": lambda: kpi22.division_rate_frame(counted_days()),
        "kpi22_unmarked_attendance": lambda: kpi22.unmarked_attendance(spark, folder, as_of),
        "kpi24_remote_share": lambda: kpi24.remote_share(spark, folder, as_of),
        "kpi53_ambulance_followup": lambda: kpi53.ambulance_followup(spark, folder, as_of),
        "kpi55_issue_rate": lambda: kpi55.issue_rate(spark, folder, as_of),
        "scorecard": lambda: scorecard.scorecard_frame(
            stored("kpi07_plan_attainment"), stored("kpi22_division_rate"), stored("kpi55_issue_rate")
        ),
    }


def run_day(spark: SparkSession, folder: str, as_of: date, root: str) -> list[tuple[str, str, str]]:
    """Write every output that the current run lacks; returns ``(name, path, kept or written)``."""
    source = f"{root.rstrip('/')}/daily/{source_tag(folder)}"
    base = f"{source}/as_of={as_of.isoformat()}"
    run, done = _progress(spark, f"{base}/progress")
    report = []

    def record(name: str) -> None:
        row = spark.range(0, 1, 1, 1).select(F.lit(run).alias("run"), F.lit(name).alias("output"))
        row.write.mode("append").parquet(f"{base}/progress")

    def step(name: str, path: str, write: Callable[[], None]) -> None:
        if name not in done:
            write()
            record(name)
        report.append((name, path, "kept" if name in done else "written"))

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}")

    for name, result in _results(spark, folder, as_of, stored).items():
        step(name, f"{base}/{name}", lambda: replace_table(result(), f"{base}/{name}"))
    for name, (job, order) in WORKLISTS.items():
        path = f"{base}/worklists/{name}"
        step(name, path, lambda: write_division_fanout(job(spark, folder, as_of), path, sort_columns(order)))
    published = f"{source}/scorecard_published"

    def publish() -> None:
        """Publishes the scorecard unless that of a later day is out."""
        days = read_history(spark, f"{source}/published_days")
        newest = days.agg(F.max("as_of")).first()[0] if days else None
        if newest is None or newest <= as_of:
            scorecard.write_published(scorecard.publish_frame(stored("scorecard")), published)
            spark.range(0, 1, 1, 1).select(F.lit(as_of).alias("as_of")).write.mode("append").parquet(f"{source}/published_days")

    step("scorecard_published", published, publish)
    record(_FINISHED)
    return report


def daily_kpi_run(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Run the day and list its outputs with the rows each holds."""
    as_of = as_of or run_date(spark)
    counted = []
    for name, path, status in run_day(spark, folder, as_of, output_root(spark)):
        if name == "scorecard_published":
            rows = spark.read.option("header", True).csv(path)
        elif name in WORKLISTS:
            rows = read_division_fanout(spark, path, WORKLISTS[name][0](spark, folder, as_of).schema)
        else:
            rows = spark.read.parquet(path)
        counted.append((as_of, name, path, status, rows.count()))
    return spark.createDataFrame(
        counted, "as_of date, output string, path string, status string, rows long"
    )
