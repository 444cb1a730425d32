"""Command line: run the daily KPI job, a backfill, or one named job.

    python -m wardline daily   --tables /data/landed --as-of 2026-11-29 [--output DIR]
    python -m wardline history --tables /data/landed --from 2026-11-01 --to 2026-11-29
    python -m wardline job kpi22_division_rate --tables /data/landed --as-of 2026-11-29

Under ``spark-submit`` the cluster's own settings apply; ``spark.checkpoint.dir`` must
name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from wardline.session import AS_OF_KEY, HISTORY_FROM_KEY, HISTORY_TO_KEY, OUTPUT_KEY, build_session


def _jobs():
    from wardline.plans import history, kpi07, kpi19, kpi22, kpi24, kpi53, kpi55, kpi187, scorecard

    return {
        "kpi07_plan_attainment": kpi07.plan_attainment,
        "kpi07_weekday_summary": kpi07.weekday_summary,
        "kpi19_doctor_division": kpi19.doctor_division,
        "kpi22_division_rate": kpi22.division_rate,
        "kpi22_unit_summary": kpi22.unit_summary,
        "kpi22_unbooked_today": kpi22.unbooked_today,
        "kpi24_remote_share": kpi24.remote_share,
        "kpi24_worklist": kpi24.worklist,
        "kpi53_ambulance_followup": kpi53.ambulance_followup,
        "kpi55_issue_rate": kpi55.issue_rate,
        "kpi55_worklist": kpi55.worklist,
        "kpi187_overdue_visits": kpi187.overdue_visits,
        "scorecard": scorecard.scorecard,
        "scorecard_publish": scorecard.publish,
        "kpi22_daily_history": history.kpi22_daily_history,
        "scorecard_history": history.scorecard_history,
    }


def print_rows(result: DataFrame) -> None:
    """Print all rows, tab-separated under a header, one partition at a time."""
    print(*result.columns, sep="\t")
    for row in result.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="wardline")
    parser.add_argument("command", choices=["daily", "history", "job"])
    parser.add_argument("name", nargs="?", help="job name for the 'job' command")
    parser.add_argument("--tables", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--as-of", help="run date, yyyy-mm-dd")
    parser.add_argument("--from", dest="first", help="first run date of a backfill")
    parser.add_argument("--to", dest="last", help="last run date of a backfill")
    parser.add_argument("--output", help="folder for written results")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    conf = {}
    if args.as_of:
        conf[AS_OF_KEY] = args.as_of
    if args.output:
        conf[OUTPUT_KEY] = args.output
    if args.first:
        conf[HISTORY_FROM_KEY] = args.first
    if args.last:
        conf[HISTORY_TO_KEY] = args.last
    spark = build_session(master=args.master, conf=conf)

    if args.command == "daily":
        from wardline.plans.daily_run import daily_kpi_run

        print_rows(daily_kpi_run(spark, args.tables))
    elif args.command == "history":
        from wardline.plans.history import scorecard_history

        print_rows(scorecard_history(spark, args.tables).orderBy("as_of", "is_total", "division"))
    else:
        jobs = _jobs()
        if args.name not in jobs:
            parser.error(f"unknown job; choose one of: {', '.join(sorted(jobs))}")
        result = jobs[args.name](spark, args.tables)
        print_rows(result.orderBy(*result.columns))


if __name__ == "__main__":
    main()
