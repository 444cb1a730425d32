"""Keyed landing and streams: any batch order, repeated files, stops and restarts.

Landing folders are built from the small odd tables by writing each export file's rows as
its own Parquet file, so a stream sees files arrive one by one.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_folder, rows_of
from wardline.operators.dedupe import drop_copies, first_per_key
from wardline.plans import bookings_merge, kpi53
from wardline.plans.checkups import passed_checkups
from wardline.sources.tables import Tables
from wardline.streaming import ambulance, bookings, checkups


def _split_by_export_day(spark, table: str, target: str) -> list[str]:
    """One Parquet file per export day of a table, in a staging folder; returns file paths."""
    rows = Tables(spark, data_folder("odd")).read(table)
    days = sorted(r[0] for r in rows.select(F.to_date("exported_at")).distinct().collect())
    paths = []
    for i, day in enumerate(days):
        out = os.path.join(target, f"part-{i:04d}")
        rows.where(F.to_date("exported_at") == F.lit(day)).coalesce(1).write.parquet(out)
        paths.append(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")))
    return paths


def _land(files: list[str], landing: str, table: str) -> None:
    folder = os.path.join(landing, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for path in files:
        name = os.path.basename(os.path.dirname(path)) + ".parquet"
        shutil.copy(path, os.path.join(folder, name))


@pytest.mark.parametrize("zone", ["Europe/Moscow", "America/New_York"])
def test_weeks_do_not_depend_on_the_time_zone_of_the_process(spark, monkeypatch, tmp_path, zone):
    rows = spark.sql("""
        SELECT concat('file ', row_no) AS file_name, row_no, CAST(at AS TIMESTAMP_NTZ) AS exported_at, 'd' AS division,
            'o' AS office, 'A B C D' AS person_raw, CAST(at AS TIMESTAMP_NTZ) AS slot_at, 's' AS status
        FROM VALUES (1L, '2026-09-07 00:30:00'), (2L, '2026-09-13 23:30:00') AS t(row_no, at)
    """)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        merged = bookings_merge.merge_by_week(spark, rows, str(tmp_path)).count()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert merged == 2


def test_booking_stream_restart_with_late_and_repeated_files(spark):
    staging = tempfile.mkdtemp(prefix="wardline-stage-")
    files = _split_by_export_day(spark, "bookings", staging)
    landing, root = tempfile.mkdtemp(prefix="wardline-landing-"), tempfile.mkdtemp(prefix="wardline-stream-")
    half = len(files) // 2
    _land(files[half:], landing, "bookings")          # later files arrive first
    bookings.start_bookings_landing(spark, landing, root, max_files=12).awaitTermination()
    _land(files[:half] + files[half:half + 1], landing, "bookings")  # late files, one landed again
    shutil.copy(files[0], os.path.join(landing, "bookings.parquet", "again.parquet"))
    bookings.start_bookings_landing(spark, landing, root, max_files=15).awaitTermination()
    odd = Tables(spark, data_folder("odd")).bookings
    expected = rows_of(bookings_merge.keyed_bookings(drop_copies(odd)))
    assert rows_of(bookings_merge.history_table(spark, f"{root}/history")) == expected


def test_rewritten_single_file_is_read_again(spark, tmp_path):
    source = os.path.join(data_folder("odd"), "bookings.parquet")
    rows = pq.read_table(source)
    target = str(tmp_path / "bookings.parquet")
    for seconds, count in ((1_000, len(rows) // 2), (2_000, len(rows))):
        pq.write_table(rows.slice(0, count), target)
        os.utime(target, (seconds, seconds))
        expected = spark.read.parquet(target).select("file_name", "row_no").distinct().count()
        assert bookings.bookings_stream_ingest(spark, str(tmp_path)).count() == expected


def test_checkup_counts_stream_restart(spark):
    staging = tempfile.mkdtemp(prefix="wardline-stage-")
    files = _split_by_export_day(spark, "checkups", staging)
    landing, root = tempfile.mkdtemp(prefix="wardline-landing-"), tempfile.mkdtemp(prefix="wardline-stream-")
    half = len(files) // 2
    _land(files[:half], landing, "checkups")
    checkups.start_daily_counts(spark, landing, root, max_files=15).awaitTermination()
    _land(files[half:] + files[:2], landing, "checkups")
    shutil.copy(files[1], os.path.join(landing, "checkups.parquet", "again.parquet"))
    checkups.start_daily_counts(spark, landing, root, max_files=15).awaitTermination()
    got = spark.read.parquet(f"{root}/result").select("division", "closed_on", "passed")
    expected = passed_checkups(Tables(spark, data_folder("odd")).checkups, None, 1997700012345).groupBy(
        "division", "closed_on"
    ).agg(F.count(F.lit(1)).alias("passed"))
    assert rows_of(got) == rows_of(expected)


def test_alert_stream_emits_each_first_call_once(spark):
    staging = tempfile.mkdtemp(prefix="wardline-stage-")
    files = _split_by_export_day(spark, "ambulance_calls", staging)
    landing, root = tempfile.mkdtemp(prefix="wardline-landing-"), tempfile.mkdtemp(prefix="wardline-stream-")
    half = len(files) // 2
    _land(files[:half], landing, "ambulance_calls")
    ambulance.start_alerts(spark, landing, root, max_files=15).awaitTermination()
    _land(files[half:], landing, "ambulance_calls")
    shutil.copy(files[0], os.path.join(landing, "ambulance_calls.parquet", "again.parquet"))
    ambulance.start_alerts(spark, landing, root, max_files=15).awaitTermination()
    alerts = spark.read.parquet(f"{root}/alerts")
    duplicated = alerts.groupBy("surname", "age", "file_name", "row_no").count().where("count > 1").count()
    assert duplicated == 0
    tables = Tables(spark, data_folder("odd"))
    got = ambulance.current_alerts(spark, f"{root}/alerts", tables.followup_cards)
    firsts = first_per_key(kpi53.cohort_calls(tables.ambulance_calls, None), ["surname", "age"])
    expected = kpi53.link_cards(firsts, kpi53.followup_cards(tables.followup_cards)).select(*got.columns)
    assert rows_of(got) == rows_of(expected)
