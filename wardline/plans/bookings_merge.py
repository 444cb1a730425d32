"""Incremental landing of booking exports into the keyed booking history.

Files are merged batch by batch (here one batch per export week); each batch is checked
against the history by ``(file_name, row_no)``, so batches may come in any order, repeat
files, or stop and resume without losing or duplicating rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import week_start
from wardline.functions.names import normalize_person_name
from wardline.session import job_folder
from wardline.sources import keyed_history
from wardline.sources.tables import Tables

HISTORY_COLUMNS = (
    "file_name", "row_no", "exported_at", "division", "office", "person_raw",
    "person", "slot_at", "slot_day", "status",
)


def keyed_bookings(bookings: DataFrame) -> DataFrame:
    """Booking rows with the person key and slot day the history stores."""
    return bookings.select(
        "file_name", "row_no", "exported_at", "division", "office", "person_raw",
        normalize_person_name(F.col("person_raw")).alias("person"),
        "slot_at", F.to_date("slot_at").alias("slot_day"), "status",
    )


def merge_batch(spark: SparkSession, rows: DataFrame, history_path: str, processed_path: str,
                batch_id: int) -> int:
    """Merge one batch of booking rows (files already merged are skipped)."""
    todo = keyed_history.unprocessed(spark, rows, processed_path)
    merged = keyed_history.merge_rows(spark, keyed_bookings(todo), history_path)
    keyed_history.record_files(todo, processed_path, batch_id)
    return merged


def merge_by_week(spark: SparkSession, bookings: DataFrame, root: str) -> DataFrame:
    """Merge the bookings one export week at a time and return the history table.

    The list of batches is the distinct export weeks, a few per quarter of data.
    """
    history_path, processed_path = f"{root}/history", f"{root}/processed_files"
    week = week_start(F.to_date("exported_at"))
    weeks = sorted(r[0] for r in bookings.select(week.alias("w")).distinct().collect())
    for batch_id, first_day in enumerate(weeks):
        exported = F.col("exported_at")  # its range prunes files; the week's expression can't
        # As texts: a Python datetime would be read in the time zone of this process, not the session's.
        start, end = (F.lit(str(first_day + timedelta(days=n))).cast("timestamp_ntz") for n in (0, 7))
        merge_batch(spark, bookings.where((exported >= start) & (exported < end)), history_path, processed_path, batch_id)
    return history_table(spark, history_path)


def history_table(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def bookings_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Land the booking files that the keyed history lacks, batch by batch, and return it whole."""
    root = job_folder(spark, "bookings-merge", folder)
    return merge_by_week(spark, Tables(spark, folder).bookings, root)
