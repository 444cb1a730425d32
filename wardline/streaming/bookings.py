"""Continuous landing of booking exports into the keyed booking history.

Each micro-batch is merged by ``(file_name, row_no)`` into the history, so files that
arrive twice or days late land exactly once and no row is dropped for lateness. The
stream's checkpoint records which source files were read; a micro-batch replayed after a
stop merges nothing twice because of the key check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.bookings_merge import history_table, keyed_bookings
from wardline.sources import keyed_history
from wardline.streaming.sources import MAX_FILES_PER_BATCH, read_stream, stream_folder


def start_bookings_landing(spark: SparkSession, folder: str, root: str, max_files: int | None = MAX_FILES_PER_BATCH,
                           available_now: bool = True):
    """Start the landing stream; returns the running query."""
    history_path = f"{root}/history"
    processed_path = f"{root}/processed_files"

    def land(batch: DataFrame, batch_id: int) -> None:
        keyed_history.merge_rows(batch.sparkSession, keyed_bookings(batch), history_path)
        keyed_history.record_files(batch, processed_path, batch_id)

    writer = read_stream(spark, folder, "bookings", max_files).writeStream.foreachBatch(land).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bookings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every booking file available now through the stream and return the history."""
    root = stream_folder(spark, "bookings-stream", folder, "bookings")
    start_bookings_landing(spark, folder, root).awaitTermination()
    return history_table(spark, f"{root}/history")
