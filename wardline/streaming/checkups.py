"""Streaming count of passed check-ups per division and closing day.

Rows may arrive days after the closing they report, and export files may arrive in any
order or twice. Each micro-batch lands its passed check-ups in a history keyed by
``(file_name, row_no)`` and partitioned by closing day, so copies land once; then it
recounts only the closing days it touched, reading just those history partitions, and
replaces those day partitions of the result. No row is ever dropped for lateness, and a
micro-batch replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.constants import CHECKUP_EXAM_TYPES, HOME_ORG_ID, PASSED_REASON
from wardline.functions.dates import parse_report_date
from wardline.functions.divisions import division_by_prefix
from wardline.sources import keyed_history
from wardline.streaming.sources import MAX_FILES_PER_BATCH, read_stream, stream_folder


def passed_rows(rows: DataFrame, org_id: int = HOME_ORG_ID) -> DataFrame:
    """The org's passed check-ups of the counted exam types with a closing day."""
    return (
        rows.where(F.col("org_id") == F.lit(org_id))
        .where(F.col("close_reason") == PASSED_REASON)
        .where(F.col("exam_type").isin(*CHECKUP_EXAM_TYPES))
        .select("file_name", "row_no", "exported_at", "unit",
                parse_report_date(F.col("closed_at")).alias("closed_on"))
        .where(F.col("closed_on").isNotNull())
    )


def day_counts(history: DataFrame, days) -> DataFrame:
    """Passed check-ups per (division, closing day) for the given days."""
    return history.where(F.col("closed_on").isin(days)).groupBy(
        division_by_prefix(F.col("unit")).alias("division"), "closed_on"
    ).agg(F.count(F.lit(1)).alias("passed"))


def start_daily_counts(spark: SparkSession, folder: str, root: str, max_files: int | None = MAX_FILES_PER_BATCH,
                       available_now: bool = True):
    """Start the counting stream; each micro-batch replaces the days it touched."""
    history_path, result_path = f"{root}/history", f"{root}/result"

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = keyed_history.merge_rows(session, passed_rows(batch), history_path, partition="closed_on")
        if not days:
            return
        history = keyed_history.read_history(session, history_path)
        day_counts(history, days).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("closed_on").parquet(result_path)

    writer = read_stream(spark, folder, "checkups", max_files).writeStream.foreachBatch(update).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def checkups_stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the counting stream over the files available now and return its result."""
    root = stream_folder(spark, "checkups-stream", folder, "checkups")
    start_daily_counts(spark, folder, root).awaitTermination()
    return spark.read.parquet(f"{root}/result").select("division", "closed_on", "passed")
