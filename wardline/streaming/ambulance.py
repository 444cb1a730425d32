"""Streaming alerts: a working-age follow-up patient's first ambulance call.

Calls stream in; for each (surname, age) the state store keeps the file position
``(exported_at, file_name, row_no)`` of the first qualifying call seen. A call becomes an
alert only when it comes before the stored one (or the key is new), so copies and
replays never alert twice. Alerts are written per micro-batch with the batch id as a
partition that a replay overwrites, and the current first call per person is the
earliest alert of that person. State lives in the stream checkpoint, so a restart
resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardline.constants import ANSWER_YES, HOME_ORG_ID
from wardline.functions.dates import parse_report_date
from wardline.operators.dedupe import first_per_key
from wardline.plans.kpi53 import followup_cards, in_cohort, link_cards
from wardline.session import ship_to_executors
from wardline.sources.tables import FILE_ORDER, Tables
from wardline.streaming.sources import MAX_FILES_PER_BATCH, read_stream, stream_folder

CALL_COLUMNS = ("surname", "age", "exported_at", "file_name", "row_no", "called_on", "smp_diagnosis",
                "enrolled_on")
ALERT_SCHEMA = (
    "surname string, age int, exported_at timestamp_ntz, file_name string, row_no long, "
    "called_on date, smp_diagnosis string, enrolled_on date"
)
STATE_SCHEMA = "exported_at timestamp_ntz, file_name string, row_no long"


def qualifying_calls(calls: DataFrame, org_id: int = HOME_ORG_ID) -> DataFrame:
    """Home-org calls with a parseable time, of the working-age cohort, diagnosis matched."""
    rows = calls.where(F.col("org_id") == F.lit(org_id)).where(F.col("diagnosis_match") == ANSWER_YES)
    rows = rows.where(in_cohort(F.col("sex"), F.col("age")))
    return rows.select(
        *CALL_COLUMNS[:5],
        parse_report_date(F.col("called_at")).alias("called_on"),
        "smp_diagnosis", "enrolled_on",
    ).where(F.col("called_on").isNotNull())


def earlier_calls(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the key's earliest new call when it precedes the stored first call.

    A key's rows of a micro-batch arrive as Arrow-sized chunks; only the earliest row
    seen so far is kept, so even a very common (surname, age) never holds more than one
    chunk in memory.
    """
    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        first = pdf.sort_values(list(FILE_ORDER), kind="stable").head(1)
        if best is None or tuple(first[list(FILE_ORDER)].iloc[0]) < tuple(best[list(FILE_ORDER)].iloc[0]):
            best = first
    if best is None:
        return
    position = tuple(best[list(FILE_ORDER)].iloc[0])
    if state.exists and tuple(state.get) <= position:
        return
    state.update(position)
    yield best[list(CALL_COLUMNS)]


def alert_stream(calls: DataFrame) -> DataFrame:
    return qualifying_calls(calls).groupBy("surname", "age").applyInPandasWithState(
        earlier_calls, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_alerts(spark: SparkSession, folder: str, root: str, max_files: int | None = MAX_FILES_PER_BATCH,
                 available_now: bool = True):
    alerts_path = f"{root}/alerts"
    ship_to_executors(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(alerts_path)

    writer = alert_stream(read_stream(spark, folder, "ambulance_calls", max_files)).writeStream.outputMode(
        "append"
    ).foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, alerts_path: str, cards: DataFrame) -> DataFrame:
    """The first call per person among all alerts, linked to the follow-up cards."""
    alerts = spark.read.parquet(alerts_path).drop("batch_id")
    firsts = first_per_key(alerts, ["surname", "age"])
    return link_cards(firsts, followup_cards(cards)).select(
        "surname", "age", "called_on", "smp_diagnosis", "enrolled_on", "short_name", "opened_on", "mkab_id"
    )


def ambulance_stream_followup_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert stream over the calls available now; first calls linked to cards."""
    root = stream_folder(spark, "ambulance-alerts", folder, "ambulance_calls")
    start_alerts(spark, folder, root).awaitTermination()
    return current_alerts(spark, f"{root}/alerts", Tables(spark, folder).followup_cards)
