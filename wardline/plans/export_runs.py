"""What repeated exports tell over time: history of follow-up cards, and of missing certificates.

An export is all files of one calendar day and lists its records anew. A record's rows,
one per export, are cut into unbroken runs of exports that show it alike. Exports are
numbered once (one row per day); all else is grouped by record, of which no export holds
more than one row that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.constants import HOME_ORG_ID
from wardline.functions.divisions import division_of
from wardline.operators.dedupe import first_per_key
from wardline.sources.snapshots import export_day
from wardline.sources.tables import Tables

CARD_STATE = ("org_id", "short_name", "opened_on", "diagnosis", "mkab_id")


def in_exports(rows: DataFrame, key: str, days: DataFrame) -> DataFrame:
    """The first row of each record per export, with ``day``, its number ``export`` and ``next_day``.

    ``days`` are the rows whose export days count; null ``next_day`` marks the last export.
    """
    order = Window.orderBy("day")  # one row per day
    exports = days.select(export_day().alias("day")).distinct().select(
        "day", F.row_number().over(order).alias("export"), F.lead("day").over(order).alias("next_day")
    )
    return first_per_key(rows.withColumn("day", export_day()), [key, "day"]).join(F.broadcast(exports), "day")


def _run(of: DataFrame, key: str, same: Column) -> DataFrame:
    """Numbers each record's runs: a row goes on with the run before if it is the next export and ``same`` holds."""
    order = Window.partitionBy(key).orderBy("export")
    goes_on = (F.lag("export").over(order) == F.col("export") - 1) & same
    return of.withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(order))


def followup_card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every follow-up card with the days from which and to which exports show it."""
    rows = Tables(spark, folder).read("followup_card_exports")
    order = Window.partitionBy("card_id").orderBy("export")
    listed = in_exports(rows, "card_id", rows).withColumn("state", F.struct(*CARD_STATE))
    before = F.lag("export").over(order)
    marked = _run(
        listed.withColumn("same", F.coalesce(F.lag("state").over(order).eqNullSafe(F.col("state")), F.lit(False)))
        .withColumn("started", F.when(before.isNull(), "added").when(before < F.col("export") - 1, "returned").otherwise("changed"))
        .withColumn("stays", F.coalesce(F.lead("export").over(order) == F.col("export") + 1, F.lit(False))),
        "card_id", F.col("same"),
    )
    runs = marked.groupBy("card_id", "run").agg(
        F.min_by(F.struct("state", "day", "started"), "export").alias("first"), F.max_by(F.struct("next_day", "stays"), "export").alias("last")
    )
    ended = F.when(F.col("last.next_day").isNotNull(), F.when(F.col("last.stays"), "changed").otherwise("removed"))
    return runs.select(
        "card_id", "first.state.*", F.col("first.day").alias("valid_from"), F.col("last.next_day").alias("valid_to"),
        F.col("first.started").alias("started"), ended.alias("ended"),
    )


def certificate_correction_history(spark: SparkSession, folder: str, org_id: int = HOME_ORG_ID) -> DataFrame:
    """Every stretch of exports in which a required certificate is missing, and what the next export says."""
    rows = Tables(spark, folder).read("certificate_exports")
    order = Window.partitionBy("visit_id").orderBy("export")
    listed = (
        in_exports(rows.where(F.col("org_id") == org_id), "visit_id", rows)
        .withColumn("missing", F.coalesce(F.col("required") == 1, F.lit(False)) & F.col("certificate_no").isNull())
        .withColumn("later", F.lead(F.struct("export", "certificate_no")).over(order))
    )
    missing = _run(listed.where("missing"), "visit_id", F.lit(True))
    outcome = (
        F.when(F.col("next_day").isNull(), "open")
        .when(F.coalesce(F.col("later.export") != F.col("export") + 1, F.lit(True)), "unlisted")
        .when(F.col("later.certificate_no").isNotNull(), "issued").otherwise("waived")
    )
    runs = missing.withColumn("outcome", outcome).groupBy("visit_id", "run").agg(
        F.min_by(F.struct("unit", "doctor", "surname"), "export").alias("first"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"), F.count(F.lit(1)).alias("exports"), F.max_by("outcome", "export").alias("outcome"),
    )
    return runs.select(
        "visit_id", division_of(F.col("first.unit")).alias("division"), "first.*", "first_day", "last_day", "exports",
        (F.col("run") > 1).alias("returned"), "outcome",
    )
