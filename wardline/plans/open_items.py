"""Daily digest for division heads: how many records each doctor still has to fix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.divisions import division_of
from wardline.plans import kpi22, kpi24, kpi55
from wardline.session import checkpoint_root, output_root, run_date, source_tag
from wardline.sources.sinks import write_division_fanout


def open_items(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Rows of each worklist per division and doctor; names are compared without outer spaces."""
    worklists = {
        "unbooked": kpi22.unbooked_today(spark, folder, as_of),
        "unmarked": kpi22.unmarked_attendance(spark, folder, as_of).withColumn("division", division_of(F.col("unit"))),
        "no_teleconsultation": kpi24.worklist(spark, folder, as_of),
        "missing_certificate": kpi55.worklist(spark, folder, as_of),
    }
    items = None
    for name, rows in worklists.items():
        own = rows.select("division", F.trim("doctor").alias("doctor"), F.lit(name).alias("worklist"))
        items = own if items is None else items.unionByName(own)
    return items.groupBy("division", "doctor").agg(
        *[F.count_if(F.col("worklist") == name).alias(name) for name in worklists], F.count(F.lit(1)).alias("total")
    )


def doctor_open_items(spark: SparkSession, folder: str, as_of: date | None = None) -> DataFrame:
    """Write one digest per division, most open items first, and return them all."""
    as_of = as_of or run_date(spark)
    checkpoint_root(spark)
    digest = open_items(spark, folder, as_of).checkpoint()
    path = f"{output_root(spark).rstrip('/')}/open_items/{source_tag(folder)}/as_of={as_of.isoformat()}"
    write_division_fanout(digest, path, [F.col("total").desc(), F.col("doctor").asc_nulls_last()])
    return digest
