"""Data quality of the landed exports per report table and export day.

For each report and export day: files landed, rows, distinct rows, replayed copies, and
how many date texts failed their declared format. Staff use it to see when a source
system started sending double landings or malformed dates, before KPIs drift.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.distinct_rows import distinct_row_counts
from wardline.plans.ingest import DATE_COLUMNS
from wardline.sources.tables import REPORT_TABLES, Tables


def quality_frame(tables: Tables) -> DataFrame:
    """Per (table, export day): files, rows, distinct rows, copies and rejected date texts.

    Counting uses row-number bitmaps, one conditional bitmap per date column, so no
    record per row is shuffled.
    """
    date_columns: dict[str, list] = {}
    for table, column, parser in DATE_COLUMNS:
        date_columns.setdefault(table, []).append((column, parser))
    widest = max(len(v) for v in date_columns.values())
    parts = []
    for name in REPORT_TABLES:
        checks = date_columns.get(name, [])
        flags = [F.col(column).isNotNull() & parser(F.col(column)).isNull() for column, parser in checks]
        flags += [F.lit(False)] * (widest - len(flags))
        parts.append(tables.read(name).select(
            F.lit(name).alias("table_name"),
            F.to_date("exported_at").alias("export_day"),
            "file_name", "row_no",
            *[flag.alias(f"_bad{i}") for i, flag in enumerate(flags)],
        ))
    rows = reduce(DataFrame.unionByName, parts)
    flags = {f"_bad{i}": F.col(f"_bad{i}") for i in range(widest)}
    counts = distinct_row_counts(rows, ["table_name", "export_day"], flags=flags)
    rejected = reduce(lambda a, b: a + b, [F.col(name) for name in flags])
    return counts.select(
        "table_name", "export_day", "files", F.col("row_count").alias("rows"), "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("copies"),
        rejected.cast("long").alias("rejected_dates"),
    )


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per report table and export day: files, rows, copies and rejected date texts."""
    return quality_frame(Tables(spark, folder))
