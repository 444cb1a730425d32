"""Landing a folder of report exports as the typed tables that every KPI reads.

The folder holds one subfolder per report (``bookings/...``, ``visits/...``). Its name
picks the layout of each file, so all workbooks are decoded in one pass, whatever report
they belong to. An export that doesn't name its unit in a column is kept below a folder
``unit=<name>`` (percent-encoded), which is no part of the recorded file name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import fresh_folder
from wardline.sources import workbooks
from wardline.sources.sinks import replace_table
from wardline.sources.tables import FILE_ORDER, Tables, table_path
from wardline.sources.visit_log import relative_name, visit_log_scan

LAYOUTS = {
    "bookings": workbooks.BOOKINGS_LAYOUT,
    "prescriptions": workbooks.PRESCRIPTIONS_LAYOUT,
    "checkups": workbooks.CHECKUPS_LAYOUT,
    "tele_closures": workbooks.TELE_CLOSURES_LAYOUT,
    "doctor_slots": workbooks.DOCTOR_SLOTS_LAYOUT,
    "doctor_schedule": workbooks.DOCTOR_SCHEDULE_LAYOUT,
    "ambulance_calls": workbooks.AMBULANCE_CALLS_LAYOUT,
    "followup_cards": workbooks.FOLLOWUP_CARDS_LAYOUT,
    "certificates": workbooks.CERTIFICATES_LAYOUT,
    "palliative_register": workbooks.PALLIATIVE_REGISTER_LAYOUT,
}
#: Reports whose unit stands only in the path.
UNIT_IN_PATH = ("prescriptions",)
_UNIT = r"(?:^|/)unit=([^/]*)/"


def _layout_below(root: str):
    """The layout of a workbook: that of the first folder of its path below ``root``."""
    depth = len(root.split("://")[-1].removeprefix("file:").strip("/").split("/"))

    def layout_of(path: str) -> workbooks.ReportLayout:
        report = path.split("://")[-1].removeprefix("file:").strip("/").split("/")[depth]
        if report not in LAYOUTS:
            raise ValueError(f"no layout for reports in {report}")
        return LAYOUTS[report]

    return layout_of


def land_reports(spark: SparkSession, root: str, target: str) -> Tables:
    """Writes a typed Parquet table per report to ``target``, replacing those there.

    Every row keeps its ``file_name`` below ``root``, its number in the file and the file's
    time as the moment of export. Empty text is null and rows without any value are left
    out, but numbered. A file that lacks a column stops the landing with an error that
    names both. Reports without files give empty tables.
    """
    below = relative_name(F.col("path"), root, encoded=False)
    decoded = fresh_folder(spark, "decoded-reports")
    about = {
        "report": F.regexp_extract(below, "^([^/]*)/", 1),
        "file_name": F.regexp_replace(below, _UNIT, "/"),
        "unit": F.url_decode(F.replace(F.nullif(F.regexp_extract(below, _UNIT, 1), F.lit("")), F.lit("+"), F.lit("%2B"))),
    }
    workbooks.decoded_workbooks(spark, root, _layout_below(root), about).write.partitionBy("report").parquet(decoded)
    rows = spark.read.schema("file_name string, row_no long, exported_at timestamp_ntz, unit string, cells array<string>, report string").parquet(decoded)
    for report, layout in LAYOUTS.items():
        unit = ["unit"] if report in UNIT_IN_PATH else []
        own = rows.where(F.col("report") == report).select("file_name", "row_no", "exported_at", *unit, *workbooks.typed_cells(layout))
        replace_table(own, table_path(target, report))
    replace_table(visit_log_scan(spark, root), table_path(target, "visits"))
    return Tables(spark, target)


def column_profile(tables: Tables) -> DataFrame:
    """Rows, filled cells and distinct values of every column of the landed tables.

    Values are counted by column and text before anything meets, so a frequent value is
    one row per task.
    """
    profiles = []
    for report in (*LAYOUTS, "visits"):
        table = tables.read(report).drop(*FILE_ORDER)
        cells = table.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns
        ])))
        counts = cells.groupBy("column_name", "value").count().groupBy("column_name").agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias("filled"),
            F.count("value").alias("distinct_values"),
        )
        profiles.append(counts.select(F.lit(report).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)
